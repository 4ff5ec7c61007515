"""Weighted PageRank on a bipartite graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.operators.joins import Lookup
from gradmart.session import checkpoint, run_concurrently, shuffle_partitions

EDGES_PER_SHARD = 10_000

_STEPS_PER_CHECKPOINT = 5


def bipartite_pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Return ``node``, ``neighbours`` and PageRank ``score`` for each left node of an undirected bipartite graph.

    ``edges`` has columns ``left``, ``right`` and ``weight``. Every node starts at 1/N and, in each iteration,
    distributes its score to its neighbours by edge weight. Scores alternate between sides, so the final left scores
    depend on only one side per iteration, and only that side is computed. Edges are partitioned once, so iterations
    shuffle only the scores. If a node has more than ``edges_per_shard`` neighbours, its edges are sharded and its score
    is replicated to each shard.
    """
    spark = edges.sparkSession
    edges = checkpoint(edges)
    left, right = run_concurrently(
        spark,
        lambda: _build_node_lookup(edges, "left"),
        lambda: _build_node_lookup(edges, "right"),
    )
    degrees = (
        left.table.select("left_degree")
        .union(right.table.select("right_degree"))
        .toDF("degree")
    )
    num_nodes, max_degree = degrees.agg(F.count("*"), F.max("degree")).first()
    is_skewed = (max_degree or 0) > edges_per_shard
    join_keys = ["id", "shard"] if is_skewed else ["id"]
    indexed_edges = checkpoint(
        right.attach(left.attach(edges, ["right"]), ["left"]).drop("left", "right")
    )

    def count_shards(degree_col: str) -> Column:
        return F.ceil(F.col(degree_col) / edges_per_shard)

    def build_transitions(source: str, target: str) -> DataFrame:
        outgoing = indexed_edges.select(
            f"{source}_id",
            F.pmod(F.xxhash64(f"{target}_id"), count_shards(f"{source}_degree")),
            f"{target}_id",
            f"{target}_degree",
            F.col("weight") / F.col(f"{source}_weight"),
        ).toDF("id", "shard", "target", "target_degree", "share")
        return (
            outgoing.repartition(shuffle_partitions(spark), *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

    initial_score = 1 / max(num_nodes, 1)
    shard_ids = F.explode(F.sequence(F.lit(0).cast("long"), count_shards("degree") - 1))
    agg_exprs = F.max("target_degree"), (
        1 - damping
    ) * initial_score + damping * F.expr("sum(score * share)")

    start_side, start_nodes = ("right", right) if iterations % 2 else ("left", left)
    scores = start_nodes.table.select(
        f"{start_side}_id", f"{start_side}_degree", F.lit(initial_score)
    ).toDF("id", "degree", "score")
    transitions = build_transitions("right", "left"), build_transitions("left", "right")
    try:
        for remaining_steps in reversed(range(iterations)):
            source_scores = (
                scores.withColumn("shard", shard_ids) if is_skewed else scores
            )
            # Force a sort-merge join so Spark does not broadcast the scores based on a stale size estimate.
            contributions = transitions[remaining_steps % 2].join(
                source_scores.hint("merge"), join_keys
            )
            scores = (
                contributions.groupBy("target")
                .agg(*agg_exprs)
                .toDF("id", "degree", "score")
            )
            if remaining_steps % _STEPS_PER_CHECKPOINT == 0:
                scores = checkpoint(scores)
    finally:
        for transition in transitions:
            transition.unpersist()
    node_names = left.table.select("left_id", "left").toDF("id", "node")
    return scores.join(node_names, "id").select(
        "node", F.col("degree").alias("neighbours"), "score"
    )


def _build_node_lookup(edges: DataFrame, side: str) -> Lookup:
    """Build a lookup of one side's nodes with degree, total weight and a numeric ID (cheaper to shuffle than a name)."""
    totals = edges.groupBy(side).agg(
        F.count("*").alias(f"{side}_degree"), F.sum("weight").alias(f"{side}_weight")
    )
    return Lookup(
        totals.withColumn(f"{side}_id", F.monotonically_increasing_id()), [side]
    )
