"""Mixing sources to target weights by Pareto order sampling, in built-in functions only.

A source whose target is 1.4 times its size gives every document one copy for certain. The other 0.4 is a sample: each
document has an inclusion probability in proportion to its importance, is ranked by random odds divided by its inclusion
odds, and the lowest ranks are taken. The sample's size is fixed in words, so a source misses its target by at most half
of one document.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradmart.llm.expressions import word_count
from gradmart.operators.joins import Lookup, null_safe_join
from gradmart.operators.numbering import with_row_number
from gradmart.operators.running import running_in_slices, running_sum
from gradmart.session import checkpoint

# Takes one row per ``source`` and adds its ``weight``.
WeightFunction = Callable[[DataFrame], DataFrame]

# The order in which a source's documents are drawn. Only the repeats of a row tie in it.
_SAMPLING_ORDER = ("rank", "doc_id", "content")


@dataclass(frozen=True)
class MixConfig:
    """Sources share ``volume`` times the corpus's words by their ``weights``.

    No source or document is taken more than ``max_copies`` times; what a source cannot supply goes to the others by
    weight. ``importance`` makes a positive number from a document's size in words, and may read its other columns. The
    default mildly prefers full texts to fragments.
    """

    weights: WeightFunction
    volume: float = 1.0
    max_copies: int = 2
    importance: Callable[[Column], Column] = F.log1p
    seed: int = 0


def weights_by_source(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Weights by source name. Other sources, and the null one, get ``default``."""
    by_name = F.from_json(F.lit(json.dumps(dict(weights))), "map<string, double>")
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(by_name[F.col("source")], F.lit(default))
    )


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Weights that repeat ``pattern`` along the sources in code point order, with the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        placed = with_row_number(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "place",
            0,
        )
        weight = F.lit([float(weight) for weight in pattern])[
            (F.col("place") % len(pattern)).cast("int")
        ]
        return placed.withColumn("weight", weight).drop("unnamed", "place")

    return weigh


def plan_mix(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """How many ``copies`` of each row the mix takes. The texts are read once and never shuffled.

    Also returns ``doc_id``, ``source``, ``content`` (a hash of source and text), ``size`` and ``source_size`` in words,
    the source's ``target`` and the ``inclusion`` probability of the sampled copy. The result depends only on the rows
    and the seed. Null is a source like any other, a document without words gets no copies, ids may be null, and
    repeated rows are taken one by one until the target is met.
    """
    drawn, _ = _draw(documents, mix)
    kept = ["doc_id", "source", "content", "size", "source_size", "target", "inclusion"]
    return drawn.select(*kept, _copy_count(F.col("sampled")).alias("copies"))


def mix_sources(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """The documents with all their columns, each as often as ``plan_mix`` takes it.

    A sample is all that ranks below its source's cut, so a document can tell by itself whether it is drawn. The texts
    are therefore joined with one row per source, and stay where they are unless those are too many to broadcast.
    """
    drawn, targets = _draw(documents, mix)
    sources = Lookup(
        null_safe_join(targets, _compute_source_cutoffs(drawn), ["source"], "left"),
        ["source"],
    )
    rows = sources.attach(
        _select_ranking_inputs(documents, mix),
        ["doc_id", "content"],
        keys_as_in=documents,
    )
    ranked = _with_pareto_ranks(rows, mix.seed)
    place = F.struct(*_SAMPLING_ORDER)
    copies = _copy_count(F.col("cut").isNull() | (place < F.col("cut")))
    mixed = ranked.select(F.inline(F.array_repeat("document", copies.cast("int"))))
    if sources.table.filter("drawn_at_cut > 0").isEmpty():
        return mixed

    # A cut falls among the repeats of a row, so they are numbered to draw just as many as planned.
    tied = ranked.filter((place == F.col("cut")) & (F.col("drawn_at_cut") > 0))
    tied = checkpoint(
        tied.select(
            "source",
            "drawn_at_cut",
            "document",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    numbered = running_in_slices(tied, ["source"], ["row"], turn=running_sum(F.lit(1)))
    return mixed.union(numbered.filter("turn <= drawn_at_cut").select("document.*"))


def _select_ranking_inputs(documents: DataFrame, mix: MixConfig) -> DataFrame:
    """What decides each row's rank, beside the whole ``document``."""
    unused = "_" * max(map(len, documents.columns))
    size = f"{unused}size"
    document = f"{unused}document"
    return documents.select(
        "*", word_count().alias(size), F.struct("*").alias(document)
    ).select(
        "doc_id",
        "source",
        F.xxhash64("source", F.isnull("source"), "text").alias("content"),
        F.col(size).alias("size"),
        F.greatest(mix.importance(F.col(size)), F.lit(1e-9)).alias("importance"),
        F.col(document).alias("document"),
    )


def _draw(documents: DataFrame, mix: MixConfig) -> tuple[DataFrame, DataFrame]:
    """Every row, without its text, with its rank and whether it is ``sampled``; and the sources with their targets."""
    sized = checkpoint(
        _select_ranking_inputs(documents, mix)
        .drop("document")
        .withColumn("row", F.monotonically_increasing_id())
    )
    # Decimals add up alike in any order, which keeps the probabilities the same on every run.
    weighted_size = F.sum(
        (F.col("size") * F.col("importance")).cast("decimal(38, 12)")
    ).cast("double")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), weighted_size.alias("weighted_size")
    )
    targets = Lookup(_with_targets(checkpoint(mix.weights(sources)), mix), ["source"])

    ranked = _with_pareto_ranks(targets.attach(sized, ["row"]), mix.seed)
    summed = running_in_slices(
        ranked,
        ["source"],
        [*_SAMPLING_ORDER, "row"],
        words_so_far=running_sum(F.col("size")),
    )
    sampled = F.col("words_so_far") - F.col("size") / 2 < F.col("sample_words")
    return summed.withColumn("sampled", sampled), targets.table


def _compute_source_cutoffs(drawn: DataFrame) -> DataFrame:
    """Each source's ``cut``, the first place in the draw at which a row is left out, and the rows ``drawn_at_cut``."""
    places = drawn.groupBy("source", F.struct(*_SAMPLING_ORDER).alias("cut")).agg(
        F.count_if("sampled").alias("drawn_at_cut"), F.count("*").alias("rows")
    )
    first = F.min(F.struct("cut", "drawn_at_cut")).alias("first")
    return (
        places.filter("drawn_at_cut < rows")
        .groupBy("source")
        .agg(first)
        .select("source", "first.*")
    )


def _copy_count(sampled: Column) -> Column:
    return F.when(
        F.col("size") > 0, F.col("whole_copies") + sampled.cast("long")
    ).otherwise(0)


def _with_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not exhausted make up for those that are."""
    supply = F.col("source_size").cast("double") * mix.max_copies
    level = 0.0
    while True:
        exhausted = F.col("weight") * level >= supply
        words, supplied, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(exhausted, supply).otherwise(0)),
            F.sum(F.when(~exhausted, F.col("weight").cast("decimal(38, 18)"))).cast(
                "double"
            ),
        ).first()
        raised = (mix.volume * words - supplied) / open_weight if open_weight else level
        if raised <= level:
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, supply)
            )
        level = raised


def _with_pareto_ranks(rows: DataFrame, seed: int) -> DataFrame:
    """Add the certain ``whole_copies``, the ``sample_words`` left to draw, and each ``inclusion`` and ``rank``."""
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sample_words = F.col("target") - whole_copies * F.col("source_size")
    share = F.try_divide(sample_words * F.col("importance"), F.col("weighted_size"))
    inclusion = F.least(F.coalesce(share, F.lit(0.0)), F.lit(1.0))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "content"), 12) + 0.5
    ) / 2**52
    rank = F.coalesce(
        F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion),
        F.lit(float("inf")),
    )
    return rows.withColumns(
        {
            "whole_copies": whole_copies,
            "sample_words": sample_words,
            "inclusion": inclusion,
            "rank": rank,
        }
    )
