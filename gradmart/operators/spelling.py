"""Similarity self-join that finds all string pairs at edit distance 1 without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.session import checkpoint, shuffle_partitions


def one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return one row per unordered pair (``a``, ``b``) of values one insertion, deletion or substitution apart.

    The join keys are patterns with a single wildcard. A substitution pattern replaces one character with the wildcard,
    and an insertion pattern inserts it at one position. Two strings are one edit apart if and only if a substitution
    pattern of one equals a substitution or insertion pattern of the other, so joining on patterns yields only matches.
    However many strings are similar, the number that share a pattern is bounded by the alphabet size.
    """
    distinct_texts = (
        df.select(F.col(column).alias("text")).filter("text IS NOT NULL").distinct()
    )
    partitioned = distinct_texts.repartition(
        shuffle_partitions(df.sparkSession), "text"
    )
    texts_with_id = checkpoint(
        partitioned.withColumn("id", F.monotonically_increasing_id())
    )

    def build_patterns(masked_chars: int) -> DataFrame:
        eligible_texts = texts_with_id.filter(F.length("text") >= masked_chars)
        positions = eligible_texts.withColumn(
            "kept", F.explode(F.sequence(F.lit(0), F.length("text") - masked_chars))
        )
        prefix = F.left("text", "kept")
        suffix = F.substr("text", F.col("kept") + (masked_chars + 1))
        return positions.select(
            F.xxhash64("kept", prefix, suffix).alias("pattern"), "id"
        )

    substitution_patterns = build_patterns(masked_chars=1).toDF("pattern", "id_b")
    substitutions = (
        substitution_patterns.toDF("pattern", "id_a")
        .join(substitution_patterns.hint("merge"), "pattern")
        .filter("id_a < id_b")
    )
    insertions = (
        build_patterns(masked_chars=0)
        .toDF("pattern", "id_a")
        .join(substitution_patterns.hint("merge"), "pattern")
    )
    candidates = substitutions.unionByName(insertions).select("id_a", "id_b").distinct()
    pairs = candidates.join(texts_with_id.toDF("a", "id_a"), "id_a").join(
        texts_with_id.toDF("b", "id_b"), "id_b"
    )
    # Patterns are joined by hash, so verify the edit distance to rule out collisions.
    return pairs.filter(F.levenshtein("a", "b", 1) == 1).select("a", "b")
