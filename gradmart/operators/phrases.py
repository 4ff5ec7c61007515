"""Match phrases in text using n-gram equi-joins instead of a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.functions.text import normalize_words, words
from gradmart.operators.joins import Lookup


def normalize_phrase(text: Column | str) -> Column:
    """Normalize text to lowercase words and numbers separated by single spaces."""
    return normalize_words(text, digits=True)


def with_mentioned_phrases(
    df: DataFrame, text_col: str, phrases: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and distinct ``phrase`` whose words occur consecutively in ``text_col``.

    ``phrases`` must have a ``phrase`` column produced by ``normalize_phrase``. N-grams are generated only for the
    lengths found in ``phrases``, then joined against it. ``salt_cols`` names columns that distinguish the input rows.
    """
    phrase_lookup = Lookup(
        phrases.select("phrase").filter("phrase != ''").distinct(), ["phrase"]
    )
    # Safe to collect: the number of distinct lengths is bounded by the word count of the longest phrase.
    lengths = phrase_lookup.table.agg(
        F.collect_set(F.size(F.split("phrase", " ")))
    ).first()[0]

    def build_ngrams(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size("_words") - length + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice("_words", start, length), " ")
        )

    valid_lengths = F.filter(
        F.lit(sorted(lengths)).cast("array<int>"),
        lambda length: length <= F.size("_words"),
    )
    tokenized = df.withColumn("_words", words(text_col, digits=True))
    ngrams = tokenized.withColumn(
        "phrase",
        F.explode(
            F.array_distinct(F.flatten(F.transform(valid_lengths, build_ngrams)))
        ),
    )
    return phrase_lookup.attach(ngrams.drop("_words"), salt_cols, "left_semi")
