"""Compute per-language text likelihoods with a naive Bayes model of byte trigrams."""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradmart.llm.words import Texts, segment_ids, segment_sums, text_slices, utf8_bytes

# Trigram hash width. This gives several times as many buckets as a language has trigrams, at 256 kB per profile.
_TRIGRAM_BITS = 16
MAX_LANGUAGES = 512

_PSEUDO_COUNTS = 1_000

# Each byte appears in three overlapping trigrams, so the summed log-likelihoods count it three times.
_OVERLAP = 3

# Map lowercase ASCII letters and non-ASCII bytes to themselves, and all other bytes to a space.
_LETTER_LOOKUP = np.array(
    [byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)],
    np.uint32,
)


class LanguageProfiles(NamedTuple):
    """Trigram log-probabilities for each language, and a mask (``familiar``) of the trigrams seen in training."""

    languages: list[str]
    log_probabilities: np.ndarray
    familiar: np.ndarray

    def evidence(self, spark: SparkSession, text: Column | str) -> Column:
        """Return per-language ``log_likelihoods`` and the counts of all ``trigrams`` and known (``familiar``) ones."""
        broadcast_model = spark.sparkContext.broadcast(
            (self.log_probabilities, self.familiar)
        )

        @F.arrow_udf("log_likelihoods array<double>, trigrams long, familiar long")
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = text_slices([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [
                    _compute_log_likelihoods(batch["text"], *broadcast_model.value)
                    for batch in batches
                ]
            )

        return score_texts(F.make_valid_utf8(text))


def parse_language_code(tag: Column | str) -> Column:
    """Extract the lowercase two- or three-letter language code from a tag such as ``en-GB``, or null if absent."""
    return F.nullif(
        F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)), F.lit("")
    )


def fit_language_profiles(
    documents: DataFrame, max_per_language: int = 1_000
) -> LanguageProfiles:
    """Fit profiles on ``text`` and ``lang``, hash-sampling up to ``max_per_language`` documents per language.

    Texts are deduplicated within each language. Rows with no letters or no language code are ignored.
    """
    sample_key = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2**53
    ).alias("draw")
    labelled = documents.select(
        parse_language_code("lang").alias("lang"), sample_key, "text"
    ).filter("lang IS NOT NULL")
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The labels name more than the {MAX_LANGUAGES} languages whose profiles can be broadcast."
        )

    # Downsample to about twice the limit first, to bound the rows of one language that are shuffled to a single task.
    fractions = json.dumps(
        {
            language: 2 * max_per_language / count
            for language, count in doc_counts.items()
        }
    )
    candidates = labelled.filter(
        F.col("draw")
        < F.from_json(F.lit(fractions), "map<string, double>")[F.col("lang")]
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    ranked = (
        candidates.select("lang", F.make_valid_utf8("text").alias("text"))
        .distinct()
        .withColumn("place", rank)
    )
    sample = ranked.filter(F.col("place") <= max_per_language)
    partial_counts = sample.mapInArrow(
        _count_trigrams, "lang string, trigram long, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages, language_ids = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(languages), 2**_TRIGRAM_BITS))
    counts[language_ids, totals["trigram"].to_numpy()] = totals["count"].to_numpy()
    # Smooth towards the mean distribution so that a trigram unseen in training is about equally unlikely in all languages.
    language_totals = counts.sum(axis=1, keepdims=True)
    background = (counts / language_totals).sum(axis=0) / max(len(languages), 1)
    probs = (counts + _PSEUDO_COUNTS * background) / (language_totals + _PSEUDO_COUNTS)
    floored_probs = 0.99 * probs + 0.01 / 2**_TRIGRAM_BITS
    return LanguageProfiles(
        languages.tolist(), np.log(floored_probs).astype(np.float32), background > 0
    )


def _hash_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the trigrams centred on each letter byte, and the document offsets into them."""
    data, byte_offsets = utf8_bytes(pc.utf8_lower(texts), b" ")
    letters = _LETTER_LOOKUP.take(data)
    centres = np.flatnonzero(letters != 0x20)
    trigrams = (np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)).take(
        centres
    )
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - _TRIGRAM_BITS).astype(
        np.int64
    ), centres.searchsorted(byte_offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        trigrams, offsets = _hash_trigrams(batch["text"])
        languages = batch["lang"].dictionary_encode()
        language_ids = languages.indices.to_numpy().astype(np.int64)[
            segment_ids(offsets)
        ]
        keys, counts = np.unique(
            language_ids << _TRIGRAM_BITS | trigrams, return_counts=True
        )
        language_ids, trigram_ids = np.divmod(keys, 2**_TRIGRAM_BITS)
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(language_ids),
                "trigram": trigram_ids,
                "count": counts,
            }
        )


def _compute_log_likelihoods(
    texts: Texts, log_probs: np.ndarray, known_mask: np.ndarray
) -> pa.Array:
    trigrams, offsets = _hash_trigrams(texts)
    sums = np.array(
        [segment_sums(profile.take(trigrams), offsets) for profile in log_probs],
        np.float64,
    )
    log_likelihoods = pa.ListArray.from_arrays(
        np.arange(len(offsets)) * len(log_probs), sums.T.ravel() / _OVERLAP
    )
    fields = [
        log_likelihoods,
        pa.array(np.diff(offsets)),
        pa.array(segment_sums(known_mask.take(trigrams), offsets)),
    ]
    return pa.StructArray.from_arrays(
        fields, ["log_likelihoods", "trigrams", "familiar"]
    )
