"""Quality filtering by labelling lines as content or boilerplate.

A conditional random field (CRF) labels all lines of a text jointly, so short lines are classified in context. A
document is kept if it passes two count-based rules and enough of its words are in content lines. Labelling takes a
single pass over the texts and requires no shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.llm.line_crf import LineCrf, fit_crf
from gradmart.llm.words import (
    Texts,
    Words,
    byte_strings,
    window_coverage_mask,
    segment_ids,
    segment_sums,
    split_words,
    text_slices,
    window_hashes,
)

SYMBOLS = "#*$%&|<>"
FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "capital_share",
    "digit_share",
    "repeated_word_share",
    "ends_sentence",
    "repeats_earlier_line",
)

_REPEAT_WINDOW = 3
_PASSAGE_LINES = 4
_CHAIN_LINES = 32
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in trigrams repeated
    within the document and at least ``min_content_share`` of them in content lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 20_000,
) -> LineCrf:
    """Train the line CRF from document ratings. ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Lines from good documents are labelled as content unless they duplicate an earlier line; all others are boilerplate.
    Short passages are concatenated in random order so that the model sees label transitions as well as runs. Training
    uses at most ``max_lines`` lines from ``max_documents`` rated documents, sampled by hash. A document with multiple
    ratings gets the lowest. With no ratings, the model labels every line as content.
    """
    ratings = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    sampled_ratings = ratings.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    rated_docs = documents.select("doc_id", "text").join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    lines = rated_docs.select(
        F.xxhash64("doc_id", "text").alias("draw"), "good", "text"
    ).mapInArrow(
        _extract_training_lines,
        "draw long, line long, content boolean, features array<double>",
    )
    passage_hash = F.xxhash64("draw", F.floor(F.col("line") / _PASSAGE_LINES))
    sample = (
        lines.orderBy(passage_hash, "line")
        .limit(max_lines)
        .select("content", "features")
        .collect()
    )

    chain_length = max(1, min(_CHAIN_LINES, len(sample)))
    sample = sample[: len(sample) // chain_length * chain_length]
    features = np.array([line.features for line in sample]).reshape(
        -1, chain_length, len(FEATURES)
    )
    return fit_crf(
        features, np.array([line.content for line in sample]).reshape(-1, chain_length)
    )


def assess_quality(
    documents: DataFrame, model: LineCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text statistics, line classification results and the ``kept`` flag for every row.

    The statistics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``;
    ``failed_counts`` is true if the text fails a count-based rule. ``boilerplate_lines`` holds zero-based line numbers,
    and ``content_share`` is the fraction of words outside those lines. Lines without words are not labelled. A null or
    blank text has all counts 0 and is not kept. Duplicate rows are preserved, and ``doc_id`` may be null.
    """
    assessed = documents.select(
        "doc_id", _assessment_column(model, rules).alias("assessment")
    )
    return assessed.select("doc_id", "assessment.*")


def drop_low_quality(
    documents: DataFrame, model: LineCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the documents that ``assess_quality`` marks as ``kept``, preserving all columns."""
    return documents.filter(_assessment_column(model, rules)["kept"])


def _assessment_column(model: LineCrf, rules: QualityRules) -> Column:
    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)

    @F.arrow_udf(
        f"{counts_schema}, content_share double, boilerplate_lines array<long>"
    )
    def label_lines(texts: pa.Array) -> pa.Array:
        batches = text_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_assess_texts(batch["text"], model) for batch in batches]
        )

    metrics = label_lines("text")
    n_words = metrics["n_words"]
    failed_counts = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    passes_filter = ~failed_counts & (
        metrics["content_share"] >= rules.min_content_share
    )
    return metrics.withField("failed_counts", failed_counts).withField(
        "kept", passes_filter
    )


class _LineFeatures:
    """The ``counts``, ``features`` and per-text line ``numbers`` of the non-blank lines in a batch of texts."""

    def __init__(self, texts: Texts):
        words = split_words(texts)
        offsets = np.insert(np.flatnonzero(words.data == ord("\n")) + 1, 0, 0)
        first_lines = np.insert(
            np.cumsum(pc.count_substring(texts, "\n").fill_null(0).to_numpy() + 1), 0, 0
        )
        word_bounds = words.starts.searchsorted(offsets)
        nonblank_lines = np.flatnonzero(np.diff(word_bounds))
        self.bounds = nonblank_lines.searchsorted(first_lines)
        self.text_of = segment_ids(self.bounds)
        self.numbers = nonblank_lines - first_lines[self.text_of]

        def count_bytes(values: bytes) -> np.ndarray:
            byte_mask = np.isin(np.arange(256), list(values))
            return np.diff(
                np.flatnonzero(byte_mask.take(words.data)).searchsorted(offsets)
            )[nonblank_lines]

        n_words = np.diff(word_bounds)[nonblank_lines]
        n_continuation_bytes = count_bytes(bytes(range(0x80, 0xC0)))
        n_chars = (
            segment_sums(words.ends - words.starts, word_bounds)[nonblank_lines]
            - n_continuation_bytes
        )
        n_symbols = count_bytes(SYMBOLS.encode())
        n_repeat_words = segment_sums(_repeated_phrase_mask(words), word_bounds)[
            nonblank_lines
        ]
        is_duplicate = _duplicate_line_mask(
            byte_strings(words.data, offsets).take(nonblank_lines), self.text_of
        )
        last_bytes = words.data[words.ends[word_bounds[nonblank_lines + 1] - 1] - 1]
        self.counts = dict(
            zip(
                _COUNT_COLUMNS,
                (n_words, n_chars, n_symbols, is_duplicate, n_repeat_words),
            )
        )
        features = {
            "bias": np.ones(len(nonblank_lines)),
            "log_words": np.log(np.minimum(n_words, 200)),
            "log_word_length": np.log(np.minimum(n_chars / n_words, 30)),
            "symbols_per_word": np.minimum(n_symbols / n_words, 0.5),
            "exclamations_per_word": np.minimum(count_bytes(b"!") / n_words, 1),
            "capital_share": count_bytes(string.ascii_uppercase.encode()) / n_chars,
            "digit_share": count_bytes(string.digits.encode()) / n_chars,
            "repeated_word_share": n_repeat_words / n_words,
            "ends_sentence": np.isin(last_bytes, list(b'.?!"')),
            "repeats_earlier_line": is_duplicate,
        }
        self.features = np.column_stack([features[name] for name in FEATURES])


def _repeated_phrase_mask(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    phrase_hashes = window_hashes(
        words.hashes() + segment_ids(words.bounds).astype(np.uint64), _REPEAT_WINDOW
    )[starts]
    _, inverse, counts = np.unique(
        phrase_hashes, return_inverse=True, return_counts=True
    )
    return window_coverage_mask(
        starts[counts[inverse] > 1], _REPEAT_WINDOW, len(words.starts)
    )


def _duplicate_line_mask(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    keys = text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _extract_training_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        lines = _LineFeatures(batch["text"])
        offsets = np.arange(len(lines.numbers) + 1) * len(FEATURES)
        yield pa.record_batch(
            {
                "draw": batch["draw"].take(lines.text_of),
                "line": lines.numbers,
                "content": pc.and_not(
                    batch["good"].take(lines.text_of), lines.counts["n_dup_lines"]
                ),
                "features": pa.ListArray.from_arrays(offsets, lines.features.ravel()),
            }
        )


def _assess_texts(texts: Texts, model: LineCrf) -> pa.Array:
    lines = _LineFeatures(texts)
    is_content = model.decode(lines.features, lines.bounds)
    counts = {
        name: segment_sums(values, lines.bounds)
        for name, values in lines.counts.items()
    }
    share = segment_sums(
        lines.counts["n_words"] * is_content, lines.bounds
    ) / np.maximum(counts["n_words"], 1)
    boilerplate = np.flatnonzero(~is_content)
    line_numbers = pa.ListArray.from_arrays(
        boilerplate.searchsorted(lines.bounds), lines.numbers[boilerplate]
    )
    return pa.record_batch(
        {**counts, "content_share": share, "boilerplate_lines": line_numbers}
    ).to_struct_array()
