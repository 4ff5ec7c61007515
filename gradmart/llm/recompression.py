"""Detect and remove duplicated passages using recompression.

Each recompression round replaces runs of the same symbol, and then pairs of a "left" and a "right" symbol, with new
symbols. A symbol's name is a hash of its parts and its side is a hash of its name, so names are globally consistent
without a shared dictionary, and identical passages get identical symbols except near their boundaries.

Each symbol records its context, the span of words that determines it. A window's anchor is the longest symbol whose
context lies entirely inside the window, so identical windows always have the same anchor. One pass over the corpus
finds duplicate anchors, and a second verifies only the windows with those anchors, using a digest of their words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.llm.block_counts import (
    BLOCK_BYTES,
    Blocks,
    CountsByKind,
    KeyCounts,
    GlobalCounts,
)
from gradmart.llm.words import (
    Words,
    combine,
    window_coverage_mask,
    mix64,
    segment_sums,
    split_words,
    window_hashes,
)

_ANCHORS, _WINDOWS, _CANDIDATE_GAPS = range(3)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    rounds: int = 6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a span of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document, and duplicates are detected on the original
    input. Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (ranges of word positions, end exclusive) and
    ``text`` (the remaining words joined by single spaces). ``rounds`` only affects how many windows need verification,
    not the result.

    A null text has no words and is returned as an empty string. Duplicate rows count as repeated text, and each
    produces an output row. ``doc_id`` may be null.
    """
    blocks = Blocks.at_random(
        documents.select(F.col("doc_id").cast("long"), "text"), block_bytes
    )

    def count_anchors(block: pa.Table) -> CountsByKind:
        return {_ANCHORS: _ParsedBlock(block, window, rounds).anchor_tally()}

    def count_windows(block: pa.Table, totals: GlobalCounts) -> CountsByKind:
        parsed = _ParsedBlock(block, window, rounds)
        candidates = parsed.starts[totals.of(_ANCHORS)[parsed.anchor_of_window] > 1]
        return {
            _WINDOWS: _window_digests(parsed.hashes, candidates, window),
            _CANDIDATE_GAPS: np.diff(candidates, prepend=0),
        }

    def remove_duplicates(block: pa.Table, totals: GlobalCounts) -> pa.Table:
        words = split_words(block["text"])
        candidates = totals.of(_CANDIDATE_GAPS).cumsum()
        _, inverse = np.unique(
            window_hashes(words.hashes(), window)[candidates], return_inverse=True
        )
        duplicate_starts = candidates[totals.of(_WINDOWS)[inverse] > 1]
        return _remove_words(
            block,
            words,
            window_coverage_mask(duplicate_starts, window, len(words.starts)),
        )

    return blocks.apply(
        remove_duplicates,
        _RESULT_SCHEMA,
        blocks.add_up(count_windows, blocks.add_up(count_anchors)),
    )


class Symbols(NamedTuple):
    """Symbols and their lengths in words. Each is produced wherever its context, ``first`` to ``last``, occurs."""

    names: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(field[indices] for field in self))

    def ranks(self) -> np.ndarray:
        """Return a rank that identifies each symbol and is higher for longer symbols."""
        return np.minimum(self.lengths, 63).astype(np.uint64) << 58 | self.names >> 6


def recompress(word_hashes: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the initial word-level symbols, then the new symbols created by each compression step."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    sequence = Symbols(word_hashes, np.ones_like(positions), positions, positions)
    yield sequence
    for round_number in range(rounds if len(word_hashes) else 0):
        sequence, runs = _compress_runs(sequence, len(word_hashes))
        yield sequence.take(runs)
        sequence, pairs = _compress_pairs(sequence, len(word_hashes), round_number)
        yield sequence.take(pairs)


def window_anchors(symbols: Symbols, n_words: int, window: int) -> np.ndarray:
    """For the window starting at each word, return the highest rank among the symbols whose context it contains."""
    symbols = symbols.take(
        np.flatnonzero((symbols.first >= 0) & (symbols.last - symbols.first < window))
    )
    min_starts = np.maximum(symbols.last - window + 1, 0)
    max_starts = symbols.first
    ranks = symbols.ranks()
    # Reverse sparse table: cover each symbol's range of windows with two intervals of length 2**level, then halve the
    # intervals at each level to propagate the maximum down to individual windows.
    levels = np.frexp(max_starts - min_starts + 1)[1] - 1
    anchors = np.zeros(n_words, np.uint64)
    for level in reversed(range(window.bit_length())):
        size = 2**level
        indices = np.flatnonzero(levels == level)
        anchors[size:] = np.maximum(anchors[size:], anchors[:-size])
        np.maximum.at(anchors, min_starts[indices], ranks[indices])
        np.maximum.at(anchors, max_starts[indices] - size + 1, ranks[indices])
    return anchors


def _compress_runs(sequence: Symbols, n_words: int) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols, returning the compressed sequence and the indices of the new symbols.

    A run's context includes the adjacent symbols, since they determine its boundaries.
    """
    heads, tails = _group_bounds(sequence.names[1:] == sequence.names[:-1])
    runs = np.flatnonzero(tails > heads)
    names = sequence.names[heads]
    repeats = (tails - heads + 1).astype(np.int32)
    names[runs] = combine(names[runs], repeats[runs].astype(np.uint64))
    return (
        Symbols(
            names,
            sequence.lengths[heads] * repeats,
            *_context_bounds(sequence, heads - 1, tails + 1, n_words)
        ),
        runs,
    )


def _compress_pairs(
    sequence: Symbols, n_words: int, round_number: int
) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs, returning the compressed sequence and the indices of the new symbols.

    An unpaired symbol's context includes the neighbour that it could not be paired with.
    """
    is_left = (sequence.names >> (round_number % 64) & 1).astype(bool)
    heads, tails = _group_bounds(is_left[:-1] & ~is_left[1:])
    pairs = np.flatnonzero(tails > heads)
    names = sequence.names[heads]
    lengths = sequence.lengths[heads]
    names[pairs] = combine(names[pairs], sequence.names[tails[pairs]])
    lengths[pairs] += sequence.lengths[tails[pairs]]
    context = _context_bounds(
        sequence, heads - ~is_left[heads], tails + is_left[tails], n_words
    )
    return Symbols(names, lengths, *context), pairs


def _group_bounds(merge_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group of merged symbols."""
    boundaries = np.flatnonzero(np.concatenate([[True], ~merge_with_next, [True]]))
    return boundaries[:-1], boundaries[1:] - 1


def _context_bounds(
    sequence: Symbols, left: np.ndarray, right: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word positions of the context of the symbols from ``left`` to ``right``.

    Indices past either end of the sequence map to the sentinel positions -1 and ``n_words``.
    """
    return (
        np.insert(sequence.first, 0, -1)[left + 1],
        np.append(sequence.last, np.int32(n_words))[right],
    )


class _ParsedBlock:
    """A block's words and the anchor of each window.

    The texts are parsed as one sequence, which is safe because an anchor depends only on the words inside its window.
    """

    def __init__(self, block: pa.Table, window: int, rounds: int):
        self.window = window
        self.words = split_words(block["text"])
        self.hashes = self.words.hashes()
        self.symbols = Symbols(
            *map(np.concatenate, zip(*recompress(self.hashes, rounds)))
        )
        self.starts = self.words.window_starts(window)
        anchors = window_anchors(self.symbols, len(self.hashes), window)[self.starts]
        is_run_start = np.diff(anchors, prepend=np.uint64(0)) != 0
        self.anchor_keys, inverse = np.unique(
            mix64(anchors[is_run_start]), return_inverse=True
        )
        self.anchor_of_window = inverse[is_run_start.cumsum() - 1]

    def anchor_tally(self) -> KeyCounts:
        """Count the occurrences of each anchor among the block's symbols."""
        keys = np.sort(mix64(self.symbols.ranks()))
        counts = keys.searchsorted(self.anchor_keys, "right") - keys.searchsorted(
            self.anchor_keys
        )
        return KeyCounts(self.anchor_keys, counts)


def _window_digests(hashes: np.ndarray, starts: np.ndarray, window: int) -> KeyCounts:
    """Count the windows at ``starts``, identifying each by two independent hashes of its words."""
    keys, inverse, counts = np.unique(
        window_hashes(hashes, window)[starts], return_inverse=True, return_counts=True
    )
    secondary_hashes = np.empty_like(keys)
    secondary_hashes[inverse] = window_hashes(mix64(hashes), window)[starts]
    return KeyCounts(keys, counts, secondary_hashes)


def _remove_words(block: pa.Table, words: Words, is_removed: np.ndarray) -> pa.Table:
    mid_span = np.append(is_removed, False) & np.insert(is_removed, 0, False)
    mid_span[words.bounds] = False
    starts = np.flatnonzero(is_removed & ~mid_span[:-1])
    ends = np.flatnonzero(is_removed & ~mid_span[1:]) + 1
    span_offsets = starts.searchsorted(words.bounds)
    text_starts = np.repeat(words.bounds[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": segment_sums(is_removed, words.bounds),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "text": words.joined(~is_removed),
        }
    )
