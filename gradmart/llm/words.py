"""Vectorized word splitting and n-gram hashing for batches of texts within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Texts = pa.Array | pa.ChunkedArray

# Sized so that a slice's intermediate arrays fit in the CPU cache.
_SLICE_BYTES = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Byte spans of the words in a batch of texts, delimited by ASCII whitespace.

    ``data`` holds the texts, each followed by a line feed. Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t``
    contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = (self.ends - self.starts).astype(np.uint64)
        hashes = mix64(
            mix64(uint64_view[self.starts] << (64 - 8 * np.minimum(lengths, 8)))
            + lengths
        )
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = combine(
            hashes[over_8_bytes], uint64_view[self.ends[over_8_bytes] - 8]
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = np.fromiter(
            (xxhash.xxh3_64_intdigest(padded[a:b]) for a, b in spans), np.uint64
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(text_ends)) + width <= text_ends)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``mask`` with single spaces."""
        words_and_gaps = byte_strings(
            self.data, np.append(np.stack([self.starts, self.ends], 1), len(self.data))
        )
        positions = np.flatnonzero(mask)
        by_text = pa.LargeListArray.from_arrays(
            positions.searchsorted(self.bounds), words_and_gaps.take(2 * positions)
        )
        return (
            pc.binary_join(by_text, pa.scalar(b" ", pa.large_binary()))
            .cast(pa.binary())
            .view(pa.string())
        )


def split_words(texts: Texts) -> Words:
    """Split each text on ASCII whitespace. Null texts have no words."""
    data, offsets = utf8_bytes(texts, b"\n")
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, starts.searchsorted(offsets))


def utf8_bytes(texts: Texts, terminator: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text and return the concatenated bytes and text offsets."""
    empty, terminator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
    )
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, terminator
    )
    return raw_bytes(
        terminated.combine_chunks()
        if isinstance(terminated, pa.ChunkedArray)
        else terminated
    )


def raw_bytes(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of the data and offset buffers. The array must be unsliced and contain no nulls."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of ``text`` to limit working memory. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((sizes.cumsum() - sizes) // _SLICE_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _HASH_MULTIPLIER + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def window_coverage_mask(
    window_starts: np.ndarray, width: int, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any window. ``window_starts`` must be distinct."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[window_starts] = 1
    deltas[window_starts + width] -= 1
    return deltas.cumsum()[:-1] > 0


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments. The segments must cover all values."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums
