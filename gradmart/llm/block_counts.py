"""Compute corpus-wide counts for tasks that each process one block of documents.

A table of all n-grams is as large as the corpus, so it cannot be broadcast, and joining it to one row per word would
shuffle many times the corpus size. Instead, each block sends its distinct keys and local counts to the shards that
own them, packed into one row per shard. Each shard sums the counts and responds to each block with the totals in
request order. Keys are hashes, so shards are balanced. Blocks and shards grow in number with the corpus, not in size.

With very many blocks, each (block, shard) row would hold very few keys, and a hot key would reach its shard once from
every block. In that case, counts use tree aggregation: a shard sums one key range for a subset of the blocks, then
sends requests to the next level as if it were a block itself. This bounds the fan-out and fan-in at every level.
"""

import itertools
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.llm.words import sizes_to_offsets
from gradmart.session import shuffle_partitions

BLOCK_BYTES = 4 * 2**20

# Per-row memory overhead, which bounds the block size even when the texts are empty.
ROW_BYTES = 32

# Maximum number of shards per sender. One level handles 4 GB of text, two handle 2 TB, and three handle 1 PB.
MAX_FAN_OUT = 512

_BLOCKS_PER_SHARD = 2
_ANSWERS = "sender int, kind int, shard int, counts binary"
_REQUESTS = f"{_ANSWERS}, labels binary, routes binary"


class KeyCounts(NamedTuple):
    """A block's distinct 64-bit ``keys`` in ascending order, with their local ``counts``.

    A key's high bits determine its shard. Optional ``labels`` are sent in place of the keys and identify them
    within the shard: either truncated keys to save bytes, or a second hash to guard against collisions.
    """

    keys: np.ndarray
    counts: np.ndarray
    labels: np.ndarray | None = None


# Keyed by kind. A plain numeric array is a self-message, which is returned to the block unchanged with its totals.
CountsByKind = dict[int, KeyCounts | np.ndarray]


class Blocks(NamedTuple):
    """Documents partitioned by the ``block`` column, and the number of ``shards`` that aggregate their counts."""

    rows: DataFrame
    shards: int

    @classmethod
    def numbered(cls, rows: DataFrame, count: int) -> "Blocks":
        """Create blocks from rows that already have a ``block`` ID less than ``count``."""
        return cls(
            _repartition_round_robin(rows, "block"), count // _BLOCKS_PER_SHARD + 1
        )

    @classmethod
    def at_random(cls, documents: DataFrame, block_bytes: int) -> "Blocks":
        """Hash-partition documents into blocks of about ``block_bytes``, spreading duplicate texts across blocks."""
        text_bytes, n_rows = documents.agg(
            F.sum(F.octet_length("text")), F.count("*")
        ).first()
        min_blocks = math.ceil(((text_bytes or 0) + ROW_BYTES * n_rows) / block_bytes)
        n_blocks = max(
            min_blocks, 2 * documents.sparkSession.sparkContext.defaultParallelism
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
        return cls.numbered(documents.withColumn("block", block_id), n_blocks)

    def add_up(
        self,
        count_func: Callable[..., CountsByKind],
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Sum the local counts of all blocks by kind and key, and return the responses to pass to ``apply``.

        ``count_func`` receives a block's documents, plus its totals from earlier ``responses`` if provided.
        """
        level = _Level.first(self.shards)

        def build_requests(documents: pa.Table, *totals: GlobalCounts) -> pa.Table:
            block = documents["block"][0].as_py()
            return pa.concat_tables(
                (
                    level.requests(block, kind, counts)
                    if isinstance(counts, KeyCounts)
                    else _build_self_message(block, kind, counts)
                )
                for kind, counts in count_func(documents, *totals).items()
            )

        return level.answer(self.apply(build_requests, _REQUESTS, responses))

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``func`` with each block's deterministically sorted documents, plus its totals from any ``responses``."""
        blocks = self.rows.groupBy("block")
        if responses is None:
            return blocks.applyInArrow(
                lambda documents: func(_sort_documents(documents)), schema
            )
        return blocks.cogroup(
            _repartition_round_robin(responses, "sender").groupBy("sender")
        ).applyInArrow(
            lambda documents, block_responses: func(
                _sort_documents(documents), GlobalCounts(block_responses)
            ),
            schema,
        )


class GlobalCounts:
    """The corpus-wide counts returned to one sender."""

    def __init__(self, responses: pa.Table):
        self._answers = responses.sort_by("shard")

    def of(self, kind: int) -> np.ndarray:
        """Return the corpus-wide count of each key requested for ``kind``, or the self-message payload."""
        segments = _decompress_segments(
            self._answers["counts"].filter(pc.equal(self._answers["kind"], kind))
        )
        return np.concatenate([np.zeros(0, np.uint64), *segments]).astype(np.int64)


class _Level(NamedTuple):
    """An aggregation level that splits keys into ``ranges`` and blocks into ``groups``. The last has one group."""

    fan_out: int
    ranges: int
    groups: int

    @classmethod
    def first(cls, n_shards: int) -> "_Level":
        n_levels = next(
            depth for depth in itertools.count(1) if MAX_FAN_OUT**depth >= n_shards
        )
        fan_out = math.ceil(n_shards ** (1 / n_levels))
        return cls(fan_out, fan_out, fan_out ** (n_levels - 1))

    def requests(self, sender: int, kind: int, key_counts: KeyCounts) -> pa.Table:
        """Build one request row per target shard. Routing keys are included only if another level follows."""
        routes = key_counts.keys >> 32
        group = sender // (self.ranges // self.fan_out) % self.groups
        range_ids, sizes = np.unique(routes * self.ranges >> 32, return_counts=True)
        offsets = sizes_to_offsets(sizes)
        labels = _compress_deltas(
            key_counts.keys if key_counts.labels is None else key_counts.labels, offsets
        )
        next_routes = (
            _compress_deltas(routes, offsets)
            if self.groups > 1
            else pa.nulls(len(range_ids), "binary")
        )
        return _build_shard_messages(
            sender,
            kind,
            group * self.ranges + range_ids,
            _compress_segments(key_counts.counts, offsets),
            labels,
            next_routes,
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the corpus-wide totals for this level's requests, recursing through any remaining levels."""
        shards = _repartition_round_robin(requests, "shard").groupBy("kind", "shard")
        if self.groups == 1:
            return shards.applyInArrow(
                lambda messages: _answers(messages, totals=None), _ANSWERS
            )
        next_level = _Level(
            self.fan_out, self.ranges * self.fan_out, self.groups // self.fan_out
        )

        def forward_requests(messages: pa.Table) -> pa.Table:
            if _are_self_messages(messages):
                return messages.slice(0, 0)
            return next_level.requests(
                messages["shard"][0].as_py(),
                messages["kind"][0].as_py(),
                _merge_requests(messages)[0],
            )

        totals = next_level.answer(shards.applyInArrow(forward_requests, _REQUESTS))
        return shards.cogroup(
            _repartition_round_robin(totals, "sender").groupBy("kind", "sender")
        ).applyInArrow(
            lambda messages, responses: _answers(messages, GlobalCounts(responses)),
            _ANSWERS,
        )


def _repartition_round_robin(rows: DataFrame, number: str) -> DataFrame:
    # Each task gets only a few blocks or shards, so hash partitioning would cause significant skew.
    return rows.repartitionById(shuffle_partitions(rows.sparkSession), number)


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _build_shard_messages(
    sender: int, kind: int, shard_ids: np.ndarray, *payloads: pa.Array
) -> pa.Table:
    headers = np.array(np.broadcast_arrays(sender, kind, shard_ids), np.int32)
    return pa.table(
        [*headers, *payloads], ["sender", "kind", "shard", "counts", "labels", "routes"]
    )


def _build_self_message(block: int, kind: int, numbers: np.ndarray) -> pa.Table:
    nulls = pa.nulls(1, "binary")
    return _build_shard_messages(
        block,
        kind,
        np.array([block]),
        _compress_segments(numbers, sizes_to_offsets([len(numbers)])),
        nulls,
        nulls,
    )


def _are_self_messages(messages: pa.Table) -> bool:
    return messages["labels"].null_count > 0


def _merge_requests(requests: pa.Table) -> tuple[KeyCounts, np.ndarray, np.ndarray]:
    """Return a shard's merged counts, the index of each requested key in them, and the request offsets."""
    request_labels = _decompress_deltas(requests["labels"])
    labels, key_indices = np.unique(np.concatenate(request_labels), return_inverse=True)
    keys = np.zeros_like(labels)
    if not requests["routes"].null_count:
        np.maximum.at(
            keys,
            key_indices,
            np.concatenate(_decompress_deltas(requests["routes"])) << 32,
        )
        order = np.argsort(keys, stable=True)
        keys = keys[order]
        labels = labels[order]
        key_indices = np.argsort(order)[key_indices]
    counts = np.bincount(
        key_indices, weights=np.concatenate(_decompress_segments(requests["counts"]))
    )
    return (
        KeyCounts(keys, counts, labels),
        key_indices,
        sizes_to_offsets([len(segment) for segment in request_labels]),
    )


def _answers(requests: pa.Table, totals: GlobalCounts | None) -> pa.Table:
    responses = requests.drop_columns(["labels", "routes"])
    if _are_self_messages(requests):
        return responses
    merged, key_indices, offsets = _merge_requests(requests)
    counts = totals.of(requests["kind"][0].as_py()) if totals else merged.counts
    return responses.drop_columns("counts").append_column(
        "counts", _compress_segments(counts[key_indices], offsets)
    )


def _compress_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each segment with zstd, byte-shuffling it first to group the zero bytes together."""
    compressor = zstandard.ZstdCompressor(level=1)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return pa.array(
        [
            compressor.compress(value_bytes[a:b].T.tobytes())
            for a, b in zip(offsets, offsets[1:])
        ],
        pa.binary(),
    )


def _decompress_segments(segments: pa.ChunkedArray) -> list[np.ndarray]:
    buffers = map(zstandard.ZstdDecompressor().decompress, segments.to_pylist())
    return [
        np.frombuffer(buffer, np.uint8).reshape(8, -1).T.ravel().view("<u8")
        for buffer in buffers
    ]


def _compress_deltas(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each segment, then apply ``_compress_segments``. Sorted values produce small deltas."""
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return _compress_segments(deltas, offsets)


def _decompress_deltas(segments: pa.ChunkedArray) -> list[np.ndarray]:
    return [deltas.cumsum() for deltas in _decompress_segments(segments)]
