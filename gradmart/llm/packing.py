"""Pack related documents into training sequences using BM25 retrieval.

Each sequence starts with a seed document, whose full text is the query, and is filled with the highest-scoring unused
documents in the corpus. If a document overflows a sequence, its remainder seeds a later one, or becomes a candidate
again if there are more remainders than seeds. Only the final sequence needs padding.

The executors search all shards for one batch of seeds at a time, and hits are then assigned in seed order. A seed whose
hits were consumed by earlier seeds is retried in the next batch, so it never falls back to a lower-scoring document.
Runtime is quadratic in corpus size. The driver holds one batch's terms and hits, both compressed, plus one bit per
document.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.llm.block_counts import BLOCK_BYTES, ROW_BYTES, Blocks
from gradmart.llm.expressions import constant_array, text_or_empty
from gradmart.llm.retrieval import TEXT_BITS, Bm25Index
from gradmart.llm.storage import compress_column, decompress_column, stored
from gradmart.llm.tokenizing import ID_TYPE, Encoder
from gradmart.llm.words import sizes_to_offsets, byte_strings
from gradmart.session import shuffle_partitions

# Maximum number of seeds per batch, and the total number of hits fetched across those seeds.
_BATCH_SEEDS, _BATCH_HITS = 2048, 2**20

# Prune the index to the unfinished documents whenever only this fraction of its tokens remains to be packed.
_NARROW_AT = 0.7

_PLACES_PER_WRITE = 2**17
_PLACE_TYPE = np.dtype("i4, i8, i8, i8, i8, i8, f8")
_PLACES = "block int, place long, start long, length long, sequence_id long, offset long, relevance double"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, relevance double, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 2048,
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces that fill sequences of ``window`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian 32-bit integers.
    ``relevance`` is its BM25 retrieval score, or null for a seed. Sequences are numbered in the order they were filled.
    ``shard_bytes`` limits how much text a task holds at a time; neighbours are retrieved from all shards.

    A null text yields only ``eos_id``, and ``doc_id`` may be null. Duplicate rows are packed separately, but an exact
    copy of the seed's text is treated as unrelated to it. Score ties are broken by the smaller ``doc_id``.
    """
    if shard_bytes > ROW_BYTES << TEXT_BITS:
        raise ValueError(f"A shard holds {ROW_BYTES << TEXT_BITS} bytes at most.")
    encoder = Encoder(documents.sparkSession, tokenizer_file)
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    shards = _build_sorted_shards(texts, shard_bytes)
    index = Bm25Index(shards, encoder)
    try:
        placements = _write_placements(
            documents.sparkSession, _Packer(index, window).places()
        )
    finally:
        index.widen()
    by_shard = placements.repartitionById(
        shuffle_partitions(documents.sparkSession), "block"
    ).groupBy("block")
    cogrouped = shards.rows.groupBy("block").cogroup(by_shard)
    return cogrouped.applyInArrow(
        lambda shard, places: _split_into_pieces(shard, places, encoder, eos_id),
        _PIECES,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return each sequence's ``doc_ids``, ``n_tokens`` and ``ids``, padded unless ``n_tokens`` is a power of two."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    pad_length = (
        F.when(F.bit_count("n_tokens") > 1, window - F.col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    doc_ids = F.col("pieces.doc_id").alias("doc_ids")
    return sequences.select(
        "sequence_id", doc_ids, "n_tokens", F.concat(ids, padding).alias("ids")
    )


def _build_sorted_shards(texts: DataFrame, shard_bytes: int) -> Blocks:
    """Sort by ``doc_id`` and start a new shard every ``shard_bytes``. Each shard is one row of compressed columns."""

    def assign_local_shard_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        byte_offset = 0
        for batch in batches:
            starts = byte_offset + sizes_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
            )
            byte_offset = starts[-1]
            runs = np.unique(
                starts[:-1] // shard_bytes, return_index=True, return_counts=True
            )
            yield from (
                (int(block), batch.slice(first_row, count))
                for block, first_row, count in zip(*runs)
            )

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, parts in itertools.groupby(
            assign_local_shard_ids(batches), lambda part: part[0]
        ):
            shard = pa.Table.from_batches([batch for _, batch in parts])
            columns = {
                name: [compress_column(shard[name])] for name in ("doc_id", "text")
            }
            yield pa.record_batch({**columns, "block": pa.array([block], pa.int32())})

    by_id = F.asc_nulls_last("doc_id")
    sorted_texts = texts.repartitionByRange(
        by_id, F.xxhash64("text")
    ).sortWithinPartitions(by_id, "text")
    local_shards = sorted_texts.mapInArrow(
        compress_shards, "doc_id binary, text binary, block int"
    )
    shards = stored(local_shards.withColumn("task", F.spark_partition_id()))
    counts = dict(shards.groupBy("task").agg(F.max("block") + 1).collect())
    task_offsets = sizes_to_offsets(
        [counts.get(task, 0) for task in range(max(counts, default=0) + 1)]
    ).tolist()
    block = F.get(constant_array(task_offsets, "int"), F.col("task")) + F.col("block")
    return Blocks.numbered(
        shards.select("doc_id", "text", block.alias("block")), task_offsets[-1]
    )


class _Packer:
    """Assigns pieces to sequences using only document numbers, token counts and retrieval scores."""

    def __init__(self, index: Bm25Index, window: int):
        self._index = index
        self._window = window
        self._placed = 0
        counts = sorted(index.counts.items())
        self._unfinished = {
            block: np.packbits(np.ones(count, bool), bitorder="little")
            for block, count in counts
        }
        # The next token offset of each partially packed document, and the documents no longer available in this batch.
        self._rests: dict[int, int] = {}
        self._taken: set[int] = set()

    def places(self) -> Iterator[tuple]:
        """Yield one placement per piece, in sequence order, matching the ``_PLACES`` schema."""
        batch_size = _BATCH_SEEDS
        prune_threshold = self._index.total_size
        while remaining_tokens := self._index.total_size - self._placed:
            # Pruning the index is not worth the cost when less than a full batch remains.
            if _BATCH_SEEDS * self._window <= remaining_tokens <= prune_threshold:
                self._index.narrow(self._unfinished)
                prune_threshold = _NARROW_AT * remaining_tokens
            # Shrink batches towards the end so that enough tokens remain to fill every sequence.
            seeds = self._seeds(
                max(
                    1,
                    min(
                        batch_size, _BATCH_SEEDS, remaining_tokens // (2 * self._window)
                    ),
                )
            )
            # A single-seed batch fetches a hit per free position, so it underfills only when the corpus is exhausted.
            results = self._index.browse(
                seeds,
                self._unfinished,
                max(_BATCH_HITS, self._window) // len(seeds) + 1,
            )
            self._taken, n_deferred = self._rests.keys() & seeds, 0
            for seed, (size, hits) in zip(seeds, results, strict=True):
                yield from self._whole_windows(seed, size)
                if not self._is_unfinished(seed):
                    continue
                length = size - self._rests.get(seed, 0)
                neighbours, capacity = self._choose(seed, hits, self._window - length)
                if capacity and len(seeds) > 1:
                    n_deferred += 1
                    continue
                yield self._place(seed, size, length)
                yield from itertools.starmap(self._place, neighbours)
                for number, size, _, _ in neighbours[-1:]:
                    yield from self._whole_windows(number, size)
            # When seeds compete for the same documents, smaller batches help by fetching more hits per seed.
            batch_size = 2 * (len(seeds) - n_deferred)

    def _seeds(self, count: int) -> list[int]:
        """Select up to ``count`` seeds: partially packed documents, oldest first, then unused documents in order."""
        unfinished = (
            block << TEXT_BITS | row_index
            for block, bitmap in self._unfinished.items()
            for row_index in np.flatnonzero(
                np.unpackbits(bitmap, bitorder="little")
            ).tolist()
        )
        unused = (number for number in unfinished if number not in self._rests)
        return list(itertools.islice(itertools.chain(self._rests, unused), count))

    def _choose(
        self, seed: int, hits: Iterator[tuple], capacity: int
    ) -> tuple[list[tuple], int]:
        """Return the best available pieces as ``(number, size, length, score)`` tuples, and the remaining capacity."""
        selected = []
        for score, number, size in hits:
            if number != seed and number not in self._taken:
                length = min(capacity, size - self._rests.get(number, 0))
                selected.append((number, size, length, score))
                if not (capacity := capacity - length):
                    break
        return selected, capacity

    def _whole_windows(self, number: int, size: int) -> Iterator[tuple]:
        while (
            self._is_unfinished(number)
            and size - self._rests.get(number, 0) >= self._window
        ):
            yield self._place(number, size, self._window)

    def _is_unfinished(self, number: int) -> bool:
        block, row_index = divmod(number, 2**TEXT_BITS)
        return bool(self._unfinished[block][row_index // 8] >> row_index % 8 & 1)

    def _place(
        self, number: int, size: int, length: int, relevance: float | None = None
    ) -> tuple:
        """Append a document's next ``length`` tokens to the packed output and return their placement."""
        (block, row_index), start = divmod(number, 2**TEXT_BITS), self._rests.pop(
            number, 0
        )
        if start + length < size:
            self._rests[number] = start + length
        else:
            self._unfinished[block][row_index // 8] ^= 1 << row_index % 8
        self._taken.add(number)
        self._placed += length
        return (
            block,
            row_index,
            start,
            length,
            *divmod(self._placed - length, self._window),
            relevance,
        )


def _write_placements(spark: SparkSession, places: Iterator[tuple]) -> DataFrame:
    """Materialize placements on the cluster in batches as they are generated."""
    parts = [spark.createDataFrame([], _PLACES).limit(0)]
    while len(
        batch := np.fromiter(itertools.islice(places, _PLACES_PER_WRITE), _PLACE_TYPE)
    ):
        table = pa.table(
            [pa.array(batch[name], from_pandas=True) for name in _PLACE_TYPE.names],
            parts[0].columns,
        )
        parts.append(stored(spark.createDataFrame(table, parts[0].schema)))
    return reduce(lambda left, right: left.union(right), parts)


def _split_into_pieces(
    shard: pa.Table, places: pa.Table, encoder: Encoder, eos_id: int
) -> pa.Table:
    ids, bounds = encoder.encode(decompress_column(shard["text"][0]))
    ids = np.insert(ids, bounds[1:], eos_id)
    bounds = bounds + np.arange(len(bounds))
    places = places.sort_by([("place", "ascending"), ("start", "ascending")])
    row_indices = places["place"].to_numpy()
    piece_offsets = np.append(
        bounds[row_indices] + places["start"].to_numpy(), len(ids)
    )
    return pa.table(
        {
            "doc_id": decompress_column(shard["doc_id"][0]).take(row_indices),
            "start": places["start"],
            "length": places["length"],
            "doc_tokens": np.diff(bounds)[row_indices],
            "sequence_id": places["sequence_id"],
            "offset": places["offset"],
            "relevance": places["relevance"],
            "ids": byte_strings(
                ids.view(np.uint8), piece_offsets * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
    )
