"""Exact BM25 search over a sharded corpus, using seed documents from the corpus as queries.

Each query batch is broadcast to every shard and scored against every available document, so the cost is proportional
to the number of queries times the corpus size. No terms or shards are pruned. Duplicate texts are scored once, and
texts with similar common terms (e.g. in the same language) are scored together. Neither optimization affects scores.
"""

import io
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from gradmart.llm.block_counts import Blocks, KeyCounts, GlobalCounts
from gradmart.llm.storage import (
    persist_to_disk,
    collect_as_arrow,
    decompress_column,
    stored,
)
from gradmart.llm.tokenizing import Encoder
from gradmart.llm.words import (
    Texts,
    sizes_to_offsets,
    segment_ids,
    split_words,
    text_slices,
)

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1, BM25_B = 1.2, 0.75

# Low bits hold a text's index in its shard. High bits hold the term hash in a posting, or the shard in a document ID.
TEXT_BITS = 20

# Weights are quantized to multiples of this step, so sums are exact and scores do not depend on summation order.
_WEIGHT_STEP = 2.0**-32

# A term shared by more than this fraction of query-text pairs is faster to score by matrix multiplication than by
# scanning its postings. The dense matrix is capped at _COMMON_WEIGHTS entries; all other terms use their postings.
_COMMON_SHARE, _COMMON_WEIGHTS = 1 / 100, 2**22

# Tile sizes: queries and texts scored at a time, and postings scanned at a time (sized to fit in the CPU cache).
# _TILE_TEXTS must be a power of two and at most 2**14, as a text's index is packed into the unused bits of its weights.
_TILE_QUERIES = 256
_TILE_TEXTS = 2**12
_TILE_POSTINGS = 2**14

# Number of seeds whose hits are serialized into one row.
_TILE_SEEDS = 64

# On the first pass, each task returns 1.5 times its even share of a seed's hits, plus this margin.
_EXTRA_HITS = 16

# Posting and document limits for a batch of shards, and the target postings per shard after clustering that batch.
_POOL_POSTINGS = 2**22
_POOL_DOCUMENTS = 2**14
_SHARD_POSTINGS = 2**20

# Text clustering: maximum cluster count, cosine similarity threshold, and dimensions of the hashed common-term vectors.
_FAMILIES = 8
_FAMILY_COSINE = 0.4
_FAMILY_DIMENSIONS = 256

_CORPUS_SIZE, _DOCUMENT_FREQUENCY = 0, 1


class Postings:
    """Term frequencies for each text, sorted by term and then text. A term is an ASCII-lowercased word."""

    def __init__(self, texts: Texts):
        lengths, hashes = [], []
        for batch in text_slices(pa.table({"text": texts}).to_batches()):
            words = split_words(pc.ascii_lower(batch["text"]))
            lengths.append(np.diff(words.bounds))
            hashes.append(words.hashes())
        self.lengths = np.concatenate(lengths)
        occurrences = np.concatenate(hashes) << TEXT_BITS | np.arange(
            len(texts), dtype=np.uint64
        ).repeat(self.lengths)
        posting_keys, self.repeats = np.unique(occurrences, return_counts=True)
        self.vocabulary, self.holders = np.unique(
            posting_keys >> TEXT_BITS << TEXT_BITS, return_counts=True
        )
        self.texts = posting_keys.view(np.int64) & 2**TEXT_BITS - 1

    def tallies(self) -> dict[int, KeyCounts]:
        """Return the partial corpus statistics for these texts."""
        size_counts = KeyCounts(
            np.arange(2, dtype=np.uint64),
            np.array([len(self.lengths), self.lengths.sum()]),
        )
        return {
            _CORPUS_SIZE: size_counts,
            _DOCUMENT_FREQUENCY: KeyCounts(self.vocabulary, self.holders),
        }


class Hits(NamedTuple):
    """Search results with one row per query: the documents' ``scores``, IDs (``numbers``) and ``sizes``."""

    scores: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray

    def joined(self, *others: "Hits") -> "Hits":
        return Hits(*map(np.hstack, zip(self, *others)))

    def best(self, top_k: int) -> "Hits":
        """Return the ``top_k`` hits of each row, unsorted. Ties are broken by the lower document ID."""
        if self.scores.shape[1] <= top_k:
            return self
        kth_scores = np.partition(self.scores, -top_k)[:, -top_k]
        keep_mask = self.scores >= kth_scores[:, None]
        excess = np.count_nonzero(keep_mask, axis=1) - top_k
        for row in np.flatnonzero(excess):
            tied = np.flatnonzero(self.scores[row] == kth_scores[row])
            keep_mask[row, tied[self.numbers[row, tied].argsort()[-excess[row] :]]] = (
                False
            )
        indices = np.flatnonzero(keep_mask).reshape(-1, top_k)
        return Hits(*(values.take(indices) for values in self))

    def open_ended(self) -> "Hits":
        """Mark each row as truncated by setting its lowest-ranked hit's size to 0. Later hits may be missing."""
        worst_ids = np.where(
            self.scores == self.scores.min(axis=1, keepdims=True), self.numbers, -1
        ).max(axis=1)
        return self._replace(sizes=self.sizes * (self.numbers != worst_ids[:, None]))

    def ranked(self) -> "Hits":
        order = np.lexsort([self.numbers, -self.scores])
        return Hits(*(np.take_along_axis(values, order, 1) for values in self))


class Bm25Index:
    """A sharded inverted index, weighted by corpus-wide statistics and checkpointed to the cluster's shared storage.

    Each input row is one shard, whose ``text`` holds its texts as serialized by ``compress_column``. A document's size
    is its token count plus one end-of-document token. ``counts`` maps each shard to its document count, and
    ``total_size`` is the sum of all document sizes.
    """

    def __init__(self, shards: Blocks, encoder: Encoder):
        def build_shard(documents: pa.Table, totals: GlobalCounts) -> pa.Table:
            shard = _Shard.of(
                documents["block"][0].as_py(),
                decompress_column(documents["text"][0]),
                totals,
                encoder,
            )
            stats = {"count": [len(shard.sizes)], "size": [int(shard.sizes.sum())]}
            return pa.table(
                {
                    "block": documents["block"][:1],
                    **stats,
                    "shard": [_serialize_arrays(shard)],
                }
            )

        self._context = shards.rows.sparkSession.sparkContext
        corpus_stats = shards.add_up(
            lambda documents: Postings(
                decompress_column(documents["text"][0])
            ).tallies()
        )
        index_df = stored(
            shards.apply(
                build_shard,
                "block int, count long, size long, shard binary",
                corpus_stats,
            )
        )
        shard_stats = index_df.drop("shard").collect()
        self.counts = {block: count for block, count, _ in shard_stats}
        self.total_size = sum(size for _, _, size in shard_stats)
        # Each task merges its shards' hits locally, so coalescing to fewer tasks reduces shuffle volume.
        self._whole = self._shards = index_df.select("shard").coalesce(
            self._context.defaultParallelism
        )

    def narrow(self, available: dict[int, np.ndarray]) -> None:
        """Speed up searches by restricting seeds and hits to the ``available`` documents until ``widen`` is called.

        A copy of the index, with these documents resharded by term similarity, is persisted to executor disks.
        """
        self.widen()
        available_bc = self._context.broadcast(available)

        def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shards in _batch_shards(
                _iter_available_shards(batches, available_bc.value)
            ):
                yield from (
                    pa.record_batch({"shard": [_serialize_arrays(shard)]})
                    for shard in _reshard_by_cluster(shards)
                )

        self._shards = persist_to_disk(self._whole.mapInArrow(reshard, "shard binary"))

    def widen(self) -> None:
        """Restore the full index and unpersist the restricted copy."""
        if self._shards is not self._whole:
            self._shards.unpersist(blocking=True)
            self._shards = self._whole

    def search(
        self, seeds: Sequence[int], available: dict[int, np.ndarray], top_k: int
    ) -> Iterator[tuple[int, Hits]]:
        """Return each seed document's size and the ``top_k`` hits for its terms, in seed order with the best hit first.

        ``available`` maps each shard to a little-endian bitmap of candidates. Query terms are deduplicated, and exact
        duplicates of the seed's text score 0. The driver forwards the queries without deserializing them, and
        deserializes the hits one tile at a time.
        """
        sizes, rows, _ = self._search(seeds, available, top_k, top_k)
        return zip(sizes, rows)

    def browse(
        self, seeds: Sequence[int], available: dict[int, np.ndarray], top_k: int
    ) -> Iterator[tuple[int, Iterator[tuple]]]:
        """Like ``search``, but yield hits lazily as (score, document ID, size). Read each seed's hits before the next's.

        Each task initially returns only its share of ``top_k`` plus a margin, which may truncate some result lists. If
        a list is read up to its truncation point, a single follow-up search completes all truncated lists in the batch.
        """
        available = {block: bitmap.copy() for block, bitmap in available.items()}
        num_tasks = min(self._context.defaultParallelism, len(self.counts))
        sizes, rows, truncated = self._search(
            seeds,
            available,
            top_k,
            min(top_k, 3 * top_k // (2 * num_tasks) + _EXTRA_HITS),
        )

        def refetch_truncated() -> Iterator[tuple[int, tuple[int, Hits]]]:
            yield from zip(
                truncated, self.search(np.take(seeds, truncated), available, top_k)
            )

        def iter_hits(seed_idx: int, hits: Hits) -> Iterator[tuple]:
            for rank, (score, doc_id, size) in enumerate(zip(*map(memoryview, hits))):
                if not size:
                    full_hits = next(
                        hits for idx, (_, hits) in refetched if idx == seed_idx
                    )
                    yield from islice(zip(*map(memoryview, full_hits)), rank, None)
                    return
                yield score, doc_id, size

        refetched = refetch_truncated()
        return zip(sizes, map(iter_hits, range(len(seeds)), rows))

    def _search(
        self,
        seeds: Sequence[int],
        available: dict[int, np.ndarray],
        top_k: int,
        hits_per_task: int,
    ) -> tuple[list[int], Iterator[Hits], np.ndarray]:
        """Return seed sizes, the ``top_k`` of all tasks' ``hits_per_task`` hits, and the indices of truncated lists."""
        query_table = self._queries_of(seeds)
        inputs_bc = self._context.broadcast((query_table["queries"], available))

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (serialized,), candidates = inputs_bc.value
            for tile, hits in enumerate(
                _Queries(*_loaded(serialized)).hits(
                    _iter_available_shards(batches, candidates), hits_per_task
                )
            ):
                may_have_more = hits.scores.shape[1] == hits_per_task < top_k
                yield pa.record_batch(
                    {
                        "tile": [tile],
                        "hits": [
                            _serialize_arrays(
                                hits.open_ended() if may_have_more else hits
                            )
                        ],
                    }
                )

        def merge_hits(partial_hits: pa.Table) -> pa.Table:
            top_hits, *others = partial_hits["hits"]
            top_hits = Hits(*_loaded(top_hits))
            for chunk in _iter_chunks(others, top_k // hits_per_task + 1):
                top_hits = top_hits.joined(
                    *(Hits(*_loaded(part)) for part in chunk)
                ).best(top_k)
            is_truncated = ~top_hits.sizes.all(axis=1)
            return pa.table(
                {
                    "tile": partial_hits["tile"][:1],
                    "hits": [_serialize_arrays(top_hits.ranked())],
                    "is_open": [is_truncated],
                }
            )

        schema = "tile long, hits binary"
        hits_by_tile = self._shards.mapInArrow(search_shards, schema).groupBy("tile")
        tiles = collect_as_arrow(
            hits_by_tile.applyInArrow(merge_hits, f"{schema}, is_open array<boolean>")
        ).sort_by("tile")
        inputs_bc.destroy()
        rows = (Hits(*row) for tile in tiles["hits"] for row in zip(*_loaded(tile)))
        return (
            query_table["sizes"][0].as_py(),
            rows,
            np.flatnonzero(pc.list_flatten(tiles["is_open"])),
        )

    def _queries_of(self, seeds: Sequence[int]) -> pa.Table:
        """Return a single row with the ``sizes`` and serialized ``queries`` of a batch of seeds, in seed order."""
        seed_ids = np.array(seeds, np.int64)

        def read_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_shards(batches):
                if len(doc_indices := np.flatnonzero(np.isin(shard.numbers, seed_ids))):
                    text_indices, inverse = np.unique(
                        shard.text_of[doc_indices], return_inverse=True
                    )
                    text_hashes = shard.wordings[text_indices[inverse]]
                    terms = shard.terms_of(text_indices).take(inverse)
                    columns = [
                        shard.numbers[doc_indices],
                        shard.sizes[doc_indices].astype(np.int64),
                        text_hashes,
                        terms,
                    ]
                    yield pa.record_batch(
                        columns, ["number", "size", "wording", "terms"]
                    )

        def build_queries(seed_table: pa.Table) -> pa.Table:
            ordered = seed_table.take(pc.index_in(seed_ids, seed_table["number"]))
            return pa.table(
                {
                    "sizes": [ordered["size"].to_pylist()],
                    "queries": [_serialize_arrays(_Queries.of(ordered))],
                }
            )

        seeds_df = self._shards.mapInArrow(
            read_seeds, "number long, size long, wording long, terms binary"
        )
        return collect_as_arrow(
            seeds_df.groupBy().applyInArrow(
                build_queries, "sizes array<long>, queries binary"
            )
        )


class _Queries(NamedTuple):
    """The deduplicated texts of a batch of seeds, ordered by cluster. ``query_of`` maps each seed to its query.

    ``terms`` holds indices into ``vocabulary``. ``bounds`` holds each query's offset into ``terms``, and ``families``
    each cluster's offset into the queries.
    """

    query_of: np.ndarray
    wordings: np.ndarray
    vocabulary: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    families: np.ndarray

    @classmethod
    def of(cls, seeds: pa.Table) -> "_Queries":
        text_hashes, first_indices, seed_to_text = np.unique(
            seeds["wording"].to_numpy(), return_index=True, return_inverse=True
        )
        term_hashes = [
            np.frombuffer(seeds["terms"][idx].as_buffer(), np.uint64)
            for idx in first_indices.tolist()
        ]
        encoded = pa.array(np.concatenate(term_hashes)).dictionary_encode()
        vocabulary, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        terms = ranks.astype(np.int32)[encoded.indices.to_numpy()]
        lengths = np.array(list(map(len, term_hashes)))
        offsets = sizes_to_offsets(lengths)
        is_common = np.bincount(terms) > len(text_hashes) // 32
        cluster_ids = _cluster_vectors(
            _common_term_vectors(
                vocabulary, is_common, terms, segment_ids(offsets), len(text_hashes)
            )
        )
        order = np.argsort(cluster_ids, stable=True)
        terms = terms.take(_concat_ranges(offsets[order], lengths[order]))
        offsets = sizes_to_offsets(lengths[order])
        seed_to_query = order.argsort()[seed_to_text]
        return cls(
            seed_to_query,
            text_hashes[order],
            vocabulary,
            terms,
            offsets,
            sizes_to_offsets(np.bincount(cluster_ids)),
        )

    def hits(self, shards: Iterable["_Shard"], top_k: int) -> Iterator[Hits]:
        """Yield the ``top_k`` hits in ``shards`` for each tile of seeds, or nothing if there are no shards."""
        collectors, padding = defaultdict(lambda: _TopKHits(top_k)), []
        for shard in shards:
            zero_score_hits = Hits(
                np.zeros((1, len(shard.numbers))),
                shard.numbers[None],
                shard.sizes[None],
            )
            padding = [zero_score_hits.joined(*padding).best(top_k)]
            for tile, scores in enumerate(shard.scores(self)):
                collectors[tile].offer(scores, shard)
        if padding:
            top_hits = Hits(
                *map(
                    np.vstack,
                    zip(
                        *(
                            collectors.pop(tile).filled(padding[0].ranked())
                            for tile in sorted(collectors)
                        )
                    ),
                )
            )
            for query_indices in _iter_chunks(self.query_of, _TILE_SEEDS):
                yield Hits(*(values[query_indices] for values in top_hits))


class _TopKHits:
    """Collects the running ``top_k`` hits for each query in a tile, pruning scores below a per-query threshold.

    Only documents that share a term with the query are collected. A score of 0 marks an empty slot.
    """

    def __init__(self, top_k: int):
        self._depth = top_k
        self._floors = _WEIGHT_STEP
        self._found = []

    def offer(self, scores: np.ndarray, shard: "_Shard") -> None:
        """Collect candidate documents from a shard, given the ``scores`` of its texts."""
        is_candidate = scores >= self._floors
        if np.count_nonzero(is_candidate) > len(scores) * self._depth:
            # The maxima of small groups of texts give nearly the same threshold, with far fewer values to rank.
            num_groups = min(scores.shape[1], 4 * self._depth)
            group_maxima = (
                scores[:, : scores.shape[1] // num_groups * num_groups]
                .reshape(len(scores), -1, num_groups)
                .max(axis=1)
            )
            self._floors = np.maximum(
                self._floors,
                np.partition(group_maxima, -self._depth)[:, -self._depth, None],
            )
            is_candidate = scores >= self._floors
        doc_indices = np.flatnonzero(is_candidate.any(axis=0).take(shard.text_of))
        text_indices = shard.text_of.take(doc_indices)
        flat_indices = np.flatnonzero(is_candidate.take(text_indices, axis=1))
        offsets = flat_indices.searchsorted(
            np.arange(len(scores) + 1) * len(doc_indices)
        )
        rows = segment_ids(offsets)
        counts = np.diff(offsets)
        columns = flat_indices - rows * len(doc_indices)
        is_used = np.arange(counts.max()) < counts[:, None]
        hit_scores = np.zeros(is_used.shape)
        hit_columns = np.zeros(is_used.shape, np.int64)
        hit_scores[is_used], hit_columns[is_used] = (
            scores.take(rows * scores.shape[1] + text_indices.take(columns)),
            columns,
        )
        self._found.append(
            Hits(
                hit_scores,
                shard.numbers[doc_indices].take(hit_columns),
                shard.sizes[doc_indices].take(hit_columns),
            )
        )
        if sum(hits.scores.shape[1] for hits in self._found) > 2 * self._depth:
            self._found = [Hits.joined(*self._found).best(self._depth)]
            self._floors = np.maximum(
                self._floors, self._found[0].scores.min(axis=1, keepdims=True)
            )

    def filled(self, padding: Hits) -> Hits:
        """Return the hits, filling empty slots from ``padding``: a single row of the first ``top_k`` documents by ID."""
        empty_hits = Hits(
            *(
                np.zeros((len(self._found[0].scores), values.size), values.dtype)
                for values in padding
            )
        )
        top_hits = Hits.joined(*self._found).best(padding.scores.size)
        top_hits = top_hits.joined(
            Hits(*(values[:, top_hits.scores.shape[1] :] for values in empty_hits))
        )
        for row in np.flatnonzero(~top_hits.scores.all(axis=1)):
            is_empty = top_hits.scores[row] == 0
            fill_indices = np.flatnonzero(
                ~np.isin(padding.numbers, top_hits.numbers[row, ~is_empty])
            )[: is_empty.sum()]
            top_hits.numbers[row, is_empty], top_hits.sizes[row, is_empty] = (
                padding.numbers[0, fill_indices],
                padding.sizes[0, fill_indices],
            )
        return top_hits


class _Shard(NamedTuple):
    """``Postings`` plus corpus-wide document ``frequencies`` and each text's length normalization factor and hash.

    Each document has an ID in ``numbers``, a size, and a text index in ``text_of``, which its duplicates may share.
    """

    vocabulary: np.ndarray
    frequencies: np.ndarray
    holders: np.ndarray
    texts: np.ndarray
    repeats: np.ndarray
    sizes: np.ndarray
    text_of: np.ndarray
    numbers: np.ndarray
    damping: np.ndarray
    wordings: np.ndarray
    corpus_documents: np.ndarray

    @classmethod
    def of(
        cls, block: int, texts: Texts, totals: GlobalCounts, encoder: Encoder
    ) -> "_Shard":
        sizes = np.diff(encoder.encode(texts)[1]) + 1
        text_indices = np.arange(len(texts))
        # Arrow's pool would otherwise retain the memory freed after encoding, so NumPy could not use it for the index.
        pa.default_memory_pool().release_unused()
        postings, (num_docs, num_words) = Postings(texts), totals.of(_CORPUS_SIZE)
        length_norms = BM25_K1 * (
            1 - BM25_B + BM25_B * postings.lengths * num_docs / max(num_words, 1)
        )
        text_hashes = np.array(
            [xxhash.xxh3_64_intdigest(text.as_buffer()) for text in texts], np.uint64
        ).view(np.int64)
        counts = (
            totals.of(_DOCUMENT_FREQUENCY),
            postings.holders,
            postings.texts,
            postings.repeats,
            sizes,
            text_indices,
        )
        doc_ids = block << TEXT_BITS | text_indices
        return cls(
            postings.vocabulary,
            *map(_downcast_counts, counts),
            doc_ids,
            length_norms,
            text_hashes,
            num_docs,
        )

    @classmethod
    def merged(cls, shards: Sequence["_Shard"]) -> "_Shard":
        """Merge ``shards`` into a single shard."""
        text_offsets = sizes_to_offsets(
            [len(shard.wordings) for shard in shards]
        ).astype(np.int32)
        reindexed = (
            s._replace(texts=s.texts + offset, text_of=s.text_of + offset)
            for s, offset in zip(shards, text_offsets)
        )
        combined = cls(*map(np.hstack, zip(*reindexed)))
        order = np.argsort(combined.vocabulary, stable=True)
        vocabulary, starts = np.unique(combined.vocabulary[order], return_index=True)
        posting_indices = _concat_ranges(
            sizes_to_offsets(combined.holders)[order], combined.holders[order]
        )
        return combined._replace(
            vocabulary=vocabulary,
            frequencies=combined.frequencies[order[starts]],
            holders=np.add.reduceat(combined.holders[order], starts, dtype=np.int64),
            texts=combined.texts.take(posting_indices),
            repeats=combined.repeats.take(posting_indices),
            corpus_documents=shards[0].corpus_documents,
        )

    def only(self, doc_indices: np.ndarray) -> "_Shard":
        """Return a shard of the documents at ``doc_indices``, with their texts deduplicated and sorted by hash."""
        text_indices = self.text_of[doc_indices]
        text_hashes, first_indices, doc_to_text = np.unique(
            self.wordings[text_indices], return_index=True, return_inverse=True
        )
        remapped_texts = _inverse_indices(
            text_indices[first_indices], len(self.wordings)
        ).take(self.texts)
        keep_mask = remapped_texts >= 0
        posting_indices = np.flatnonzero(keep_mask)
        posting_counts = np.diff(
            sizes_to_offsets(keep_mask).take(sizes_to_offsets(self.holders))
        )
        terms = np.flatnonzero(posting_counts > 0)
        return self._replace(
            vocabulary=self.vocabulary.take(terms),
            frequencies=self.frequencies.take(terms),
            holders=_downcast_counts(posting_counts.take(terms)),
            texts=_downcast_counts(remapped_texts.take(posting_indices)),
            repeats=self.repeats.take(posting_indices),
            sizes=self.sizes[doc_indices],
            text_of=doc_to_text,
            numbers=self.numbers[doc_indices],
            damping=self.damping[text_indices[first_indices]],
            wordings=text_hashes,
        )

    def profiles(self) -> np.ndarray:
        """Return a feature vector for each document, built from its terms that are common in the corpus."""
        is_common = self.frequencies > self.corpus_documents // 32
        terms = segment_ids(sizes_to_offsets(self.holders))
        return _common_term_vectors(
            self.vocabulary, is_common, terms, self.texts, len(self.wordings)
        )[self.text_of]

    def terms_of(self, text_indices: np.ndarray) -> pa.Array:
        """Return each selected text's distinct term hashes as bytes. ``text_indices`` must be in ascending order."""
        posting_indices = np.flatnonzero(
            (_inverse_indices(text_indices, len(self.wordings)) >= 0).take(self.texts)
        )
        hashes = self.vocabulary[
            sizes_to_offsets(self.holders).searchsorted(posting_indices, "right") - 1
        ]
        texts = self.texts[posting_indices]
        order = np.argsort(texts, stable=True)
        return pa.array(
            [
                part.tobytes()
                for part in np.split(
                    hashes[order], texts[order].searchsorted(text_indices[1:])
                )
            ]
        )

    def scores(self, queries: _Queries) -> Iterator[np.ndarray]:
        """Yield a query-by-text score matrix for each tile of queries. The shard must have been created by ``only``."""
        shard_terms, query_terms = _intersect_indices(
            self.vocabulary, queries.vocabulary
        )
        term_lookup = np.full(len(queries.vocabulary), -1, np.int32)
        term_lookup[query_terms] = shard_terms
        postings = self._weighted()
        posting_offsets = sizes_to_offsets(self.holders)
        for start, end in pairwise(queries.families):
            offsets = queries.bounds[start : end + 1]
            terms = term_lookup.take(queries.terms[offsets[0] : offsets[-1]])
            terms, offsets = _filter_segments(terms, offsets - offsets[0], terms >= 0)
            common_terms, common_weights = self._common(
                terms, end - start, posting_offsets, postings
            )
            columns = _inverse_indices(common_terms, len(self.vocabulary)).take(terms)
            for tile in _iter_chunks(np.arange(end - start), _TILE_QUERIES):
                tile_offsets = offsets[tile[0] : tile[-1] + 2]
                term_slice = slice(tile_offsets[0], tile_offsets[-1])
                tile_offsets = tile_offsets - tile_offsets[0]
                common_columns, common_offsets = _filter_segments(
                    columns[term_slice], tile_offsets, columns[term_slice] >= 0
                )
                has_common = np.zeros((len(tile), len(common_terms)))
                has_common[segment_ids(common_offsets), common_columns] = 1
                scores = has_common @ common_weights
                _accumulate_scores(
                    *_filter_segments(
                        terms[term_slice], tile_offsets, columns[term_slice] < 0
                    ),
                    posting_offsets,
                    postings,
                    scores,
                )
                scores[
                    _intersect_indices(queries.wordings[start + tile], self.wordings)
                ] = 0
                yield scores

    def _weighted(self) -> np.ndarray:
        """Return each posting's BM25 weight with its text index packed in the unused low bits, so one read gets both."""
        weights = np.log1p(
            (self.corpus_documents - self.frequencies + 0.5) / (self.frequencies + 0.5)
        )
        weights = weights.repeat(self.holders) * self.repeats * (BM25_K1 + 1)
        weights /= self.damping.take(self.texts) + self.repeats
        weights /= _WEIGHT_STEP
        return (
            np.multiply(np.ceil(weights, out=weights), _WEIGHT_STEP, out=weights).view(
                np.int64
            )
            | self.texts
        )

    def _common(
        self,
        terms: np.ndarray,
        num_queries: int,
        posting_offsets: np.ndarray,
        postings: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the common terms among the query ``terms`` and their dense term-by-text weight matrix."""
        pair_counts = np.bincount(terms, minlength=len(self.holders)) * self.holders
        num_texts = len(self.wordings)
        common_terms = np.flatnonzero(
            pair_counts > int(_COMMON_SHARE * num_queries * num_texts)
        )
        common_terms = common_terms[
            np.argsort(-pair_counts[common_terms])[
                : _COMMON_WEIGHTS // max(num_texts, _TILE_QUERIES)
            ]
        ]
        matrix = np.zeros((len(common_terms), num_texts))
        _accumulate_scores(
            common_terms,
            np.arange(len(common_terms) + 1),
            posting_offsets,
            postings,
            matrix,
        )
        return common_terms, matrix


def _accumulate_scores(
    terms: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    postings: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Add the weights of each segment of ``terms`` to its row of ``scores``. ``starts`` holds posting list offsets."""
    starts, ends = starts.take(terms), starts[1:].take(terms)
    sizes = ends - starts
    cumulative_postings = sizes_to_offsets(sizes)[offsets]
    tile_starts = np.flatnonzero(
        np.diff(cumulative_postings[:-1] // _TILE_POSTINGS, prepend=-1)
    ).tolist()
    row_offsets = np.arange(len(scores)) * scores.shape[1]
    counts = np.diff(cumulative_postings)
    for start_row, end_row in pairwise([*tile_starts, len(scores)]):
        term_slice = slice(offsets[start_row], offsets[end_row])
        tile_postings = postings.take(
            _concat_ranges(starts[term_slice], sizes[term_slice])
        )
        flat_indices = tile_postings & _TILE_TEXTS - 1
        tile_postings ^= flat_indices
        flat_indices += row_offsets[start_row:end_row].repeat(counts[start_row:end_row])
        np.add.at(scores.reshape(-1), flat_indices, tile_postings.view(np.float64))


def _common_term_vectors(
    vocabulary: np.ndarray,
    is_common: np.ndarray,
    terms: np.ndarray,
    texts: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    """Feature-hash each text's common terms into a unit vector. Texts without common terms get a zero vector."""
    common_indices = np.flatnonzero(is_common.take(terms))
    hashes = (vocabulary >> TEXT_BITS).view(np.int64)
    row_offsets = texts.take(common_indices).astype(np.int64) * _FAMILY_DIMENSIONS
    signs, dimensions = np.divmod(
        hashes.take(terms.take(common_indices)) % (2 * _FAMILY_DIMENSIONS),
        _FAMILY_DIMENSIONS,
    )
    vectors = np.bincount(
        row_offsets + dimensions, 2 * signs - 1, num_texts * _FAMILY_DIMENSIONS
    ).reshape(num_texts, -1)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)).astype(
        np.float32
    )


def _cluster_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cluster the output of ``_common_term_vectors`` by cosine similarity and return each vector's cluster ID."""
    centroids = vectors[:: len(vectors) // (8 * _FAMILIES) + 1]
    for _ in range(6):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = (
            nearest == np.argsort(-np.bincount(nearest), stable=True)[:, None]
        ) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1)
        # Drop any centroid that is too similar to that of a larger cluster.
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > _FAMILY_COSINE, -1).any(axis=1)
        ]
    return np.unique(
        np.argmax(vectors @ centroids[:_FAMILIES].T, axis=1), return_inverse=True
    )[1]


def _batch_shards(shards: Iterable[_Shard]) -> Iterator[list[_Shard]]:
    batch = []
    for shard in shards:
        batch.append(shard)
        num_postings = sum(len(s.texts) for s in batch)
        num_docs = sum(len(s.numbers) for s in batch)
        if num_postings >= _POOL_POSTINGS or num_docs >= _POOL_DOCUMENTS:
            yield batch
            batch = []
    if batch:
        yield batch


def _reshard_by_cluster(shards: Sequence[_Shard]) -> Iterator[_Shard]:
    """Repartition documents into single-cluster shards, splitting large clusters by text length."""
    cluster_ids = _cluster_vectors(np.vstack([shard.profiles() for shard in shards]))
    lengths = np.hstack(
        [
            np.bincount(shard.texts, minlength=len(shard.wordings))[shard.text_of]
            for shard in shards
        ]
    )
    order = np.lexsort(
        [np.hstack([shard.wordings[shard.text_of] for shard in shards]), -lengths]
    )
    loads = np.maximum(lengths / _SHARD_POSTINGS, 1 / _TILE_TEXTS)
    doc_offsets = sizes_to_offsets([len(shard.numbers) for shard in shards])
    for cluster_id in np.unique(cluster_ids):
        members = order[cluster_ids[order] == cluster_id]
        split_points = np.flatnonzero(np.diff(np.ceil(loads[members].cumsum()))) + 1
        for doc_indices in map(np.sort, np.split(members, split_points)):
            parts = zip(
                shards,
                doc_offsets,
                np.split(doc_indices, doc_indices.searchsorted(doc_offsets[1:-1])),
            )
            yield _Shard.merged(
                [
                    shard.only(indices - offset)
                    for shard, offset, indices in parts
                    if len(indices)
                ]
            )


def _inverse_indices(indices: np.ndarray, size: int) -> np.ndarray:
    """Map each integer in ``range(size)`` to its position in ``indices``, or -1 if absent."""
    positions = np.full(size, -1, np.int32)
    positions[indices] = np.arange(len(indices))
    return positions


def _intersect_indices(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``values`` and into ``sorted_values`` of the elements present in both."""
    positions = sorted_values.searchsorted(values)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[
        sorted_values.take(positions.take(in_bounds)) == values.take(in_bounds)
    ]
    return matched, positions.take(matched)


def _filter_segments(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values selected by ``mask`` and their updated segment offsets."""
    indices = np.flatnonzero(mask)
    return values.take(indices), indices.searchsorted(offsets)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    indices = (starts - sizes_to_offsets(sizes)[:-1]).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
    return (_Shard(*_loaded(shard)) for batch in batches for shard in batch["shard"])


def _iter_available_shards(
    batches: Iterator[pa.RecordBatch], available: dict[int, np.ndarray]
) -> Iterator[_Shard]:
    """Yield shards filtered by the ``available`` bitmaps and split to fit in one scoring tile."""
    for shard in _iter_shards(batches):
        blocks, doc_to_block = np.unique(
            shard.numbers >> TEXT_BITS, return_inverse=True
        )
        bitmaps = [available[block] for block in blocks.tolist()]
        bit_indices = shard.numbers & 2**TEXT_BITS - 1
        bitmap_bytes = np.concatenate(bitmaps)[
            sizes_to_offsets(list(map(len, bitmaps)))[doc_to_block] + bit_indices // 8
        ]
        yield from map(
            shard.only,
            _iter_chunks(
                np.flatnonzero(bitmap_bytes >> bit_indices % 8 & 1), _TILE_TEXTS
            ),
        )


def _serialize_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return zstandard.compress(stream.getbuffer(), level=1)


def _loaded(serialized: pa.BinaryScalar) -> Iterator[np.ndarray]:
    stream = io.BytesIO(data := zstandard.decompress(serialized.as_buffer()))
    while stream.tell() < len(data):
        yield np.load(stream)
