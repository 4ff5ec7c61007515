"""Near-duplicate detection with b-bit MinHash.

Texts with a matching band of MinHash values share an LSH bucket. Signatures keep only the low bits of each value, and
similarity is estimated from the mismatches between two signatures, corrected for random collisions. Candidate pairs
whose estimate could reach the threshold are verified against the full shingle sets.

All-pairs candidates are never materialized. Exact duplicates are collapsed into one node up front. Each bucket's
members are first compared with its centre, which connects a cluster of near duplicates in linear time. Only members
outside the centre's component are then compared with the rest of the bucket, in bounded tiles that emit spanning edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradmart.llm.expressions import text_or_empty
from gradmart.llm.storage import stored
from gradmart.llm.words import (
    Texts,
    sizes_to_offsets,
    combine,
    mix64,
    segment_ids,
    split_words,
    text_slices,
    window_hashes,
)
from gradmart.operators.components import EDGES_PER_PASS, connected_components
from gradmart.operators.joins import Lookup

# Minimum weight of a text, in shingles. This bounds the number of texts per tile as well as their total size.
_MIN_TEXT_WEIGHT = 256

# Prune pairs whose estimated similarity is more than this many standard deviations below the threshold.
_ESTIMATE_MARGIN = 6

_SKETCHES_SCHEMA = (
    "doc_id long, node binary, n_shingles long, buckets array<long>, signature binary"
)


@dataclass(frozen=True)
class BitMinHash:
    """Sketch for matching texts whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Each LSH band holds ``band_size`` MinHash values. The band count is chosen so that a pair exactly at the threshold
    has a false negative rate of at most ``miss_rate``. Signatures keep ``bits`` bits of each MinHash value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_size: int = 6
    bits: int = 2
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        band_mismatch_prob = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_rate, band_mismatch_prob))
            if band_mismatch_prob
            else 1
        )

    @property
    def permutations(self) -> int:
        """The number of MinHash values, rounded up to fill whole 64-bit words."""
        return 64 * math.ceil(self.bands * self.band_size / 64)

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in one flat array, and the per-text offsets into it."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad each text so that one shorter than the shingle length still produces a shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        hashes = window_hashes(padded, self.shingle_words)
        word_counts = np.diff(words.bounds)
        starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
        ends = starts + np.maximum(word_counts - padding, word_counts > 0)
        sorted_hashes = [
            np.sort(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        shingles = np.concatenate(sorted_hashes)
        offsets = sizes_to_offsets(ends - starts)
        is_first = np.diff(shingles, prepend=np.uint64(0)) != 0
        is_first[offsets[:-1][word_counts > 0]] = True
        return shingles[is_first], sizes_to_offsets(is_first)[offsets]

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash value for each set and permutation. All empty sets get the same values."""
        non_empty = np.flatnonzero(np.diff(offsets))
        elements = shingles.astype(np.uint32) | 1
        multipliers = (
            mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.zeros((self.permutations, len(offsets) - 1), np.uint64)
        starts = offsets[non_empty]
        for row, multiplier in zip(minhashes, multipliers):
            row[non_empty] = np.minimum.reduceat(elements * multiplier, starts)
        return mix64(minhashes.T.copy())

    def buckets(self, minhashes: np.ndarray) -> np.ndarray:
        """Compute the LSH bucket key for each band of each set."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_size):
            keys = combine(
                keys, minhashes[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys.view(np.int64)

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into bit planes of 64-bit words."""
        bit_planes = np.stack(
            [(minhashes >> bit & 1).astype(np.uint8) for bit in range(self.bits)],
            axis=1,
        )
        return np.packbits(bit_planes, axis=2).view(np.uint64)

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity to each candidate, correcting for random collisions in the low bits."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ signature, axis=1)
        ).sum(axis=1)
        return 1 - mismatches / self.permutations / (1 - 2.0**-self.bits)

    @property
    def lowest_plausible_estimate(self) -> float:
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        return (
            self.threshold
            - _ESTIMATE_MARGIN
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.permutations)
            / no_collision_prob
        )


def near_duplicate_groups(
    documents: DataFrame, sketch: BitMinHash = BitMinHash(), tile_shingles: int = 2**18
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``node`` is a digest of the text. Words are compared after ASCII lowercasing, and a text shorter than the shingle
    length is one shingle. A null or blank text has no shingles and forms its own group. Matching uses only the text, so
    duplicate rows are grouped but a shared id creates no edge. ``component_id`` is null only if all ids in the group
    are null. Each task compares two blocks of about ``tile_shingles`` shingles at a time.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"), _text_digest().alias("node"), "text"
    )
    sketches_df = stored(
        texts_df.mapInArrow(
            lambda batches: _sketch_batches(batches, sketch), _SKETCHES_SCHEMA
        )
    )
    by_text = sketches_df.filter("n_shingles > 0").groupBy("node")
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    )
    nodes_df = stored(
        by_text.agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            *sketch_aggs
        )
    )
    members_df = _bucket_members(nodes_df)
    signatures_df = nodes_df.select("node", "signature").join(
        members_df, "node", "left_semi"
    )
    contents_df = stored(
        texts_df.select("node", "text")
        .dropDuplicates(["node"])
        .join(signatures_df, "node")
    )

    centre_edges_df = _verified_edges(
        _centre_candidate_groups(members_df), contents_df, sketch, tile_shingles
    )
    unresolved_df = _unresolved_buckets(members_df, _find_components(centre_edges_df))
    components_df = _find_components(
        centre_edges_df.union(
            _verified_edges(unresolved_df, contents_df, sketch, tile_shingles)
        )
    )

    duplicates_df = nodes_df.join(components_df, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates_df = stored(
        duplicates_df.select(
            "node", "first_id", F.coalesce("component", "node").alias("component")
        )
    )
    min_id_by_component = Lookup(
        duplicates_df.groupBy("component").agg(F.min("first_id").alias("smallest")),
        ["component"],
    )
    component_id_by_node = Lookup(
        min_id_by_component.attach(duplicates_df, ["node"]).select("node", "smallest"),
        ["node"],
    )
    labeled_df = component_id_by_node.attach(
        sketches_df.select("doc_id", "node", "n_shingles"), ["doc_id"]
    )
    return labeled_df.select(
        "doc_id",
        "node",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, sketch: BitMinHash = BitMinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Identical rows are deduplicated."""
    groups_df = near_duplicate_groups(documents, sketch)
    representatives_df = groups_df.filter("doc_id <=> component_id").select(
        F.struct("doc_id", "node").alias("key")
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_digest().alias("node")
    )
    keyed_df = documents.select(join_key.alias("key"), F.struct("*").alias("document"))
    return (
        keyed_df.dropDuplicates(["key"])
        .join(representatives_df, "key", "left_semi")
        .select("document.*")
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], sketch: BitMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        shingles, offsets = sketch.shingle_sets(batch["text"])
        minhashes = sketch.minima(shingles, offsets)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(offsets)) * sketch.bands, sketch.buckets(minhashes).ravel()
        )
        signatures = pa.array(
            [signature.tobytes() for signature in sketch.signatures(minhashes)]
        )
        columns = {
            "n_shingles": np.diff(offsets),
            "buckets": buckets,
            "signature": signatures,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "node": batch["node"], **columns}
        )


def _bucket_members(nodes_df: DataFrame) -> DataFrame:
    """Return members of buckets with ``size`` >= 2 and their ``centre``, the member with the most LSH collisions."""
    weight = F.greatest("n_shingles", F.lit(_MIN_TEXT_WEIGHT)).alias("weight")
    node_buckets_df = nodes_df.select(
        "node", weight, F.explode("buckets").alias("bucket")
    )
    size_lookup = Lookup(
        node_buckets_df.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1"),
        ["bucket"],
    )
    collision_count = F.sum("size").over(Window.partitionBy("node"))
    members_df = stored(
        size_lookup.attach(node_buckets_df, ["node"], "inner").withColumn(
            "meetings", collision_count
        )
    )
    centres_df = members_df.groupBy("bucket").agg(
        F.max(F.struct("meetings", "node"))["node"].alias("centre")
    )
    return stored(
        Lookup(centres_df, ["bucket"]).attach(members_df.drop("meetings"), ["node"])
    )


def _centre_candidate_groups(members_df: DataFrame) -> DataFrame:
    """Build one candidate group per centre from the members of all its buckets, with the centre as the only probe."""
    is_probe = (F.col("node") == F.col("centre")).alias("probe")
    groups_df = members_df.select(
        F.xxhash64("centre").alias("group"), "node", "weight", is_probe
    ).distinct()
    return groups_df.withColumn("component", F.col("node"))


def _unresolved_buckets(members_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Build one group per bucket spanning multiple components. Members outside the centre's component are probes."""
    labeled_df = members_df.filter("size > 2").join(components_df, "node", "left")
    labeled_df = stored(
        labeled_df.withColumn("component", F.coalesce("component", "node"))
    )
    bucket_status_df = labeled_df.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("unsettled"),
        F.max(F.when(F.col("node") == F.col("centre"), F.col("component"))).alias(
            "main"
        ),
    )
    unresolved_df = Lookup(bucket_status_df.filter("unsettled"), ["bucket"]).attach(
        labeled_df.filter("node != centre"), ["node"], "inner"
    )
    is_probe = (F.col("component") != F.col("main")).alias("probe")
    return unresolved_df.select(
        F.col("bucket").alias("group"), "node", "weight", is_probe, "component"
    )


def _verified_edges(
    groups_df: DataFrame, contents_df: DataFrame, sketch: BitMinHash, tile_shingles: int
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting each probe to the similar members of its group.

    Large groups are split into a grid of tiles, with probes hash-partitioned over rows and all members over columns.
    """
    groups_df = stored(groups_df)
    grid_sizes_df = groups_df.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("probe"), F.col("weight"))) / tile_shingles).alias(
            "rows"
        ),
        F.ceil(F.sum("weight") / tile_shingles).alias("columns"),
    )
    members_df = (
        Lookup(grid_sizes_df.filter("columns > 1"), ["group"])
        .attach(groups_df, ["node"])
        .fillna(1, ["rows", "columns"])
    )
    row, column = (
        F.pmod(F.xxhash64("node"), F.col(dimension))
        for dimension in ("rows", "columns")
    )

    def make_tile(row_index: Column, column_index: Column) -> Column:
        return F.struct(row_index.alias("row"), column_index.alias("column"))

    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda i: make_tile(i, column)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1), lambda j: make_tile(row, j)
    )
    tiles_df = members_df.withColumn(
        "tile",
        F.explode(
            F.when(F.col("probe"), F.array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    role_flags = {
        "probe": F.col("probe") & (F.col("tile.row") == row),
        "target": F.col("tile.column") == column,
    }
    tile_contents_df = (
        tiles_df.withColumns(role_flags)
        .select("group", "tile.*", "node", "component", *role_flags)
        .join(contents_df, "node")
    )
    by_tile = tile_contents_df.groupBy("group", "row", "column")
    return stored(
        by_tile.applyInArrow(
            lambda tile: _tile_edges(tile, sketch), "a binary, b binary"
        )
    )


def _tile_edges(tile: pa.Table, sketch: BitMinHash) -> pa.Table:
    """Return one edge for each pair of components merged by a probe-target match within the tile."""
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint64
    ).reshape(len(tile), sketch.bits, -1)
    components = (
        pc.dictionary_encode(tile["component"].combine_chunks())
        .indices.to_numpy()
        .copy()
    )
    targets = np.flatnonzero(tile["target"].to_numpy())
    min_estimate = sketch.lowest_plausible_estimate
    bitsets, edges = None, []
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        candidates = targets[components[targets] != components[probe]]
        candidates = candidates[
            sketch.estimate(signatures[probe], signatures[candidates]) >= min_estimate
        ]
        if not len(candidates):
            continue
        bitsets = bitsets or _ShingleBitsets(
            *sketch.shingle_sets(tile["text"]), sketch.threshold
        )
        candidates = bitsets.similar(probe, candidates)
        if len(candidates):
            matched_components, first_indices = np.unique(
                components[candidates], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            edges += [(probe, target) for target in candidates[first_indices]]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": tile["node"].take(a), "b": tile["node"].take(b)})


class _ShingleBitsets:
    """Shingle sets encoded as bitsets. Shingles unique to one text are omitted, as they cannot affect intersections."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, threshold: float):
        self.sizes = np.diff(offsets)
        self.threshold = Fraction(threshold).limit_denominator()
        _, inverse, doc_freq = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[inverse] > 1
        bit_indices = (np.cumsum(doc_freq > 1) - 1)[inverse[is_shared]]
        self.rows = np.zeros(
            (len(self.sizes), bit_indices.max(initial=0) // 64 + 1), np.uint64
        )
        flat_indices = (
            segment_ids(offsets)[is_shared] * self.rows.shape[1] + bit_indices // 64
        )
        np.add.at(
            self.rows.ravel(), flat_indices, 1 << (bit_indices % 64).astype(np.uint64)
        )

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to the probe meets the threshold."""
        intersection = np.bitwise_count(self.rows[candidates] & self.rows[probe]).sum(
            axis=1, dtype=np.int64
        )
        union = self.sizes[probe] + self.sizes[candidates] - intersection
        return candidates[
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        ]


def _find_components(edges_df: DataFrame) -> DataFrame:
    """Find connected components, coalescing to the fewest partitions that fit the edges to minimize iterations."""
    return connected_components(
        edges_df.coalesce(edges_df.count() // EDGES_PER_PASS + 1)
    )
