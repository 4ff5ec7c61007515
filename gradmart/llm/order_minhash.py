"""Order MinHash: fingerprints whose similarity decreases as the edit distance between texts grows.

Each k-mer is tagged with its occurrence number, so repeated k-mers are distinct items. Each signature slot selects the
smallest items under its own permutation, sorts them by text position, and hashes the tuple. Unlike plain MinHash, two
texts match in a slot only if they have the same items in the same order.

The permutations are rotations of a single hash ring, so all slots share one sort. Everything is computed per row with
built-in expressions, with no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.llm.expressions import (
    WORD_PATTERN,
    constant_array,
    count_below,
    let,
    text_or_empty,
)

# Each item is packed into a long (hash in the high 32 bits, position in the low 32) so that items sort numerically.
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch with ``slots`` tuples of ``tuple_size`` k-mers, where a k-mer is ``kmer_size`` matches of ``token``.

    Tokens are words by default. For scripts without spaces, use ``token="(?s)."`` and longer k-mers.
    """

    kmer_size: int = 2
    tuple_size: int = 2
    slots: int = 64
    token: str = WORD_PATTERN

    def signature(self, text: Column | str) -> Column:
        """Compute one integer per slot. Null text, or text shorter than a k-mer, is treated as a single k-mer."""
        tokens = F.regexp_extract_all(text_or_empty(text), F.lit(self.token), 0)
        ring = let(let(tokens, self._sorted_kmers), _kmer_hash_ring)
        origins = constant_array(
            [slot * 2**32 // self.slots - 2**31 << 32 for slot in range(self.slots)],
            "long",
        )
        return let(
            ring,
            lambda items: F.transform(
                origins, lambda origin: self._slot(items, origin)
            ),
        )

    def _sorted_kmers(self, tokens: Column) -> Column:
        def encode_kmer(position: Column) -> Column:
            return _pack_hash_and_position(
                F.xxhash64(
                    *(
                        F.get(tokens, position + offset)
                        for offset in range(self.kmer_size)
                    )
                ),
                position,
            )

        positions = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - self.kmer_size, F.lit(0))
        )
        return F.sort_array(F.transform(positions, encode_kmer))

    def _slot(self, ring: Column, origin: Column) -> Column:
        """Hash the ``tuple_size`` items that follow ``origin`` on the ring, sorted by text position."""

        def hash_tuple_at(index: Column) -> Column:
            min_items = F.array(
                *(
                    ring[(index + offset) % F.size(ring)]
                    for offset in range(self.tuple_size)
                )
            )
            position_first = F.transform(
                min_items,
                lambda item: F.shiftleft(item, 32) + F.shiftrightunsigned(item, 32),
            )
            return F.hash(
                F.transform(
                    F.sort_array(position_first),
                    lambda item: item.bitwiseAND(_LOW_32_BITS_MASK),
                )
            )

        return let(count_below(ring, origin), hash_tuple_at)


def fingerprint_documents(
    documents: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``signature`` and its hex-encoded ``fingerprint`` for every row, including duplicates.

    Texts with identical tokens share a fingerprint, as do all null, empty and blank texts. Ids may be null.
    """
    signatures_df = documents.select(
        "doc_id", sketch.signature("text").alias("signature")
    )
    return signatures_df.withColumn("fingerprint", fingerprint("signature"))


def fingerprint(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per slot."""
    hex_slots = F.transform(
        signature,
        lambda slot: F.lpad(F.hex(slot.bitwiseAND(_LOW_32_BITS_MASK)), 8, "0"),
    )
    return F.lower(F.array_join(hex_slots, ""))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots in which two signatures match, from 0 to 1."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    ) / F.size(left)


def _kmer_hash_ring(kmers: Column) -> Column:
    """Rehash each sorted k-mer with its occurrence number, then sort by the new hash."""

    def hash_occurrence(item: Column, index: Column) -> Column:
        kmer = item.bitwiseAND(~_LOW_32_BITS_MASK)
        occurrence = F.when(
            F.get(kmers, index - 1) >= kmer, index - count_below(kmers, kmer)
        ).otherwise(0)
        return _pack_hash_and_position(
            F.xxhash64(kmer + occurrence), item.bitwiseAND(_LOW_32_BITS_MASK)
        )

    return F.sort_array(F.transform(kmers, hash_occurrence))


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(~_LOW_32_BITS_MASK).bitwiseOR(position)
