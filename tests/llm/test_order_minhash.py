import random
import struct
from collections import Counter

import pytest
import xxhash

from gradmart.llm.order_minhash import (
    OrderMinHash,
    fingerprint_documents,
    signature_similarity,
)
from tests.cluster import get_physical_plan
from tests.llm.corpus import make_edge_case_rows, generate_text, words_of


def compute_similarities(spark, pairs, sketch=OrderMinHash()):
    df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0]
        for row in df.select(
            signature_similarity(sketch.signature("a"), sketch.signature("b"))
        ).collect()
    ]


def compute_reference_tuples(text, sketch):
    """Yield each slot's (k-mer, occurrence index) pairs, selected by a full sort in that slot's hash order."""
    words = words_of(text)
    occurrences = Counter()
    items = []
    for position in range(max(len(words) - sketch.kmer_size + 1, 1)):
        kmer, kmer_hash = tuple(words[position : position + sketch.kmer_size]), 42
        for word in kmer:
            kmer_hash = xxhash.xxh64_intdigest(word.encode(), kmer_hash)
        item_hash = (
            xxhash.xxh64_intdigest(
                struct.pack("<Q", (kmer_hash >> 32 << 32) + occurrences[kmer]), 42
            )
            >> 32
        )
        items.append((item_hash, position, (kmer, occurrences[kmer])))
        occurrences[kmer] += 1
    for slot in range(sketch.slots):
        sorted_items = sorted(
            items,
            key=lambda item: (item[0] - 2**31 - slot * 2**32 // sketch.slots) % 2**32,
        )
        min_items = (sorted_items * sketch.tuple_size)[: sketch.tuple_size]
        yield [kmer for _, _, kmer in sorted(min_items, key=lambda item: item[1])]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(kmer_size=1, tuple_size=3, slots=50)]
)
def test_similarity_matches_reference(spark, sketch):
    pairs = [
        (generate_text(seed, seed * 3, 5), generate_text(seed + 1, 40, 5))
        for seed in range(25)
    ]
    pairs += [(generate_text(seed, 200), generate_text(seed, 150)) for seed in range(5)]
    slot_matches = (
        [
            x == y
            for x, y in zip(
                compute_reference_tuples(a, sketch), compute_reference_tuples(b, sketch)
            )
        ]
        for a, b in pairs
    )
    assert compute_similarities(spark, pairs, sketch) == [
        sum(matches) / sketch.slots for matches in slot_matches
    ]


def test_similarity_decreases_with_edits_and_reordering(spark):
    words = generate_text(0, 2_000).split()

    def replace_words(edit_rate):
        rng = random.Random(1)
        return " ".join("other" if rng.random() < edit_rate else word for word in words)

    swapped = " ".join(words[1_000:] + words[:1_000])
    variants = [*map(replace_words, (0, 0.02, 0.1, 0.3, 1)), swapped]
    *edit_scores, swap_score = compute_similarities(
        spark, [(" ".join(words), text) for text in variants], OrderMinHash(slots=512)
    )
    assert edit_scores == sorted(set(edit_scores), reverse=True) and (
        edit_scores[0],
        edit_scores[-1],
    ) == (1, 0)
    assert swap_score == pytest.approx(0.5, abs=0.1)


def test_handles_edge_cases_and_empty_input(odd, empty):
    actual_df = fingerprint_documents(odd)
    rows = actual_df.collect()
    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and {
        len(row.fingerprint) for row in rows
    } == {512}
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3] != fingerprints[4]
        and fingerprints[-(2**63)] == fingerprints[2**63 - 1]
    )
    assert (
        "Python" not in get_physical_plan(actual_df)
        and fingerprint_documents(empty).isEmpty()
    )
