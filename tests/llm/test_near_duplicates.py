import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gradmart.llm import queries, sql
from gradmart.llm.near_duplicates import (
    BitMinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    lowercase_ascii,
    numbered,
    make_edge_case_rows,
    generate_text,
    run_sql,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def shingles(text):
    words = words_of(lowercase_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_near_duplicates_brute_force(rows, threshold):
    shingle_sets, labels = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, row_shingles, row_label in zip(rows, shingle_sets, labels):
        doc_ids = [
            other[0]
            for other, label in zip(rows, labels)
            if label == row_label and other[0] is not None
        ]
        yield row[0], len(row_shingles), min(doc_ids, default=None)


def generate_near_duplicates(seed, num_variants):
    """Generate texts by editing a few words of earlier ones, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 120).split()]
    for index in range(num_variants):
        words = list(rng.choice(texts[: 1 + index // 3]))
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = f"edit{index}"
        texts.append(words)
    return list(map(" ".join, texts))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    sketch, errors = BitMinHash(bits=bits), []
    for seed in range(60):
        texts = [
            generate_text(seed, 300),
            f"{generate_text(seed, 5 * seed)} {generate_text(1000 + seed, 300 - 5 * seed)}",
        ]
        signatures = sketch.signatures(
            sketch.minima(*sketch.shingle_sets(pa.array(texts)))
        )
        a, b = map(shingles, texts)
        errors.append(
            sketch.estimate(signatures[0], signatures[1:])[0] - len(a & b) / len(a | b)
        )
    assert signatures[0].nbytes == sketch.permutations * bits // 8
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


@pytest.mark.parametrize(
    ("threshold", "tile_shingles"), [("0.85", 2**18), ("0.8", 10_000)]
)
def test_groups_match_brute_force(spark, spread_out, threshold, tile_shingles):
    boundary_texts = [
        generate_text(seed, num_shingles + 4)
        for seed in (85, 84, 80, 79)
        for num_shingles in (100, seed)
    ]
    duplicates = [generate_text(9, 50)] * 40 + [
        generate_text(9, 50).upper(),
        generate_text(9, 50).replace(" ", "\n"),
    ]
    texts = [
        *generate_near_duplicates(6, 200),
        *boundary_texts,
        *duplicates,
        "a b c",
        "A  b c",
        "a b c d",
    ]
    rows = make_edge_case_rows() + numbered(
        random.Random(0).sample(texts, len(texts)), 100
    )
    df = with_conflicting_columns(documents(spark, rows))
    groups_df = near_duplicate_groups(df, BitMinHash(float(threshold)), tile_shingles)
    assert_same_rows(
        groups_df.drop("node"),
        find_near_duplicates_brute_force(rows, Fraction(threshold)),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        run_sql(sql.NEAR_DUPLICATES, sample_dir),
    )


def test_deduplication_keeps_one_document_per_group(odd):
    expected = {
        (*row, None, *CONFLICTING_COLUMNS)
        for row in make_edge_case_rows()
        if row[0] not in (5, 2**63 - 1)
    }
    assert_same_rows(drop_near_duplicates(odd), expected)


def test_handles_empty_input(empty):
    assert drop_near_duplicates(empty).collect() == []
