from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradmart.llm import queries, sql
from gradmart.llm.recompression import (
    Symbols,
    recompress,
    remove_repeated_passages,
    window_anchors,
)
from gradmart.llm.words import split_words
from tests.cluster import get_physical_plan
from tests.llm.corpus import (
    documents,
    numbered,
    make_edge_case_rows,
    generate_text,
    run_sql,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def compute_anchors(words, window, rounds=6):
    hashes = split_words(pa.array([" ".join(words)])).hashes()
    symbols = Symbols(*map(np.concatenate, zip(*recompress(hashes, rounds))))
    return window_anchors(symbols, len(words), window)[
        : max(len(words) - window + 1, 0)
    ].tolist()


def deduplicate_passages_brute_force(rows, window):
    tokenized_texts = [words_of(row[1]) for row in rows]
    windows = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(passage for passages in windows for passage in passages)
    for row, words, passages in zip(rows, tokenized_texts, windows):
        removed_indices = {
            i + offset
            for i, passage in enumerate(passages)
            if counts[passage] > 1
            for offset in range(window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield row[0], len(words), len(removed_indices), [
            (run[0], run[-1] + 1) for run in runs
        ], deduplicated_text


TOKEN_RUNS_STRATEGY = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", "ab", "abc"]), st.integers(1, 6)),
    max_size=25,
).map(lambda runs: "".join(letters * count for letters, count in runs))


@given(
    TOKEN_RUNS_STRATEGY,
    TOKEN_RUNS_STRATEGY,
    TOKEN_RUNS_STRATEGY,
    TOKEN_RUNS_STRATEGY,
    st.integers(1, 40),
)
@settings(deadline=None, max_examples=300)
def test_equal_windows_have_equal_anchors_regardless_of_context(
    passage, prefix, separator, suffix, window
):
    words = prefix + passage + separator + passage + suffix
    anchor_by_window = {}
    for start, anchor in enumerate(compute_anchors(words, window)):
        assert (
            anchor
            and anchor_by_window.setdefault(words[start : start + window], anchor)
            == anchor
        )


def test_anchors_are_sparse_and_span_multiple_words():
    anchors = compute_anchors(generate_text(0, 20_000).split(), 35)
    assert (
        len(set(anchors)) < 0.15 * len(anchors)
        and np.mean([anchor >> 58 for anchor in anchors]) > 4
    )


@pytest.mark.parametrize(("window", "rounds"), [(35, 6), (35, 0), (9, 20), (1, 2)])
def test_passage_deduplication_matches_brute_force(spark, window, rounds):
    injected_duplicates = [
        f"{generate_text(n + offset, offset)} {generate_text(n, n)} {generate_text(n - offset, 50)}"
        for n in (34, 35, 36)
        for offset in (7, 90)
    ]
    within_document = (
        f"{generate_text(50, 40)} {generate_text(51, 10)}\n{generate_text(50, 40)}"
    )
    across_documents = [
        generate_text(60, 20),
        generate_text(61, 20),
        f"{generate_text(60, 20)} {generate_text(61, 20)}",
    ]
    periodic = [
        "x " * 35,
        "y " * 36,
        "p q " * 18,
        "r s " * 19,
        generate_text(70, 50),
        generate_text(70, 50).upper(),
    ]
    small_alphabet = [generate_text(seed, 150, 2) for seed in range(6)]
    rows = make_edge_case_rows() + numbered(
        [
            *injected_duplicates,
            within_document,
            *across_documents,
            *periodic,
            *small_alphabet,
        ],
        100,
    )
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window, rounds
    )
    actual = [
        (*row[:3], list(map(tuple, row.removed)), row.text)
        for row in result_df.collect()
    ]
    assert_same_rows(actual, deduplicate_passages_brute_force(rows, window))


def test_repeated_passages_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        run_sql(sql.REPEATED_PASSAGES, sample_dir),
    )


def test_texts_are_shuffled_once_for_all_three_passes(spark, sample_dir):
    result_df = queries.repeated_passages(spark, sample_dir)
    result_df.collect()
    plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan"),
        plan.count("ReusedExchange"),
        plan.count("hashpartitioning"),
    ) == (1, 2, 0)


def test_empty_input_returns_no_rows(empty):
    assert remove_repeated_passages(empty).collect() == []
