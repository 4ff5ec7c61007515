from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradmart.llm import queries
from gradmart.llm.line_crf import LineCrf, fit_crf
from gradmart.llm.quality import assess_quality, drop_low_quality, fit_line_model
from tests.cluster import get_physical_plan
from tests.llm.corpus import documents, numbered, make_edge_case_rows, words_of
from tests.support import assert_same_rows, read_rows


def compute_reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def enumerate_labellings(model, features):
    labellings = np.array(list(product((0, 1), repeat=len(features))))
    transition_scores = model.transitions[labellings[:, :-1], labellings[:, 1:]].sum(
        axis=1
    )
    weights = np.exp(labellings @ features @ model.weights + transition_scores)
    return labellings, weights / weights.sum()


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    return fit_line_model(
        queries.read_table(spark, sample_dir),
        labels_df.filter(F.col("doc_id") % 2 == 0),
    )


@pytest.mark.parametrize("seed", range(20))
def test_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = LineCrf(rng.normal(size=3), rng.normal(size=(2, 2)) * 2)
    features = rng.normal(size=(1 + seed % 8, 3))
    labellings, probs = enumerate_labellings(crf, features)
    decoded = crf.decode(
        np.vstack([features, features]), np.array([0, 0, 1, 2]) * len(features)
    )
    assert decoded.tolist() == labellings[probs.argmax()].tolist() * 2
    assert crf.marginals(features[None])[0][0] == pytest.approx(probs @ labellings)


def test_training_recovers_known_parameters():
    rng = np.random.default_rng(0)
    true_crf = LineCrf(np.array([1.5, -1.0]), np.eye(2))
    features = rng.normal(size=(3_000, 5, 2))
    labels = [
        rng.choice(options, p=probs)
        for options, probs in (enumerate_labellings(true_crf, x) for x in features)
    ]
    fitted_crf = fit_crf(features, np.array(labels))
    assert fitted_crf.weights == pytest.approx(true_crf.weights, abs=0.1)
    assert fitted_crf.transitions - fitted_crf.transitions[0, 1] == pytest.approx(
        true_crf.transitions, abs=0.15
    )


def test_predictions_match_held_out_labels(spark, sample_dir, model):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(sample_dir, "labels")
        if row["doc_id"] % 2
    }
    predictions = (
        assess_quality(queries.read_table(spark, sample_dir), model)
        .filter("NOT failed_counts")
        .collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert (
        confusion[0, False] >= 10
        and confusion[0, True] + confusion[1, False] <= 0.02 * confusion.total()
    )


def test_content_ratio_determines_whether_mixed_document_is_kept(
    spark, sample_dir, model
):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    paragraphs = [
        line
        for text in texts
        for line in text.split("\n")
        if 40 < len(line.split()) < 60
    ]
    menu = [" | ".join(line.split()[:12]) for line in paragraphs[10:20]]
    pages = [
        "\n".join([*menu[:2], "", *paragraphs[:4], *menu[2:4]]),
        "\n".join([*menu, *paragraphs[:2]]),
    ]
    actual_df = assess_quality(documents(spark, numbered(pages)), model).select(
        "doc_id", "boilerplate_lines", "kept"
    )
    assert_same_rows(actual_df, [(0, [0, 1, 7, 8], True), (1, list(range(10)), False)])


def test_query_counts_match_python_reference(spark, sample_dir):
    expected = [
        (row["doc_id"], *compute_reference_counts(row["text"]))
        for row in read_rows(sample_dir, "documents")
    ]
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(row.base_failed and row.kept for row in actual)


def test_assessment_and_filtering_each_label_lines_once(spark, sample_dir, model):
    df = queries.read_table(spark, sample_dir)
    assessed_df = assess_quality(df, model)
    filtered_df = drop_low_quality(df, model)
    assert [
        get_physical_plan(result_df).count("label_lines(")
        for result_df in (assessed_df, filtered_df)
    ] == [1, 1]
    assert_same_rows(
        filtered_df,
        df.join(assessed_df.filter("kept"), "doc_id", "left_semi").collect(),
    )


def test_handles_edge_cases_and_empty_input(spark, odd, empty):
    for ratings in ([], [(1, 1), (None, 0), (8, None), (9, 0), (9, 1), (20, 1)]):
        labels_df = spark.createDataFrame(ratings, "doc_id long, quality int")
        actual = assess_quality(odd, fit_line_model(odd, labels_df)).collect()
        expected = [
            (row[0], *compute_reference_counts(row[1])) for row in make_edge_case_rows()
        ]
        assert_same_rows([(*row[:6], row.failed_counts) for row in actual], expected)
        assert all(row.kept != row.failed_counts for row in actual)
    assert assess_quality(empty, fit_line_model(empty, labels_df)).collect() == []
