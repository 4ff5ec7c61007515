"""Test that each corpus rewrite job is consistent with its corresponding report."""

from pyspark.sql import functions as F

from gradmart.llm import queries, rewrites
from gradmart.llm.__main__ import main
from tests.support import assert_same_rows, get_sample_dir


def test_quality_filter_keeps_only_passing_documents(spark):
    data_dir = get_sample_dir("sf0.001")
    expected = (
        queries.quality_verdicts(spark, data_dir)
        .filter("kept")
        .select("doc_id")
        .collect()
    )
    assert_same_rows(
        rewrites.without_low_quality(spark, data_dir).select("doc_id"), expected
    )


def test_removes_reported_near_duplicates(spark):
    data_dir = get_sample_dir("sf0.001")
    canonical_ids = {
        row.doc_id
        for row in queries.near_duplicates(spark, data_dir).filter("kept").collect()
    }
    retained_ids = {
        row.doc_id
        for row in rewrites.without_near_duplicates(spark, data_dir).collect()
    }
    assert retained_ids <= canonical_ids and len(retained_ids) > 0.9 * len(
        canonical_ids
    )


def test_passage_deduplication_matches_reported_digests(spark):
    data_dir = get_sample_dir("sf0.001")
    digests = (
        queries.repeated_passages(spark, data_dir)
        .select("doc_id", "kept_sha256")
        .collect()
    )
    assert_same_rows(
        rewrites.without_repeated_passages(spark, data_dir).select(
            "doc_id", F.sha2("text", 256)
        ),
        digests,
    )


def test_cli_redacts_documents_with_secret_findings(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "masked")
    main(["without_secrets", sample_dir, output_path])
    redacted_df = (
        spark.read.parquet(output_path)
        .filter(F.col("text").contains("[SECRET]"))
        .select("doc_id")
    )
    assert_same_rows(
        redacted_df,
        queries.secret_findings(spark, sample_dir)
        .filter("spans != ''")
        .select("doc_id")
        .collect(),
    )


def test_source_mix_matches_planned_copy_counts(spark):
    data_dir = get_sample_dir("sf0.001")
    expected = (
        queries.source_mix(spark, data_dir)
        .filter("copies > 0")
        .select("doc_id", "copies")
        .collect()
    )
    assert_same_rows(
        rewrites.mixed_documents(spark, data_dir).groupBy("doc_id").count(), expected
    )
