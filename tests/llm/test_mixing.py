from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gradmart.llm.mixing import MixConfig, mix_sources, weights_by_source, plan_mix
from gradmart.llm.queries import TRAINING_MIX, read_table
from tests.cluster import (
    assert_distributed,
    get_physical_plan,
    count_shuffled_rows,
    stored_plans,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def compute_reference_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(words_of(row[1]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if scale * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sources_meet_targets_regardless_of_partitioning(spark, spread_out):
    sources = ["hot"] * 6 + ["Z", "é", "😀", "￿", None]
    rows = make_edge_case_rows() + [
        (100 + n, "word " * (n * 7 % 190), "en", sources[n % 11]) for n in range(2_000)
    ]
    df = with_conflicting_columns(documents(spark, rows))
    with stored_plans(spark) as physical_plans:
        plan_df = plan_mix(df, TRAINING_MIX)
    assert_distributed([*physical_plans, get_physical_plan(plan_df)])
    assert not any("Python" in plan or "Arrow" in plan for plan in physical_plans)

    plan_rows = plan_df.collect()
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan_rows],
        [(row[0], len(words_of(row[1]))) for row in rows],
    )
    assert {row.source: row.target for row in plan_rows} == pytest.approx(
        compute_reference_targets(rows)
    )
    for source_rows in by_source.values():
        copies = {row.copies for row in source_rows if row.size} or {0}
        assert max(copies) <= min(2, min(copies) + 1)
        sampled_words = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_words - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
    assert_same_rows(plan_mix(df.repartition(5), TRAINING_MIX), plan_rows)


def test_sampling_rates_match_inclusion_probabilities(spark):
    df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'s' AS source", "id % 3 + 1 AS rating"
    )
    config = MixConfig(
        weights_by_source({"s": 1}), volume=0.4, importance=lambda size: F.col("rating")
    )
    stats = (
        plan_mix(df, config)
        .groupBy("inclusion")
        .agg(F.avg("copies"), F.sum("copies"))
        .collect()
    )
    assert sorted(row[0] for row in stats) == pytest.approx([0.2, 0.4, 0.6])
    assert (
        all(abs(rate - inclusion) < 0.02 for inclusion, rate, _ in stats)
        and sum(row[2] for row in stats) == 4_800
    )


def test_upsampling_replicates_whole_rows(spark):
    rows = [(1, "a b", "en", "kept")] * 10 + [
        (None, "c d", "en", "other"),
        (3, None, None, None),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(
        df, MixConfig(weights_by_source({"kept": 1}), volume=26 / 22)
    )
    assert_same_rows(mixed_df, [(*rows[0], None, *CONFLICTING_COLUMNS)] * 13)
    capped_df = mix_sources(
        df, MixConfig(weights_by_source({}, default=1), volume=9, max_copies=3)
    )
    assert Counter(row.doc_id for row in capped_df.collect()) == {1: 30, None: 3}


def test_mix_matches_plan_without_shuffling_texts(spark, sample_dir):
    df = read_table(spark, sample_dir)
    mixed_df = mix_sources(df, TRAINING_MIX)
    planned_copies = Counter(
        dict(plan_mix(df, TRAINING_MIX).select("doc_id", "copies").collect())
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert count_shuffled_rows(mixed_df) == 0


def test_heavily_duplicated_rows_can_be_partially_sampled(spark, spread_out):
    rows = [(None, "a b c", "en", None)] * 300 + [(5, "d e", "en", "hot")] * 300
    rows += [
        (100 + n, "word " * (n % 4), "en", ("hot", "cold", None)[n % 3])
        for n in range(300)
    ]
    df = with_conflicting_columns(documents(spark, rows))
    config = MixConfig(weights_by_source({"cold": 0.1}, default=1), volume=0.5)
    plan_rows = plan_mix(df, config).collect()
    assert all(
        {row.copies for row in plan_rows if row.doc_id == doc_id} == {0, 1}
        for doc_id in (None, 5)
    )
    expected = [
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    ]
    assert_same_rows(mix_sources(df, config).select("doc_id", "source"), expected)


def test_handles_empty_input_and_null_text(spark, empty):
    assert mix_sources(empty, TRAINING_MIX).collect() == []
    assert_same_rows(
        plan_mix(documents(spark, [(1, None)]), TRAINING_MIX).select(
            "target", "copies"
        ),
        [(0.0, 0)],
    )
