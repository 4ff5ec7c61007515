"""Tests comparing the generic operators to brute-force results, with data partitioned to simulate large inputs."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gradmart.operators.components import connected_components
from gradmart.operators.joins import Lookup, broadcast_limit
from gradmart.operators.numbering import with_row_number, shuffle_rows, surrogate_keys
from gradmart.operators.pagerank import bipartite_pagerank
from gradmart.operators.proximity import within_radius
from gradmart.operators.quantiles import ALL_ROWS, exact_quantiles
from gradmart.operators.running import (
    group_sum,
    preceding_max,
    next_value,
    with_window_measures,
    running_sum,
)
from gradmart.operators.spelling import one_edit_pairs
from gradmart.operators.totals import rollup_by_depth
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("spread_out")

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def get_max_partition_share(df):
    partition_sizes = Counter(
        row["task"] for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    return spark.range(8000).selectExpr("id", "if(id % 2 = 0, NULL, id % 500) AS key")


def test_row_numbers_are_contiguous_across_partitions(spark):
    ids = random.Random(1).sample(range(-(2**61), 2**61), 3000)
    numbered = with_row_number(
        spark.createDataFrame([(value,) for value in ids], "id long"),
        ["id"],
        "number",
        2**40,
    )
    assert_same_rows(
        numbered, [(value, number) for number, value in enumerate(sorted(ids), 2**40)]
    )
    assert get_max_partition_share(numbered) < 0.25


@few_examples
@given(st.lists(st.sampled_from(["a", "A", "a ", "", None]), max_size=12))
def test_surrogate_keys_follow_first_occurrence_order(spark, names):
    df = spark.createDataFrame(
        list(enumerate(names))[::-1], "position long, name string"
    )
    expected = [(name, key) for key, name in enumerate(dict.fromkeys(names), 1)]
    assert_same_rows(surrogate_keys(df, ["name"], "position", "key"), expected)


def test_shuffled_order_depends_only_on_seed_and_keys(spark):
    def get_shuffled_ids(df, seed):
        return [
            row["id"]
            for row in shuffle_rows(df, ["id"], "rank", seed).orderBy("rank").collect()
        ]

    shuffled_ids = get_shuffled_ids(spark.range(50), seed=1)
    assert sorted(shuffled_ids) == list(range(50)) != shuffled_ids
    assert (
        get_shuffled_ids(spark.range(49, -1, -1, 3), seed=1)
        == shuffled_ids
        != get_shuffled_ids(spark.range(50), seed=2)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [(None, "x"), (None, "y"), (1, "z"), (2, "unused")], "key long, value string"
    )
    expected = skewed.join(
        lookup_df.toDF("other", "value"), F.expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(
        Lookup(lookup_df, ["key"]).attach(skewed, ["id"], how), expected.collect()
    )


def test_hot_key_matches_lookup_key_of_wider_type(spark):
    df = spark.range(1000).selectExpr("id", "int(7) AS key")
    lookup_df = spark.createDataFrame(
        [(7, "found"), (2**40, "too large")], "key bigint, label string"
    )
    assert Lookup(lookup_df, ["key"]).attach(df, ["id"], "inner").count() == 1000


def test_lookup_salts_hot_key_when_broadcast_is_disabled(skewed):
    lookup = Lookup(
        skewed.select("key").distinct().withColumn("value", F.lit(1)), ["key"]
    )
    assert not lookup.is_small
    assert get_max_partition_share(lookup.attach(skewed, ["id"])) < 0.25


def test_lookup_broadcasts_based_on_measured_byte_size(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2KB")
    assert broadcast_limit(spark) == 2048
    assert Lookup(
        spark.range(10).selectExpr("id", "repeat('x', 10) AS text"), ["id"]
    ).is_small
    assert not Lookup(
        spark.range(10).selectExpr("id", "repeat('x', 300) AS text"), ["id"]
    ).is_small


def test_window_measures_span_partition_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, None, "warm", str(rng.randrange(40))]),
            position,
            rng.randrange(99),
        )
        for position in range(600)
    ]
    value = F.col("value")
    actual = with_window_measures(
        spark.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        so_far=running_sum(value),
        total=group_sum(value),
        best=preceding_max(value),
        next_at=next_value("at"),
    )

    def build_expected_row(key, position, current_value):
        preceding_values = [
            row[2] for row in rows if row[0] == key and row[1] < position
        ]
        following_rows = [row for row in rows if row[0] == key and row[1] > position]
        total = (
            sum(preceding_values)
            + current_value
            + sum(row[2] for row in following_rows)
        )
        return (
            key,
            position,
            current_value,
            sum(preceding_values) + current_value,
            total,
            max(preceding_values, default=None),
            following_rows[0][1] if following_rows else None,
        )

    assert_same_rows(actual, itertools.starmap(build_expected_row, rows))


def test_window_measures_split_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_share(
            with_window_measures(skewed, ["key"], ["id"], number=running_sum(F.lit(1)))
        )
        < 0.3
    )


@pytest.mark.parametrize("stored", [False, True])
def test_quantiles_of_large_small_and_empty_groups(spark, stored):
    rng = random.Random(3)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(500)] + [None],
        "tied": [float(rng.randrange(9)) for _ in range(200)],
        "small": [1.0, 4.0, None],
        "empty": [None],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    probabilities = (0.0, 0.1, 0.5, 1.0)
    quantile_specs = {
        f"q{index}": ("value", probability)
        for index, probability in enumerate(probabilities)
    }

    def build_expected_row(key, values):
        non_null = [value for value in values if value is not None]
        return (
            key,
            *(
                np.quantile(non_null, probabilities).tolist()
                if non_null
                else [None] * 4
            ),
            len(values),
            len(non_null),
        )

    actual = exact_quantiles(
        df, ["key"], quantile_specs, {"rows": ALL_ROWS, "known": "value"}, stored
    )
    assert_same_rows(actual, itertools.starmap(build_expected_row, groups.items()))


def test_rollup_returns_grand_total_for_empty_input(spark):
    empty_df = spark.createDataFrame([], "key string, amount long")
    assert_same_rows(
        rollup_by_depth(empty_df, ["key"], [F.sum("amount").alias("amount")]),
        [(0, None, None)],
    )


def test_connected_components_of_long_chain_hub_and_isolated_node(spark):
    chain = [(node, node + 1) for node in range(600)]
    hub = [(5000, node) for node in range(1000, 1300)]
    edges = spark.createDataFrame(chain + hub + hub + [(-1, -1)], "a long, b long")
    members = defaultdict(list)
    for node, component in connected_components(edges).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [
        [-1],
        list(range(601)),
        [*range(1000, 1300), 5000],
    ]


@pytest.mark.parametrize("iterations", [3, 4])
def test_pagerank_with_sharded_hub(spark, iterations):
    rng = random.Random(4)
    weights = np.zeros((30, 30))
    for left in range(20):
        for right in {20, rng.randrange(20, 30), 20 + left % 10}:
            weights[left, right] = weights[right, left] = rng.randrange(1, 5)
    scores = np.full(30, 1 / 30)
    for _ in range(iterations):
        scores = 0.15 / 30 + 0.85 * (scores / weights.sum(axis=1)) @ weights

    edges = [
        (left, right - 20, int(weights[left, right]))
        for left, right in np.argwhere(weights[:20]).tolist()
    ]
    actual = bipartite_pagerank(
        spark.createDataFrame(edges, "left int, right int, weight long"),
        iterations,
        0.85,
        4,
    )
    assert_same_rows(
        actual,
        [
            (left, int((weights[left] > 0).sum()), float(scores[left]))
            for left in range(20)
        ],
    )


def test_one_edit_pairs_matches_brute_force(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in itertools.product("a😀b", repeat=length)
    ]

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    actual = one_edit_pairs(
        spark.createDataFrame([(text,) for text in [*texts, "a", None]], "text string"),
        "text",
    )
    expected = [
        sorted(pair)
        for pair in itertools.combinations(texts, 2)
        if is_one_edit_apart(*pair)
    ]
    assert_same_rows(map(sorted, actual.collect()), expected)


def test_radius_join_across_antimeridian_and_pole(spark):
    rng = random.Random(5)
    points = [(rng.uniform(89.6, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [
        (rng.uniform(-0.3, 0.3), rng.choice([-1, 1]) * rng.uniform(179.7, 180))
        for _ in range(60)
    ]

    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    actual = within_radius(
        spark.createDataFrame(points, "latitude double, longitude double"),
        spark.createDataFrame(
            points[::6], "centre_latitude double, centre_longitude double"
        ),
        25.0,
        ["latitude"],
    )
    max_chord = 2 * math.sin(25 / 6371 / 2)
    expected = [
        (*a, *b)
        for a in points
        for b in points[::6]
        if math.dist(to_unit_vector(*a), to_unit_vector(*b)) <= max_chord
    ]
    assert_same_rows(actual, expected)
