from datetime import date, datetime
from urllib.parse import quote

from pyspark.sql import functions as F

from gradmart.functions.addresses import parse_landing_file_name, encode_uri_component
from gradmart.functions.dates import date_key, posting_date, week_start
from gradmart.functions.money import coerce_rate, salary_midpoint, to_usd
from gradmart.functions.text import parse_decimal, normalize_name, words

MAX_BIGINT = 2**63 - 1


def assert_expression_results(spark, schema, expression, cases):
    """Assert the expression's result for each case, given as a tuple of inputs followed by the expected value."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert [row[0] for row in input_df.select(expression).collect()] == [
        case[-1] for case in cases
    ]


def test_salaries_are_truncated_before_and_after_averaging(spark):
    rate = coerce_rate(F.col("rate"))
    low = to_usd(F.col("low"), rate)
    high = to_usd(F.col("high"), rate)
    cases = [
        (3.0, 5.0, "2", [1, 2, 1]),
        (None, None, "2", [0, 0, 0]),
        (4.0, 50000.0, "5", [0, 10000, 10000]),
        (-7.0, None, "1", [-7, 0, -3]),
        (300.0, 100.0, "1", [300, 100, 200]),
        (100.0, 200.0, "abc", [100, 200, 150]),
        (100.0, 200.0, "NaN", [100, 200, 150]),
        (100.0, 200.0, None, [100, 200, 150]),
        (100.0, 200.0, "0", [0, 0, 0]),
        (100.0, 201.0, "-2", [-50, -100, -75]),
        (2.0**63, 1e308, "1e-9", [0, 0, 0]),
        (2.0**63, -(2.0**63), "1", [0, -(2**63), -(2**62)]),
    ]
    assert_expression_results(
        spark,
        "low double, high double, rate string",
        F.array(low, high, salary_midpoint(low, high)),
        cases,
    )


def test_midpoint_does_not_overflow(spark):
    cases = [
        (MAX_BIGINT, MAX_BIGINT, MAX_BIGINT),
        (MAX_BIGINT, MAX_BIGINT - 1, MAX_BIGINT - 1),
        (-MAX_BIGINT, -MAX_BIGINT - 1, -MAX_BIGINT),
        (-4, 3, 0),
    ]
    assert_expression_results(
        spark,
        "low long, high long",
        salary_midpoint(F.col("low"), F.col("high")),
        cases,
    )


def test_posting_date_parses_iso_date_without_timezone_conversion(spark, spread_out):
    cases = [
        ("2026-01-01T23:30:00-02:00", 20260101),
        ("2024-02-29", 20240229),
        ("2026-02-29", 0),
        ("2026-6-1T00", 0),
        ("2026-06", 0),
        ("01/06/2026", 0),
        (None, 0),
    ]
    assert_expression_results(
        spark, "text string", date_key(posting_date("text")), cases
    )


def test_weeks_run_from_monday_to_sunday(spark, spread_out):
    cases = [
        (datetime(2026, 6, 7, 23, 59, 59), date(2026, 6, 1)),
        (datetime(2026, 6, 8), date(2026, 6, 8)),
    ]
    assert_expression_results(
        spark, "moment timestamp_ntz", week_start("moment"), cases
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid_cases = [(" -1.5e2 ", -150.0), ("+.5", 0.5), ("7.", 7.0)]
    invalid_inputs = [
        "",
        " ",
        ".",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "12d",
        "0x10",
        "1,5",
        "\t1",
        "1\n",
        "٣",
        None,
    ]
    assert_expression_results(
        spark,
        "text string",
        parse_decimal(F.col("text")),
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_tokenization_and_name_normalization(spark):
    assert_expression_results(
        spark,
        "text string",
        words("text", digits=True),
        [("Équipe-C3 ★データ", ["équipe", "c3", "データ"]), (None, None)],
    )
    assert_expression_results(
        spark,
        "text string",
        normalize_name("text"),
        [("  ÉCLAIR   Ltd\t ", "Éclair ltd\t")],
    )


def test_encode_uri_component_matches_urllib_quote(spark):
    texts = ["".join(map(chr, range(1, 128))), "São Paulo 😀", "%7E"]
    assert_expression_results(
        spark,
        "text string",
        encode_uri_component(F.col("text")),
        [(text, quote(text, safe="")) for text in texts],
    )


def test_parse_landing_file_name_splits_on_first_underscore(spark):
    cases = [
        ("gb_St_Ives/West_raw.json", ["gb", "St_Ives/West"]),
        ("gb__raw.json", [None, None]),
        ("gb_York_raw.json\n", [None, None]),
        ("gb_York_raw (copy).json", [None, None]),
    ]
    assert_expression_results(
        spark, "name string", F.array(*parse_landing_file_name(F.col("name"))), cases
    )
