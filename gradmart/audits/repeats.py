"""Duplicate detection for adverts and company names."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.adverts import filter_postings_with_job_id
from gradmart.functions.dates import week_start
from gradmart.functions.text import company_or_null, normalize_name
from gradmart.operators.joins import Lookup
from gradmart.operators.picking import first_row_per_key
from gradmart.operators.spelling import one_edit_pairs
from gradmart.schemas import POSTING_LOCATION_KEY
from gradmart.session import checkpoint, shuffle_partitions

# Shorter names produce too many false matches at edit distance 1.
MIN_NAME_LENGTH = 5


def repeated_postings_audit(postings: DataFrame) -> DataFrame:
    """Count each country's postings with no job ID, first occurrences, and duplicates by type.

    A duplicate comes from the ``same_search`` (location and week), an ``other_place`` that week, or an ``other_week``.
    No comparison with earlier rows is needed: the first rows per search, per week and overall are nested sets,
    so each type's count is a difference between set sizes.
    """
    by_search = postings.groupBy(
        "job_id", week_start("fetched_at").alias("week"), *POSTING_LOCATION_KEY
    )
    search_counts = checkpoint(
        by_search.agg(
            F.min("posting_no").alias("posting_no"), F.count("*").alias("rows")
        )
    )
    first_per_search = filter_postings_with_job_id(search_counts).select(
        "job_id", "week", "posting_no", "country_name"
    )
    first_per_week = first_row_per_key(
        first_per_search, ["job_id", "week"], ["posting_no"]
    )
    first_per_advert = first_row_per_key(
        first_per_week.drop("week"), ["job_id"], ["posting_no"]
    )

    partial_counts = (
        search_counts.selectExpr(
            "country_name",
            "rows",
            "if(job_id IS NULL, rows, 0) AS no_id",
            "int(job_id IS NOT NULL) AS searches",
        ),
        first_per_week.selectExpr("country_name", "1 AS weeks"),
        first_per_advert.selectExpr("country_name", "1 AS adverts"),
    )
    combined_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_counts
    ).fillna(0)
    totals = combined_counts.groupBy("country_name").agg(
        *(F.sum(name).alias(name) for name in combined_counts.columns[1:])
    )
    return totals.selectExpr(
        "country_name",
        "rows AS posting_rows",
        "no_id",
        "adverts AS first_seen",
        "rows - no_id - searches AS same_search",
        "searches - weeks AS other_place",
        "weeks - adverts AS other_week",
    )


def company_name_matches(postings: DataFrame) -> DataFrame:
    """Return all pairs of company names with an edit ``distance`` of 0 or 1 after normalizing case and spacing."""
    companies = postings.select(company_or_null().alias("name")).distinct()
    names = checkpoint(companies.withColumn("plain", normalize_name("name"))).filter(
        F.length("plain") >= MIN_NAME_LENGTH
    )
    exact_matches = (
        names.groupBy("plain")
        .count()
        .filter("count > 1")
        .selectExpr("plain AS a", "plain AS b")
    )
    normalized_pairs = checkpoint(
        one_edit_pairs(names, "plain").unionByName(exact_matches)
    )

    # Joining the original names back fans out only in proportion to the result; repartition to spread them over tasks.
    partial_pairs = normalized_pairs.join(names.toDF("first", "a"), "a").repartition(
        shuffle_partitions(postings.sparkSession), "first"
    )
    pairs = Lookup(names.toDF("second", "b"), ["b"]).attach(
        partial_pairs, ["first"], "inner"
    )
    return pairs.filter("a != b OR first < second").selectExpr(
        "least(first, second) AS name_a",
        "greatest(first, second) AS name_b",
        "int(a != b) AS distance",
    )
