"""Advert trends over time. Each group holds one entry per day or week, so its size is bounded by the date range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradmart.analytics.adverts import (
    filter_postings_with_job_id,
    get_latest_adverts,
    latest_fetch_week,
)
from gradmart.functions.dates import posting_date, week_start, weeks_between


def daily_posting_trend(postings: DataFrame) -> DataFrame:
    """Count new adverts per country and day (zero-filled), with a rolling 7-day sum and week-over-week ratio."""
    adverts = get_latest_adverts(postings, "country_name", "created_at")
    daily_counts = (
        adverts.groupBy("country_name", posting_date("created_at").alias("day"))
        .count()
        .filter("day IS NOT NULL")
    )
    country_window = Window.partitionBy("country_name")

    fill_end_date = F.coalesce(
        F.date_sub(F.lead("day").over(country_window.orderBy("day")), 1), "day"
    )
    exploded_dates = daily_counts.withColumn("until", fill_end_date).withColumn(
        "posting_date", F.explode(F.sequence("day", "until"))
    )
    filled_counts = exploded_dates.selectExpr(
        "country_name", "posting_date", "if(posting_date = day, count, 0) AS adverts"
    )

    date_window = country_window.orderBy("posting_date")
    rolling_sums = {
        "last_7_days": F.sum("adverts").over(date_window.rowsBetween(-6, 0)),
        "prior_7_days": F.coalesce(
            F.sum("adverts").over(date_window.rowsBetween(-13, -7)), F.lit(0)
        ),
    }
    return filled_counts.withColumns(rolling_sums).withColumn(
        "growth_ratio", F.try_divide("last_7_days", "prior_7_days")
    )


def advert_retention(postings: DataFrame) -> DataFrame:
    """Compute weekly advert retention by cohort (the week first seen), up to the latest fetch week."""
    listings = _explode_listed_weeks(postings, "job_id").withColumn(
        "cohort_week", F.array_min("weeks")
    )
    counts_by_age = listings.groupBy(
        "cohort_week", weeks_between("cohort_week", "week").alias("age")
    ).count()
    cohorts = counts_by_age.groupBy("cohort_week").agg(
        F.expr("map_from_entries(collect_list((age, count))) AS listed")
    )
    cohorts_with_max_age = cohorts.withColumn(
        "oldest", weeks_between("cohort_week", latest_fetch_week(postings))
    )
    return cohorts_with_max_age.withColumn(
        "age_weeks", F.explode(F.sequence(F.lit(0), "oldest"))
    ).selectExpr(
        "cohort_week",
        "age_weeks",
        "listed[0] AS cohort_size",
        "coalesce(listed[age_weeks], 0) AS still_listed",
        "still_listed / cohort_size AS retention",
    )


def weekly_posting_changes(postings: DataFrame) -> DataFrame:
    """Count adverts per country and week: listed, opened, returned after a gap, and closed since the prior week."""
    listings = _explode_listed_weeks(postings, "country_name", "job_id").selectExpr(
        "country_name",
        "week",
        "NOT array_contains(weeks, date_sub(week, 7)) AS opens",
        "opens AND week > array_min(weeks) AS returns",
        "NOT array_contains(weeks, date_add(week, 7)) AS ends",
    )
    weekly_counts = listings.groupBy("country_name", "week").agg(
        F.count("*").alias("listed"),
        *(F.count_if(name).alias(name) for name in ("opens", "returns", "ends")),
    )
    # An advert whose listing ends counts as closed in the following week.
    count_columns = ("listed", "opened", "returned", "closed")
    changes = weekly_counts.selectExpr(
        "country_name",
        "stack(2, week, listed, opens, returns, 0L, date_add(week, 7), 0L, 0L, 0L, ends)"
        f" AS (week_start, {', '.join(count_columns)})",
    )
    observed_changes = changes.filter(
        F.col("week_start") <= latest_fetch_week(postings)
    )
    return observed_changes.groupBy("country_name", "week_start").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _explode_listed_weeks(postings: DataFrame, *key_columns: str) -> DataFrame:
    """Return one row per advert and ``week`` in which it was fetched, with an array of all its ``weeks``."""
    adverts = (
        filter_postings_with_job_id(postings)
        .groupBy(*key_columns)
        .agg(F.collect_set(week_start("fetched_at")).alias("weeks"))
    )
    return adverts.withColumn("week", F.explode("weeks"))
