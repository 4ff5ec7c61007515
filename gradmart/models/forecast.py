"""Forecast weekly advert counts by country."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.functions.dates import week_start, weeks_between
from gradmart.session import checkpoint

# Weekly exponential decay factor used to estimate the current level.
_DECAY = 0.7


def forecast_weekly_adverts(postings: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """Return ``actual`` and ``forecast`` distinct advert counts per country for the last ``weeks_ahead`` weeks.

    Most countries have too little data to fit their own trend, so the overall total is extrapolated and allocated by
    each country's recent share. No data from the holdout weeks leaks into the forecast.
    """
    by_week = postings.groupBy("country_name", week_start("fetched_at").alias("week"))
    counts = checkpoint(by_week.agg(F.count_distinct("job_id").alias("adverts")))
    # Only one total per calendar week is collected to the driver.
    weekly_totals = dict(counts.groupBy("week").agg(F.sum("adverts")).collect())
    latest_week = max(weekly_totals, default=None)
    totals_by_age = {
        (latest_week - week).days // 7: total for week, total in weekly_totals.items()
    }
    history = np.array(
        [
            totals_by_age.get(age, 0)
            for age in range(weeks_ahead, max(totals_by_age, default=0) + 1)
        ],
        dtype=float,
    )

    latest_week_col = F.lit(latest_week).cast("date")
    age = weeks_between("week", latest_week_col)
    # Cast to decimal so the sum is deterministic regardless of row order.
    decayed = F.when(
        age >= weeks_ahead, F.col("adverts") * F.pow(_DECAY, age - weeks_ahead)
    ).cast("decimal(28, 9)")
    actuals = (
        F.sum(F.when(age == holdout_age, F.col("adverts")).otherwise(0))
        for holdout_age in range(weeks_ahead)
    )
    countries = counts.groupBy("country_name").agg(
        F.sum(decayed).alias("recent"), F.array(*actuals).alias("actuals")
    )

    factors = F.lit(_factors_by_age(history, weeks_ahead))
    return countries.select("*", F.posexplode("actuals").alias("age", "actual")).select(
        "country_name",
        F.date_sub(latest_week_col, 7 * F.col("age")).alias("week_start"),
        "actual",
        (F.expr("coalesce(double(recent), 0)") * F.get(factors, F.col("age"))).alias(
            "forecast"
        ),
    )


def _factors_by_age(history: np.ndarray, weeks_ahead: int) -> np.ndarray:
    """Return each holdout week's multiplier for a decayed sum of counts. Input and output are ordered newest first."""
    week_offsets = -np.arange(len(history))
    weights = _DECAY**-week_offsets
    if not history @ weights > 0:
        return np.zeros(weeks_ahead)
    slope = np.polyfit(week_offsets, history, 1)[0] if len(history) > 1 else 0.0
    horizons = np.arange(weeks_ahead, 0, -1) - np.average(week_offsets, weights=weights)
    return np.maximum(np.average(history, weights=weights) + slope * horizons, 0) / (
        history @ weights
    )
