"""Approximate aggregations using mergeable sketches. Postings are scanned once and only sketches are shuffled."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradmart.analytics.adverts import filter_postings_with_job_id
from gradmart.functions.dates import week_start
from gradmart.functions.money import positive_or_null
from gradmart.operators.picking import drop_nulls_without_pushdown
from gradmart.operators.totals import rollup_by_depth
from gradmart.sources.tables import AppendTable
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup

# 2^14 entries or registers give a standard error of about 0.8%, in at most 128 KiB per sketch.
_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error of about 0.3%.
_QUANTILE_SKETCH_SIZE = 1000

# Number of counters in the frequent-employer sketch. Keeps the count error below 0.03% of all rows.
_EMPLOYER_COUNTERS = 10_000

# A large group has one sketch per input split. These are pre-merged in batches of this size, on different tasks.
SPLITS_PER_LANE = 256


def approx_distinct_postings(postings: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct adverts and employers, rolled up by country and category.

    A merged theta sketch keeps the smallest hashes of its set, so duplicates and row order do not affect estimates.
    """
    levels = ("country_name", "category")
    distinct_cols = {"adverts": "job_id", "companies": "company"}
    sketches = (
        F.theta_sketch_agg(_hash_or_null(column), _SKETCH_BITS).alias(name)
        for name, column in distinct_cols.items()
    )
    partial_sketches = postings.groupBy(*levels, _partition_group_id()).agg(
        F.count("*").alias("posting_rows"), *sketches
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in distinct_cols
    )
    row_count = F.coalesce(F.sum("posting_rows"), F.lit(0)).alias("posting_rows")
    return rollup_by_depth(partial_sketches, levels, [row_count, *estimates])


def approx_salary_quantiles(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Estimate the quartiles and 95th percentile of USD pay per country and category, over all postings with pay."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    converted = normalize_salaries(postings, rate_lookup(costs))
    paid_postings = drop_nulls_without_pushdown(
        converted.withColumn("pay", positive_or_null("salary_mean_usd")), "pay"
    )
    sketch = F.kll_sketch_agg_bigint("pay", _QUANTILE_SKETCH_SIZE).alias("sketch")
    partial_sketches = paid_postings.groupBy(
        "country_name", "category", _partition_group_id()
    ).agg(F.count("*").alias("paid_rows"), sketch)
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias(
        "sketch"
    )
    groups = partial_sketches.groupBy("country_name", "category").agg(
        F.sum("paid_rows").alias("paid_rows"), merged_sketch
    )
    estimates = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        for name, q in quantiles.items()
    }
    return groups.withColumns(estimates).drop("sketch")


def approx_frequent_employers(
    postings: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all employers with at least ``min_share`` of postings with a company, and none below half that share."""
    if min_share < 20 / _EMPLOYER_COUNTERS:
        raise ValueError(
            f"The sketch cannot tell shares below {20 / _EMPLOYER_COUNTERS} apart."
        )
    threshold = 0.75 * min_share
    by_partition_group = postings.filter(F.col("company").isNotNull()).groupBy(
        _partition_group_id()
    )
    counters = F.expr(f"approx_top_k_accumulate(company, {_EMPLOYER_COUNTERS})")
    partial_sketches = by_partition_group.agg(
        counters.alias("counters"), F.count("*").alias("rows")
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(counters, {_EMPLOYER_COUNTERS}), {int(2 / threshold)})"
    )
    # Group by a constant: a global aggregate would also run the combine on empty partitions, where it fails.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        top_k.alias("frequent"), F.sum("rows").alias("total_rows")
    )
    employers = merged.selectExpr(
        "inline(frequent) AS (company, estimated_rows)", "total_rows"
    )
    return employers.filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))


class WeeklySketchStore:
    """Persisted HyperLogLog sketches of advert IDs per country and week, supporting incremental loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark,
            path,
            "country_name string, week_start date, posting_rows bigint, ids binary",
        )

    def add(self, postings: DataFrame, load: str | None = None) -> None:
        """Append sketches for postings not previously added. Passing a ``load`` ID makes the append idempotent."""
        by_partition_group = filter_postings_with_job_id(postings).groupBy(
            "country_name",
            week_start("fetched_at").alias("week_start"),
            _partition_group_id(),
        )
        id_sketch = F.hll_sketch_agg(_hash_or_null("job_id"), _SKETCH_BITS)
        self.table.append(
            _merge_weekly_sketches(
                by_partition_group.agg(
                    F.count("*").alias("posting_rows"), id_sketch.alias("ids")
                )
            ),
            load,
        )

    def rolling_adverts(self) -> DataFrame:
        """Estimate rolling four-week and cumulative distinct adverts per country, using only the stored sketches."""
        window = Window.partitionBy("country_name").orderBy(F.unix_date("week_start"))
        frame_starts = {
            "adverts_4_weeks": -21,
            "adverts_to_date": Window.unboundedPreceding,
        }
        estimates = {
            name: F.hll_sketch_estimate(
                F.hll_union_agg("ids").over(window.rangeBetween(start, 0))
            )
            for name, start in frame_starts.items()
        }
        return (
            _merge_weekly_sketches(self.table.read()).withColumns(estimates).drop("ids")
        )


def _merge_weekly_sketches(sketches: DataFrame) -> DataFrame:
    by_week = sketches.groupBy("country_name", "week_start")
    return by_week.agg(
        F.sum("posting_rows").alias("posting_rows"), F.hll_union_agg("ids").alias("ids")
    )


def _partition_group_id() -> Column:
    return F.floor(F.spark_partition_id() / SPLITS_PER_LANE).alias("lane")


def _hash_or_null(text: str) -> Column:
    # Sketches ignore empty strings, so hash the values to ensure those are counted too.
    return F.when(F.col(text).isNotNull(), F.xxhash64(text))
