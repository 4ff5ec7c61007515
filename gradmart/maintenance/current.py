"""Current-state table with one row per advert, replacing a fact that repeats adverts per load and never expires them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.analytics.adverts import filter_postings_with_job_id
from gradmart.functions.dates import week_start
from gradmart.sources.tables import KeyedTable

_DETAIL_COLUMNS = (
    "posting_no",
    "country_name",
    "city_name",
    "title",
    "company",
    "salary_min",
    "salary_max",
)
_FIELDS = (
    "job_id string, posting_no bigint, country_name string, city_name string, title string, company string, "
    "salary_min double, salary_max double, first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint"
)


class CurrentPostings:
    """Table of adverts with their latest attributes and first-seen and last-seen timestamps.

    Postings with a null ``job_id`` are aggregated into a single row that is filtered out on read. They are stored
    because they also determine the latest fetch week.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _FIELDS, ["job_id"])

    def apply(self, postings: DataFrame, batch_id: int) -> None:
        """Upsert a batch of postings, skipping it if ``batch_id`` has already been applied.

        The result is independent of batch boundaries: an older, late-arriving row never overwrites a newer one.
        """
        if self.table.has(batch_id):
            return
        incoming = postings.selectExpr(
            "job_id",
            *_DETAIL_COLUMNS,
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
            "1L AS sightings"
        )
        by_advert = incoming.unionByName(self.table.read_matching(postings)).groupBy(
            "job_id"
        )
        adverts = by_advert.agg(
            F.max(F.struct("last_seen", *_DETAIL_COLUMNS)).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("sightings").alias("sightings"),
        )
        self.table.upsert(
            adverts.select("job_id", "latest.*", "first_seen", "sightings"), batch_id
        )

    def read(self) -> DataFrame:
        """Return the adverts, with ``is_active`` set to 1 if seen in the latest fetch week of any posting, else 0."""
        latest_week = (
            self.table.changes.read().agg(week_start(F.max("last_seen"))).scalar()
        )
        is_active = (week_start("last_seen") == latest_week).cast("int")
        return filter_postings_with_job_id(self.table.read()).withColumn(
            "is_active", is_active
        )
