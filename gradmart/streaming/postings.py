"""Streaming jobs that process incoming postings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradmart.analytics.adverts import POSTING_FETCH_ORDER, filter_postings_with_job_id
from gradmart.functions.dates import date_key, posting_date, week_start
from gradmart.functions.money import has_salary
from gradmart.maintenance.companies import summarize_companies
from gradmart.operators.numbering import with_row_number
from gradmart.operators.picking import first_row_per_key, last_row_per_key
from gradmart.operators.running import preceding_max, with_window_measures
from gradmart.operators.skew import find_hot_keys
from gradmart.schemas import POSTING_LOCATION_KEY
from gradmart.session import checkpoint, run_concurrently
from gradmart.sources.tables import (
    AppendTable,
    BucketedTable,
    KeyedTable,
    batch_load_name,
)
from gradmart.streaming.runs import (
    catch_up,
    upsert_streaming_aggregate,
    read_deliveries,
)
from gradmart.warehouse.dimensions import territory_keys
from gradmart.warehouse.facts import (
    REJECTED_POSTING_FIELDS,
    build_location_lookup,
    get_rejected_job_facts,
    territory_lookup,
)
from gradmart.warehouse.salaries import normalize_salaries, rate_lookup

# Searches run weekly, so a longer gap means that at least one run did not find the advert.
SPELL_GAP = timedelta(days=10)

_FACT_FIELDS = "posting_no bigint, location bigint, job_id string, company string, salary_mean_usd bigint, date_key int"
_COMPANY_FIELDS = "CompanyName string, CompaniesID bigint, first_posting_no bigint, posting_rows bigint"
_SIGHTING_FIELDS = "posting_no bigint, job_id string, fetched_at timestamp_ntz"
_ADVERT_FIELDS = f"{_SIGHTING_FIELDS}, country_name string, city_name string, title string, company string"
_SALARY_FIELDS = f"{_SIGHTING_FIELDS}, salary_min double, salary_max double"
_CHANGE_FIELDS = f"{_SIGHTING_FIELDS}, old_min double, old_max double, new_min double, new_max double"
_SPELL = (
    "struct<spell_start: timestamp_ntz, spell_end: timestamp_ntz, sightings: bigint>"
)


def stream_job_facts(
    spark: SparkSession, inbox: str, target: str, costs: DataFrame
) -> DataFrame:
    """Append one fact row per posting and matching territory in the static ``costs``. Quarantine unresolved postings."""
    facts = AppendTable(spark, f"{target}/facts", _FACT_FIELDS)
    quarantine = AppendTable(spark, f"{target}/quarantine", REJECTED_POSTING_FIELDS)
    rates, territories, locations = run_concurrently(
        spark,
        lambda: rate_lookup(costs),
        lambda: territory_lookup(territory_keys(costs), POSTING_LOCATION_KEY),
        lambda: build_location_lookup(costs),
    )

    def process_batch(postings_df: DataFrame, batch_id: int) -> None:
        normalized_df = normalize_salaries(
            postings_df.filter(F.col("company").isNotNull()), rates
        )
        with_date_key_df = normalized_df.withColumn(
            "date_key", date_key(posting_date("created_at"))
        )
        run_concurrently(
            spark,
            lambda: facts.append(
                territories.attach(with_date_key_df, ["posting_no"], "inner"),
                batch_load_name(batch_id),
            ),
            lambda: quarantine.append(
                get_rejected_job_facts(postings_df, locations),
                batch_load_name(batch_id),
            ),
        )

    required_columns = (
        "posting_no",
        "job_id",
        *POSTING_LOCATION_KEY,
        "company",
        "salary_min",
        "salary_max",
        "created_at",
    )
    catch_up(
        _read_postings_stream(spark, inbox).select(*required_columns),
        target,
        process_batch,
    )
    return facts.read()


def stream_company_keys(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Maintain the company dimension with running counts. New companies get sequential, stable surrogate keys."""
    table = KeyedTable(spark, target, _COMPANY_FIELDS, ["CompanyName"])

    def process_batch(postings_df: DataFrame, batch_id: int) -> None:
        companies_df = summarize_companies(postings_df)
        by_company = companies_df.unionByName(
            table.read_matching(companies_df), allowMissingColumns=True
        ).groupBy("CompanyName")
        min_exprs = (
            F.min(name).alias(name) for name in ("CompaniesID", "first_posting_no")
        )
        totals_df = checkpoint(
            by_company.agg(*min_exprs, F.sum("posting_rows").alias("posting_rows"))
        )
        next_key = table.changes.next_number("CompaniesID", rising=False)
        new_companies_df = with_row_number(
            totals_df.filter("CompaniesID IS NULL"),
            ["first_posting_no"],
            "CompaniesID",
            next_key,
        )
        table.upsert(
            totals_df.filter("CompaniesID IS NOT NULL").unionByName(new_companies_df),
            batch_id,
        )

    catch_up(
        _read_postings_stream(spark, inbox, in_order=True).select(
            "posting_no", "company"
        ),
        target,
        process_batch,
    )
    return table.read()


def stream_new_adverts(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Append the first posting per ``job_id`` and all postings without one. Input must arrive in ``posting_no`` order."""
    table = AppendTable(spark, target, _ADVERT_FIELDS)
    seen_ids = BucketedTable(spark, f"{target}/_seen", "job_id string", ["job_id"])

    def process_batch(postings_df: DataFrame, batch_id: int) -> None:
        for load in set(table.loads()) - set(seen_ids.loads()):
            seen_ids.append(filter_postings_with_job_id(table.read([load])), load)
        # Spark's streaming deduplication keeps an arbitrary row within a batch, but this job needs the first.
        first_postings_df = first_row_per_key(
            filter_postings_with_job_id(postings_df), ["job_id"], ["posting_no"]
        )
        new_adverts_df = first_postings_df.join(
            seen_ids.read_matching(filter_postings_with_job_id(postings_df)),
            "job_id",
            "left_anti",
        )
        table.append(
            new_adverts_df.unionByName(postings_df.filter(F.col("job_id").isNull())),
            batch_load_name(batch_id),
        )

    catch_up(
        _read_postings_stream(spark, inbox, in_order=True).select(*table.schema.names),
        target,
        process_batch,
    )
    return table.read()


def stream_weekly_volumes(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Maintain posting counts per week, country and category. Late rows count toward the week they were fetched."""
    grouped = _read_postings_stream(spark, inbox).groupBy(
        week_start("fetched_at").alias("week_start"), "country_name", "category"
    )
    volumes_df = grouped.agg(
        F.count("*").alias("posting_rows"),
        F.count_if(has_salary()).alias("salaried_rows"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return upsert_streaming_aggregate(
        volumes_df, target, ["week_start", "country_name", "category"]
    )


def stream_listing_spells(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Sessionize each advert's postings into spells with gaps of at most ``SPELL_GAP``. Late rows may merge spells."""
    table = KeyedTable(
        spark, target, f"job_id string, spells array<{_SPELL}>", ["job_id"]
    )

    def process_batch(postings_df: DataFrame, batch_id: int) -> None:
        # Postings fetched on the same day always share a spell. Pre-aggregating limits each advert to one row per day.
        daily_df = postings_df.groupBy(
            "job_id", F.to_date("fetched_at").alias("day")
        ).agg(
            F.min("fetched_at").alias("spell_start"),
            F.max("fetched_at").alias("spell_end"),
            F.count("*").alias("sightings"),
        )
        existing_df = table.read_matching(postings_df).select(
            "job_id", F.inline("spells")
        )
        table.upsert(
            _merge_intervals(daily_df.drop("day").unionByName(existing_df)), batch_id
        )

    catch_up(
        filter_postings_with_job_id(_read_postings_stream(spark, inbox)).select(
            "job_id", "fetched_at"
        ),
        target,
        process_batch,
    )
    return table.read().select("job_id", F.inline("spells"))


def stream_salary_changes(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Append an event whenever an advert's salary range changes. Input must arrive in ``posting_no`` order.

    A posting fetched earlier than one already received for the advert is stale: it emits no event and updates no state.
    """
    events = AppendTable(spark, f"{target}/events", _CHANGE_FIELDS)
    latest_salaries = KeyedTable(spark, f"{target}/latest", _SALARY_FIELDS, ["job_id"])
    salary_record = F.struct(*POSTING_FETCH_ORDER, "salary_min", "salary_max")

    def process_batch(postings_df: DataFrame, batch_id: int) -> None:
        combined_df = postings_df.unionByName(
            checkpoint(latest_salaries.read_matching(postings_df))
        )
        hot_keys = find_hot_keys(postings_df, ["job_id"])
        # Among rows that arrived earlier, the one with the latest fetch time is the previous non-stale row.
        with_previous_df = with_window_measures(
            combined_df,
            ["job_id"],
            ["posting_no"],
            hot_keys,
            previous=preceding_max(salary_record),
        ).selectExpr(
            "*",
            "previous.salary_min AS old_min",
            "previous.salary_max AS old_max",
            "salary_min AS new_min",
            "salary_max AS new_max",
        )
        non_stale_df = with_previous_df.filter("fetched_at >= previous.fetched_at")
        # Write events before state, so that a batch retried in between sees the same state as the first attempt.
        events.append(
            non_stale_df.filter("NOT (old_min <=> new_min AND old_max <=> new_max)"),
            batch_load_name(batch_id),
        )
        latest_salaries.upsert(
            last_row_per_key(combined_df, ["job_id"], POSTING_FETCH_ORDER), batch_id
        )

    catch_up(
        filter_postings_with_job_id(
            _read_postings_stream(spark, inbox, in_order=True)
        ).select(*latest_salaries.changes.schema.names),
        target,
        process_batch,
    )
    return events.read()


def _read_postings_stream(
    spark: SparkSession, inbox: str, in_order: bool = False
) -> DataFrame:
    return read_deliveries(spark, inbox, "job_postings", in_order)


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are at most ``SPELL_GAP`` apart, returning a ``spells`` array per advert."""
    window_spec = Window.partitionBy("job_id").orderBy("spell_start", "spell_end")
    previous_max_end = F.max("spell_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "after_gap", F.col("spell_start") > previous_max_end + F.lit(SPELL_GAP)
    )
    by_spell = flagged_df.withColumn(
        "gaps", F.count_if("after_gap").over(window_spec)
    ).groupBy("job_id", "gaps")
    spell = F.struct(F.min("spell_start"), F.max("spell_end"), F.sum("sightings")).cast(
        _SPELL
    )
    return (
        by_spell.agg(spell.alias("spell"))
        .groupBy("job_id")
        .agg(F.collect_list("spell").alias("spells"))
    )
