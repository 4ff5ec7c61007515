"""Streaming jobs that monitor the search responses of a running ingestion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.ingest.pagination import is_successful_response, with_outcome
from gradmart.operators.joins import Lookup
from gradmart.operators.running import next_value, with_window_measures
from gradmart.sources.search import REQUEST_KEY
from gradmart.sources.tables import AppendTable, KeyedTable, batch_load_name
from gradmart.streaming.runs import (
    catch_up,
    upsert_streaming_aggregate,
    read_deliveries,
)

RECOVERY_PERIOD = timedelta(hours=2)

_TOO_MANY_REQUESTS = 429
_REQUEST_FIELDS = "response_id bigint, country_code string, city_name string, page int"


def stream_fetch_health(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Count failed, throttled and malformed responses over 30-minute windows that slide every 10 minutes."""
    responses_df = with_outcome(read_deliveries(spark, inbox, "search_pages")).select(
        "fetched_at", "status", "outcome"
    )
    counts_df = responses_df.groupBy(
        F.window("fetched_at", "30 minutes", "10 minutes")
    ).agg(
        F.count("*").alias("responses"),
        F.count_if(~is_successful_response()).alias("failed"),
        F.count_if(F.col("status") == _TOO_MANY_REQUESTS).alias("throttled"),
        F.count_if(F.col("outcome") == "bad_json").alias("bad_bodies"),
    )
    health_df = counts_df.selectExpr(
        "window.start AS window_start",
        *counts_df.columns[1:],
        "(failed + bad_bodies) / responses AS failure_rate",
    )
    return upsert_streaming_aggregate(health_df, target, ["window_start"])


def stream_fetch_recoveries(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Track each failed response and the next success of the same request within ``RECOVERY_PERIOD``, if any.

    Responses may arrive out of order, and a late-arriving success may replace a match that was fetched after it. The
    job therefore logs responses without their bodies, and each batch recomputes the matches for its own requests and
    time range.
    """
    response_log = AppendTable(
        spark,
        f"{target}/responses",
        f"{_REQUEST_FIELDS}, fetched_at timestamp_ntz, failed boolean",
    )
    failure_schema = (
        f"{_REQUEST_FIELDS}, recovered_by bigint, recovered_at timestamp_ntz"
    )
    failures = KeyedTable(spark, f"{target}/failures", failure_schema, ["response_id"])
    fetched_at = F.col("fetched_at")
    period = F.lit(RECOVERY_PERIOD)

    def process_batch(responses_df: DataFrame, batch_id: int) -> None:
        response_log.append(responses_df, batch_load_name(batch_id))
        time_ranges_df = responses_df.groupBy(*REQUEST_KEY).agg(
            F.min(fetched_at).alias("since"), F.max(fetched_at).alias("until")
        )
        request_lookup = Lookup(time_ranges_df, REQUEST_KEY)
        # Pass the batch's time bounds as literals so that predicate pushdown skips the rest of the log.
        bounds_df = request_lookup.table.agg(
            (F.min("since") - period).cast("string"),
            (F.max("until") + period).cast("string"),
        )
        pruned_log_df = response_log.read().filter(
            fetched_at.between(
                *(F.lit(bound).cast("timestamp_ntz") for bound in bounds_df.first())
            )
        )
        matched_df = request_lookup.attach(pruned_log_df, ["response_id"], "inner")
        in_range_df = matched_df.filter(
            fetched_at.between(F.col("since") - period, F.col("until") + period)
        )
        failures.upsert(
            match_recoveries(in_range_df).filter(fetched_at <= F.col("until")), batch_id
        )

    stream = read_deliveries(spark, inbox, "search_pages").withColumn(
        "failed", ~is_successful_response()
    )
    catch_up(stream.select(*response_log.schema.names), target, process_batch)
    return failures.read()


def match_recoveries(responses_df: DataFrame) -> DataFrame:
    """Return ``failed`` responses with ``recovered_by`` and ``recovered_at``, using a window instead of a self-join."""
    flagged_df = responses_df.withColumn(
        "if_good", F.when(~F.col("failed"), F.struct("fetched_at", "response_id"))
    )
    # On equal timestamps a success sorts before a failure, so it does not count as a recovery.
    with_next_success_df = with_window_measures(
        flagged_df,
        REQUEST_KEY,
        ["fetched_at", "failed", "response_id"],
        success=next_value("if_good"),
    )
    success_in_period = F.when(
        F.col("success.fetched_at") <= F.col("fetched_at") + F.lit(RECOVERY_PERIOD),
        F.col("success"),
    )
    recovery_columns = {
        "recovered_by": success_in_period["response_id"],
        "recovered_at": success_in_period["fetched_at"],
    }
    return (
        with_next_success_df.filter("failed")
        .withColumns(recovery_columns)
        .drop("if_good", "success")
    )
