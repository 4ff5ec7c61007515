"""Streaming ingestion jobs for raw documents and cost files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradmart.ingest.cost_files import read_uploads
from gradmart.ingest.landed import count_deliveries, assign_document_numbers
from gradmart.operators.joins import Lookup, size_in_bytes
from gradmart.operators.picking import last_row_per_key
from gradmart.plans.staging import RAW_STAGING_FIELDS, CostStaging, as_raw_staging
from gradmart.session import (
    checkpoint,
    run_concurrently,
    checkpoint_with_metrics,
    shuffle_partitions,
    temporary_settings,
)
from gradmart.sources.files import list_files
from gradmart.sources.folders import qualify_path
from gradmart.sources.tables import AppendTable, KeyedTable, batch_load_name
from gradmart.streaming.runs import catch_up, inbox_options, read_deliveries

_BINARY_FILE_FIELDS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_FROM_SPARK = r"(\A|/)[._]"
_DOCUMENT_FIELDS = (
    "file_name string, document_id bigint, landed_at timestamp_ntz, body string"
)


def ingest_weekly_incremental(
    spark: SparkSession, inbox: str, target: str, load_time: datetime | None = None
) -> DataFrame:
    """Stage each delivered document exactly once, assigning consecutive ``StagingId`` values across runs.

    Redelivered documents are deduplicated by ``document_id``, both within a run and across runs.
    """
    table = AppendTable(spark, target, f"document_id bigint, {RAW_STAGING_FIELDS}")
    load_time = load_time or datetime.now(UTC)

    def process_batch(documents_df: DataFrame, batch_id: int) -> None:
        new_ids_df = _find_unstaged_ids(count_deliveries(documents_df), table)
        numbered_df = assign_document_numbers(
            documents_df, new_ids_df, "StagingId", table.next_number("StagingId")
        )
        table.append(as_raw_staging(numbered_df, load_time), batch_load_name(batch_id))

    catch_up(read_deliveries(spark, inbox, "landed_documents"), target, process_batch)
    return table.read()


def stream_latest_documents(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Upsert the latest document for each file name. Duplicates and late-arriving older versions are not written."""
    table = KeyedTable(spark, target, _DOCUMENT_FIELDS, ["file_name"])
    order_by = ("landed_at", "document_id")

    def process_batch(documents_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read_matching(documents_df, order_by).select(
            "file_name", F.struct(*order_by).alias("stored")
        )
        joined_df = last_row_per_key(documents_df, ["file_name"], order_by).join(
            existing_df, "file_name", "left"
        )
        table.upsert(
            joined_df.filter(
                F.col("stored").isNull() | (F.struct(*order_by) > F.col("stored"))
            ),
            batch_id,
        )

    catch_up(read_deliveries(spark, inbox, "landed_documents"), target, process_batch)
    return table.read()


def stream_cost_uploads(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Stage each CSV file under ``inbox`` exactly once. Rejected files are reported and do not stop the stream."""
    staging = CostStaging(spark, target)
    skipped_log = AppendTable(spark, f"{target}/_passed_over", "path string")
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_FIELDS)
        .options(**inbox_options(spark))
    )
    # Use the stream only to discover new files. Reading their content here would load each file fully into memory.
    paths_stream = reader.load(inbox).select(
        F.substr("path", F.lit(len(qualify_path(spark, inbox)) + 2)).alias("path")
    )
    is_hidden = F.col("path").rlike(_HIDDEN_FROM_SPARK)

    def stage_files(files_df: DataFrame, load: str) -> None:
        staging.append(read_uploads(files_df, inbox), load)

    def stage_new_files() -> None:
        catch_up(
            paths_stream.filter(~is_hidden),
            target,
            lambda files_df, batch_id: stage_files(files_df, batch_load_name(batch_id)),
        )

    def find_skipped_files() -> DataFrame:
        # Spark's file source skips empty files and paths with a component that it treats as hidden.
        hidden_or_empty_df = list_files(spark, inbox).filter(
            is_hidden | (F.col("size") == 0)
        )
        return checkpoint(
            hidden_or_empty_df.join(skipped_log.read(), "path", "left_anti")
        )

    # By default Spark starts one task per new file just to look up its size.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": shuffle_partitions(
            spark
        )
    }
    with temporary_settings(spark, listing_conf):
        _, skipped_df = run_concurrently(spark, stage_new_files, find_skipped_files)
    # Log skipped files first and stage them from the log, so that the next run can recover from a failure in between.
    if not skipped_df.isEmpty():
        skipped_log.append(skipped_df)
    for load in set(skipped_log.loads()) - (
        set(staging.rows.loads()) & set(staging.rejected.loads())
    ):
        stage_files(skipped_log.read([load]), load)
    return staging.rows.read()


def _find_unstaged_ids(ids: DataFrame, table: AppendTable) -> DataFrame:
    """Return the IDs not yet in ``table``. IDs increase over time, so filtering on their range skips most older rows."""
    if not table.loads():
        return ids
    document_id = F.col("document_id")
    ids, [size_bytes, min_id, max_id] = checkpoint_with_metrics(
        ids, size_in_bytes(ids), F.min(document_id), F.max(document_id)
    )
    staged_ids_df = (
        table.read().select(document_id).filter(document_id.between(min_id, max_id))
    )
    id_lookup = Lookup(ids, ["document_id"], stored=True, size=size_bytes)
    # The matching staged IDs are a subset of the incoming IDs, so the same join strategy applies.
    return ids.join(
        id_lookup.attach(staged_ids_df, [], "left_semi").hint(id_lookup.strategy),
        "document_id",
        "left_anti",
    )
