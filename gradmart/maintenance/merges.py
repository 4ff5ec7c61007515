"""Upserts of incoming data into target tables, distinguishing inserts from updates. Rows are never deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradmart.analytics.adverts import filter_postings_with_job_id, get_latest_adverts
from gradmart.ingest.cost_files import split_uploads_by_validity
from gradmart.ingest.flatten import flatten_postings
from gradmart.operators.joins import null_safe_join
from gradmart.operators.picking import last_row_per_key
from gradmart.schemas import (
    ADVERT_ATTRIBUTES,
    ADVERT_ATTRIBUTE_FIELDS,
    COST_COLUMNS,
    COST_FIELDS,
    COST_HEADERS,
    COST_OFFER_KEY,
)
from gradmart.session import checkpoint, run_concurrently, temporary_settings
from gradmart.sources.tables import KEY_HASH_COLUMN, KeyedTable

OFFER_KEY = tuple(name for name in COST_HEADERS if name.lower() in COST_OFFER_KEY)


def merge_landed_postings(
    postings: DataFrame, documents: DataFrame, target: str
) -> DataFrame:
    """Upsert each advert's latest landed record into ``target``, updating stored rows only with newer records.

    The first run seeds the table with the latest record for each advert in ``postings``.
    """
    spark = postings.sparkSession
    table = KeyedTable(
        spark,
        target,
        f"job_id string, {ADVERT_ATTRIBUTE_FIELDS}, seen_at timestamp_ntz",
        ["job_id"],
    )
    seed = get_latest_adverts(
        postings, *ADVERT_ATTRIBUTES, "fetched_at"
    ).withColumnRenamed("fetched_at", "seen_at")

    order_by = ("seen_at", "document_id", "position")
    landed = filter_postings_with_job_id(flatten_postings(documents)).withColumnRenamed(
        "landed_at", "seen_at"
    )
    latest_landed = last_row_per_key(
        landed.select("job_id", *ADVERT_ATTRIBUTES, *order_by), ["job_id"], order_by
    )
    _, source = run_concurrently(
        spark, lambda: table.upsert(seed, 0), lambda: checkpoint(latest_landed)
    )
    return merge_into(table, source, version="seen_at").drop("seen_at")


def upsert_education_costs(
    costs: DataFrame, uploads: DataFrame, target: str
) -> DataFrame:
    """Upsert the latest valid uploaded row for each study offer into ``target``, which holds one row per offer.

    The first run seeds the table with the latest row for each offer in ``costs``. Rejected uploads are ignored.
    """
    spark = costs.sparkSession
    table = KeyedTable(spark, target, COST_FIELDS, OFFER_KEY)
    seed = last_row_per_key(
        costs.select("row_no", *COST_COLUMNS).toDF("row_no", *COST_HEADERS),
        OFFER_KEY,
        ["row_no"],
    )

    def get_latest_uploaded_offers() -> DataFrame:
        valid_rows = split_uploads_by_validity(
            uploads.select("upload_id", "uploaded_at", "csv_text"), "upload_id"
        ).rows
        return last_row_per_key(
            valid_rows, OFFER_KEY, ["uploaded_at", "upload_id", "record_no"]
        )

    _, source = run_concurrently(
        spark, lambda: table.upsert(seed, 0), get_latest_uploaded_offers
    )
    return merge_into(table, source)


def merge_into(
    table: KeyedTable, source: DataFrame, version: str | None = None
) -> DataFrame:
    """Upsert ``source`` (one row per key) and return the full table with this merge's ``action`` for each row.

    The action is ``inserted``, ``updated`` or ``unchanged``, based on null-safe comparison. If a ``version`` column is
    given, a source row is applied only if it is newer than the stored row. Identical rows are not rewritten.

    The source is shuffled into the table's buckets once. The comparison, write and read-back reuse that partitioning.
    """
    value_columns = [
        name for name in table.changes.schema.names if name not in table.keys
    ]
    is_equal = " AND ".join(
        f"{name} <=> stored.{name}" for name in value_columns if name != version
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.expr(is_equal), "unchanged")
        .otherwise("updated")
    )
    upsert_condition = (
        f"stored IS NULL OR {version} > stored.{version}"
        if version
        else "action != 'unchanged'"
    )

    # Disable AQE because checkpointing an adaptive plan would lose the bucket partitioning metadata.
    with temporary_settings(
        source.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        bucketed = table.changes.in_buckets(source.select(*table.keys, *value_columns))
        incoming = checkpoint(bucketed.sortWithinPartitions(KEY_HASH_COLUMN))
        matching = table.read_matching(incoming, by_hash=True)
        stored = matching.select(
            KEY_HASH_COLUMN, *table.keys, F.struct(*value_columns).alias("stored")
        )
        joined = null_safe_join(
            incoming, stored, table.keys, "left", by_hash=KEY_HASH_COLUMN
        )
        changes = checkpoint(
            joined.withColumn("action", action).filter(upsert_condition).drop("stored")
        )
    table.upsert(changes, table.next_batch())

    actions = changes.select(KEY_HASH_COLUMN, *table.keys, "action")
    merged = null_safe_join(
        table.read(by_hash=True), actions, table.keys, "left", by_hash=KEY_HASH_COLUMN
    )
    return merged.drop(KEY_HASH_COLUMN).fillna({"action": "unchanged"})
