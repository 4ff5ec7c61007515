from types import SimpleNamespace

import pytest

from gradmart.session import shared_folder, temporary_settings
from gradmart.sources.tables import AppendTable, KeyedTable, PartitionedTable
from tests.cluster import count_shuffled_rows
from tests.support import assert_same_rows

FIELDS = "name string, amount bigint"


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", FIELDS)
    failing_df = spark.range(8).selectExpr(
        "'x' AS name", "if(id < 7, id, raise_error('lost')) AS amount"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "first")
    table.draft(spark.createDataFrame([("never published", 0)], FIELDS))
    assert table.read().count() == 0

    df = spark.createDataFrame([("a", 1)], FIELDS)
    assert table.append(df, "first") and not table.append(df, "first")
    assert_same_rows(spark.read.parquet(table.path), [("a", 1, "first")])


def test_path_traversal_in_load_name_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="load name"):
        AppendTable(spark, tmp_path, FIELDS).has("../other")


def test_keyed_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, FIELDS, ["name"], compact_after=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 2}, {"a": None}, {"b": 3}, {None: 1}]
    ):
        table.upsert(spark.createDataFrame(list(changes.items()), FIELDS), batch_id)
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert table.next_batch() == 4
    assert not any("batch-0000000000" in path for path in table.read().inputFiles())
    assert_same_rows(
        table.read_matching(spark.createDataFrame([(None, 0), ("c", 0)], FIELDS)),
        [(None, 1)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_key_lookup_does_not_shuffle_unmatched_rows(spark, tmp_path, broadcast_limit):
    table = KeyedTable(spark, tmp_path / "it's 100% odd", FIELDS, ["name"])
    for batch_id in range(4):
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": 8 + batch_id}):
            table.upsert(
                spark.range(20_000).selectExpr(
                    "string(id) AS name", f"{batch_id}L AS amount"
                ),
                batch_id,
            )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        matched_df = table.read_matching(
            spark.createDataFrame([("7", 0), ("absent", 0)], FIELDS)
        )
        assert_same_rows(matched_df, [("7", 3)])
    assert 0 < count_shuffled_rows(matched_df) < 50 and not spark.catalog.listTables()


def test_next_number_continues_from_max_across_loads(spark, tmp_path):
    table = AppendTable(spark, tmp_path, FIELDS)
    assert table.next_number("amount") == 1
    for amounts in ([9, None], [3], []):
        table.append(
            spark.createDataFrame([("a", amount) for amount in amounts], FIELDS)
        )
        assert table.next_number("amount", rising=False) == 10
    assert table.next_number("amount") == 4


def test_keyed_table_rejects_out_of_order_batch(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, FIELDS, ["name"])
    df = spark.createDataFrame([("a", 1)], FIELDS)
    table.upsert(df, 5)
    with pytest.raises(ValueError, match="older"):
        table.upsert(df, 4)


def test_partitioned_table_overwrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, FIELDS, "name")
    names = ["a", "A", "a ", "", None, "Ж/" * 200]
    table.replace(
        spark.createDataFrame(
            [(name, amount) for name in names for amount in (1, 2)], FIELDS
        )
    )
    updates_df = spark.createDataFrame([("", 9)], FIELDS)
    table.replace(updates_df)
    assert_same_rows(
        table.read(),
        [
            ("", 9),
            *((name, amount) for name in names if name != "" for amount in (1, 2)),
        ],
    )
    assert_same_rows(table.read(only=updates_df), [("", 9)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
