"""Parquet tables with idempotent writes, so that a failed job can be retried without losing or duplicating rows.

A table is a directory partitioned by ``load``. Spark writes each load to a hidden staging directory, which is then
renamed into place. The rename is the durable commit, and partial output from a failed attempt stays hidden. Like
Structured Streaming checkpoints, this requires atomic renames and a single writer per table at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gradmart.operators.joins import Lookup
from gradmart.operators.picking import last_row_per_key
from gradmart.operators.skew import find_hot_keys
from gradmart.session import scratch_folder, shuffle_partitions
from gradmart.sources import folders

LOAD_COLUMN = "load"
KEY_HASH_COLUMN = "_key_hash"

_COMPACTED_SUFFIX = "-compacted"
_PART = "part"
_STORED_HASH_COLUMN = "key_hash"
_BUCKET_COUNT_PREFIX = "_buckets-"


def new_load_name() -> str:
    """Return a unique load name that sorts chronologically."""
    return f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def batch_load_name(batch_id: int) -> str:
    """Return the load name for a batch, zero-padded so that names sort by batch ID."""
    return f"batch-{batch_id:010d}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that it can eliminate joins against it."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a plain Parquet table and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory. Unlike a checkpoint, this allows column pruning."""
    return write_new_table(df, scratch_folder(df.sparkSession, label))


class AppendTable:
    """An append-only table. Any Parquet reader sees exactly the committed loads."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema)

    def loads(self) -> list[str]:
        """Return the sorted names of the committed loads."""
        children = folders.list_child_names(self.spark, self.path)
        return [
            name.removeprefix(f"{LOAD_COLUMN}=")
            for name in children
            if name.startswith(f"{LOAD_COLUMN}=")
        ]

    def has(self, load: str) -> bool:
        """Return whether ``load`` has been committed."""
        return folders.exists(self.spark, self.folder(load))

    def append(
        self, df: DataFrame, load: str | None = None, partition_by: Sequence[str] = ()
    ) -> bool:
        """Atomically append the table's columns from ``df``. If ``load`` exists, skip the write and return False."""
        load = load or new_load_name()
        if self.has(load):
            return False
        self.publish(self.draft(df, partition_by), load)
        return True

    def draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a new hidden staging directory in the table and return its path for ``publish``."""
        staging_path = self._draft_folder()
        df.select(*self.schema.names).write.partitionBy(*partition_by).parquet(
            staging_path
        )
        return staging_path

    def publish(self, staging_path: str, load: str) -> None:
        """Commit a staging directory as ``load``."""
        folders.rename(self.spark, staging_path, self.folder(load))

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or all currently committed loads by default."""
        return self.read_with_load(loads).drop(LOAD_COLUMN)

    def read_with_load(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but include each row's load name in the ``load`` column."""
        return self.read_folders(
            [self.folder(load) for load in (self.loads() if loads is None else loads)]
        )

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given load or partition directories, including the ``load`` column."""
        read_schema = StructType([*self.schema, StructField(LOAD_COLUMN, StringType())])
        if not paths:
            return empty_dataframe(self.spark, read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*read_schema.names)

    def next_number(self, column: str, rising: bool = True) -> int:
        """Return the maximum of ``column`` plus one, or 1 if it has no values.

        If values increase from load to load (``rising``), only the latest load with a value is read. Otherwise that
        load's maximum is pushed down as a lower bound, so Parquet statistics can skip data in the remaining loads.
        """
        loads, max_value = self.loads(), None
        while loads and max_value is None:
            max_value = _max_value(self.read([loads.pop()]), column)
        if loads and not rising:
            max_value = (
                _max_value(self.read(loads).filter(F.col(column) > max_value), column)
                or max_value
            )
        return (max_value or 0) + 1

    def folder(self, load: str) -> str:
        """Validate the load name and return its directory path."""
        if not load.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"A load name has only letters, digits, hyphens and underscores, unlike {load!r}."
            )
        return f"{self.path}/{LOAD_COLUMN}={load}"

    def _draft_folder(self) -> str:
        return f"{self.path}/_draft-{uuid.uuid4().hex}"


class BucketedTable(AppendTable):
    """An ``AppendTable`` with each load bucketed by a hash of ``keys``, so that key lookups avoid shuffling the table.

    Spark only supports bucketing through its catalog, so a load is registered temporarily for each read or write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def draft(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        staging_path = self._draft_folder()
        num_buckets = shuffle_partitions(self.spark)
        hashed_df = self.in_buckets(df).select(
            *self.schema.names, F.col(KEY_HASH_COLUMN).alias(_STORED_HASH_COLUMN)
        )
        with _temporary_table_name(self.spark) as table_name:
            hashed_df.write.bucketBy(num_buckets, _STORED_HASH_COLUMN).saveAsTable(
                table_name, "parquet", path=self._uri(staging_path)
            )
        folders.create_folder(
            self.spark, f"{staging_path}/{_BUCKET_COUNT_PREFIX}{num_buckets}"
        )
        return staging_path

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Add ``KEY_HASH_COLUMN`` if missing and partition ``df`` like a new load, shuffling only if needed."""
        hashed_df = (
            df if KEY_HASH_COLUMN in df.columns else df.select("*", self._key_hash())
        )
        return hashed_df.repartition(shuffle_partitions(self.spark), KEY_HASH_COLUMN)

    def read_in_buckets(self, loads: Sequence[str]) -> DataFrame:
        """Like ``read_with_load``, but partitioned by key hash. Shuffles only if a load's bucket count differs."""
        return self.in_buckets(
            reduce(DataFrame.union, map(self._buckets, loads))
            if loads
            else self.read_with_load([])
        )

    def read_matching(
        self, df: DataFrame, loads: Sequence[str] | None = None, by_hash: bool = False
    ) -> DataFrame:
        """Read the stored rows whose keys occur in ``df``, including ``load``. Other stored rows are not shuffled.

        A small key set is broadcast, and a large one is shuffled to match the buckets. With ``by_hash``, the output of
        ``read_in_buckets`` is joined on the key hash alone, and the caller must handle hash collisions.
        """
        loads = self.loads() if loads is None else loads
        if by_hash:
            key_lookup = Lookup(
                self.in_buckets(df).select(KEY_HASH_COLUMN).distinct(),
                [KEY_HASH_COLUMN],
            )
            return key_lookup.attach(self.read_in_buckets(loads), [], "inner")
        if not loads:
            return self.read_with_load([])
        key_lookup = Lookup(df.select(*self.keys).distinct(), self.keys)
        if key_lookup.is_small:
            return key_lookup.attach(self.read_with_load(loads), [], "left_semi")
        hashes_df = key_lookup.table.select(self._key_hash()).hint(key_lookup.strategy)
        matched_dfs = (
            self._buckets(load).join(hashes_df, KEY_HASH_COLUMN, "left_semi")
            for load in loads
        )
        return key_lookup.attach(
            reduce(DataFrame.union, matched_dfs).drop(KEY_HASH_COLUMN), [], "left_semi"
        )

    def _buckets(self, load: str) -> DataFrame:
        load_path = self.folder(load)
        markers = [
            name
            for name in folders.list_child_names(self.spark, load_path)
            if name.startswith(_BUCKET_COUNT_PREFIX)
        ]
        if not markers:
            return self.read_with_load([load]).select("*", self._key_hash())
        bucket_spec = f"CLUSTERED BY ({_STORED_HASH_COLUMN}) INTO {int(markers[0].removeprefix(_BUCKET_COUNT_PREFIX))} BUCKETS"
        location = self._uri(load_path).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self.spark) as table_name:
            columns_ddl = f"{self.schema.toDDL()}, {_STORED_HASH_COLUMN} bigint"
            self.spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            # A union of loads preserves their partitioning only if the hash column is not tied to one catalog table.
            df = self.spark.table(table_name).withColumnRenamed(
                _STORED_HASH_COLUMN, KEY_HASH_COLUMN
            )
            return df.select(
                *self.schema.names, F.lit(load).alias(LOAD_COLUMN), KEY_HASH_COLUMN
            )

    def _key_hash(self) -> Column:
        return F.xxhash64(
            *(F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        ).alias(KEY_HASH_COLUMN)

    def _uri(self, path: str) -> str:
        return folders.qualify_path(self.spark, path)


class KeyedTable:
    """A merge-on-read table with one current row per key, upserted in numbered batches.

    Each batch writes only its inserted or updated rows, and reads deduplicate to the latest row per key. After
    ``compact_after`` batches, the current rows are compacted into a single load that readers start from. Older loads
    may then be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self.changes = BucketedTable(spark, path, schema, keys)
        self.keys = list(keys)
        self.compact_after = compact_after

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self.changes.has(batch_load_name(batch_id))

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return _next_batch_number(self.changes)

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert ``df``, which must be unique by key. If the batch is already committed, skip it and return False."""
        if self.has(batch_id):
            return False
        if batch_id < self.next_batch():
            raise ValueError(
                f"Batch {batch_id} is older than the last one applied to {self.changes.path}."
            )
        self.changes.append(df, batch_load_name(batch_id))
        if len(self._live_loads()) > self.compact_after:
            self.changes.append(
                self.read(), batch_load_name(batch_id) + _COMPACTED_SUFFIX
            )
        return True

    def read(self, by_hash: bool = False) -> DataFrame:
        """Read the current rows. With ``by_hash``, include ``KEY_HASH_COLUMN`` and preserve bucketing for joins on it."""
        active_loads = self._live_loads()
        return self._newest(
            (
                self.changes.read_in_buckets(active_loads)
                if by_hash
                else self.changes.read_with_load(active_loads)
            ),
            active_loads,
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows upserted by one batch."""
        return self.changes.read([batch_load_name(batch_id)])

    def read_matching(
        self, df: DataFrame, columns: Sequence[str] | None = None, by_hash: bool = False
    ) -> DataFrame:
        """Read the current rows whose keys occur in ``df``, optionally selecting only the keys and ``columns``.

        With ``by_hash``, the result is bucketed as in ``read`` and also includes rows whose key hashes collide.
        """
        active_loads = self._live_loads()
        changes_df = self.changes.read_matching(df, active_loads, by_hash)
        return self._newest(
            (
                changes_df
                if columns is None
                else changes_df.select(
                    *self._keys_of(changes_df), *columns, LOAD_COLUMN
                )
            ),
            active_loads,
        )

    def _newest(self, changes_df: DataFrame, active_loads: Sequence[str]) -> DataFrame:
        return (
            last_row_per_key(changes_df, self._keys_of(changes_df), [LOAD_COLUMN])
            if len(active_loads) > 1
            else changes_df
        ).drop(LOAD_COLUMN)

    def _keys_of(self, df: DataFrame) -> list[str]:
        return (
            [KEY_HASH_COLUMN, *self.keys]
            if KEY_HASH_COLUMN in df.columns
            else self.keys
        )

    def _live_loads(self) -> list[str]:
        loads = self.changes.loads()
        return loads[
            max(
                (
                    index
                    for index, load in enumerate(loads)
                    if load.endswith(_COMPACTED_SUFFIX)
                ),
                default=0,
            ) :
        ]


class SnapshotTable:
    """A table that each write atomically replaces in full. Previous versions are retained until they are expired."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.versions = AppendTable(spark, path, schema)

    def version(self) -> str:
        """Return the name of the current version."""
        return batch_load_name(_next_batch_number(self.versions) - 1)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none has been written."""
        return self.versions.read(self.versions.loads()[-1:])

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as the next version."""
        self.versions.append(df, batch_load_name(_next_batch_number(self.versions)))


class PartitionedTable:
    """A table partitioned by one low-cardinality column, such as country.

    Each write is an atomic dynamic partition overwrite: the partitions present in the input form a new load, and reads
    take each partition from the latest load that contains it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self.versions = AppendTable(spark, path, f"{schema}, {_PART} string")
        self.column = partition_column

    def replace(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the partitions present in ``df``.

        With ``regroup``, rows are rebalanced into a few files per partition, and large partitions are salted across
        several tasks. Rows read from this table are already distributed that way.
        """
        partitioned_df = df.withColumn(_PART, self._part())
        if regroup:
            salt = find_hot_keys(df, [self.column]).salt(self.versions.schema.names)
            partitioned_df = partitioned_df.withColumn("_salt", salt).hint(
                "rebalance", _PART, "_salt"
            )
        self.versions.append(
            partitioned_df,
            batch_load_name(_next_batch_number(self.versions)),
            partition_by=[_PART],
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``only`` is given, prune to the partitions whose values occur in it."""
        latest_paths = {}
        for load_path in map(self.versions.folder, self.versions.loads()):
            names = folders.list_child_names(self.versions.spark, load_path)
            latest_paths.update(
                {
                    name: f"{load_path}/{name}"
                    for name in names
                    if name.startswith(f"{_PART}=")
                }
            )
        df = self.versions.read_folders(list(latest_paths.values()))
        if only is not None:
            df = df.filter(
                F.col(_PART).isin(only.agg(F.collect_set(self._part())).first()[0])
            )
        return df.drop(_PART, LOAD_COLUMN)

    def _part(self) -> Column:
        """Build a readable partition name that is valid and unique even for empty, very long or non-ASCII values."""
        slug = F.substring(F.regexp_replace(self.column, "[^A-Za-z0-9]+", "_"), 1, 40)
        return F.concat_ws("-", slug, F.hex(F.xxhash64(self.column)))


def _next_batch_number(table: AppendTable) -> int:
    loads = table.loads()
    return int(loads[-1].split("-")[1]) + 1 if loads else 0


def _max_value(df: DataFrame, column: str) -> int | None:
    max_row = df.select(column).orderBy(F.desc(column)).first()
    return max_row[0] if max_row else None


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are kept."""
    table_name = f"gradmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
