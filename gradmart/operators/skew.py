"""Hot key detection and salting for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradmart.session import shuffle_partitions

# Keys with at most this many rows are not worth splitting, regardless of their share of the data.
MIN_HOT_ROWS = 10_000

# Shards are hash-partitioned, so several small shards per task balance better than one large shard.
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``, identified by hash, with each one's row count as a multiple of the average per task."""

    keys: StructType
    tasks_filled: dict[int, float]

    def __bool__(self) -> bool:
        return bool(self.tasks_filled)

    def key_hash(self) -> Column:
        """Return the hash of a row's key. A collision only causes another key to be treated as hot too."""
        # Cast first: equal values only hash equally if their types match, and types may differ across a join.
        return F.xxhash64(
            *(F.col(key.name).try_cast(key.dataType) for key in self.keys)
        )

    def include_row(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self.key_hash().isin(*self.tasks_filled)

    def shards(self) -> Column:
        """Return the number of shards (salt buckets) for a row's key."""
        entries = (
            f"{key}L, {math.ceil(num_tasks * _SHARDS_PER_TASK)}L"
            for key, num_tasks in self.tasks_filled.items()
        )
        shards_by_hash = F.expr(f"map({', '.join(entries)})").cast(
            "map<bigint, bigint>"
        )
        # Map lookups are linear scans, so rule out non-hot keys with a set membership check first.
        return F.when(self.include_row(), shards_by_hash[self.key_hash()]).otherwise(1)

    def salt(self, salt_columns: Sequence[str]) -> Column:
        """Return the row's zero-based salt. It is hashed rather than random so that task retries are deterministic."""
        return F.pmod(F.xxhash64(*salt_columns), self.shards())


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys with more rows than the average per task. There are always fewer such keys than tasks.

    Scans the key columns once and shuffles only a hash and a count per distinct key in each task.
    """
    return find_hot_keys_of_each(rows, [keys])[0]


def find_hot_keys_of_each(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[HotKeys]:
    """Find hot keys for several sets of key columns in a single scan. See ``find_hot_keys``."""
    if not key_sets:
        return []
    num_tasks = shuffle_partitions(rows.sparkSession)
    observation = Observation()
    hashes = rows.select(
        F.posexplode(F.array(*(F.xxhash64(*keys) for keys in key_sets))).alias(
            "key_set", "key"
        )
    )
    key_counts = (
        hashes.groupBy("key_set", "key")
        .count()
        .observe(observation, F.sum("count").alias("hashes"))
    )
    max_hot_keys = num_tasks * len(key_sets)
    top_keys = (
        key_counts.filter(F.col("count") > MIN_HOT_ROWS)
        .orderBy(F.desc("count"))
        .limit(max_hot_keys)
        .collect()
    )
    avg_rows_per_task = observation.get["hashes"] / max_hot_keys if top_keys else 0

    hot_keys = [HotKeys(rows.select(*keys).schema, {}) for keys in key_sets]
    for key_set_index, key_hash, row_count in top_keys:
        if row_count > avg_rows_per_task:
            hot_keys[key_set_index].tasks_filled[key_hash] = (
                row_count / avg_rows_per_task
            )
    return hot_keys
