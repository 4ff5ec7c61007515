"""Null-safe equi-joins and skew-aware lookup joins."""

import itertools
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from gradmart.operators.skew import HotKeys, find_hot_keys, find_hot_keys_of_each
from gradmart.session import checkpoint, compute, measured, shuffle_partitions

# Maximum table size per task for a shuffle hash join, which holds the partition in memory and avoids a sort.
_HASHED_BYTES_PER_TASK = 32 * 2**20


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable_keys: Sequence[str] | None = None,
    by_hash: str | None = None,
) -> DataFrame:
    """Join on columns of the same name using null-safe equality. Each join key appears once in the result.

    If only some keys are nullable on both sides, list them in ``nullable_keys``. Spark then compares the others with
    plain equality, which is faster and can reuse existing partitioning.

    ``by_hash`` names a column on both sides that holds a hash of the keys. It becomes the only equi-join key and
    ``keys`` are checked as a residual condition, so a side already partitioned by the hash is not shuffled.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    if by_hash:
        # Avoid <=>, since Spark would partition by every key compared with it.
        conditions = [
            f"coalesce(`{key}` = `{alias}`, `{key}` IS NULL AND `{alias}` IS NULL)"
            for key, alias in aliases.items()
        ]
        aliases[by_hash] = f"_right_{by_hash}"
        conditions.append(f"`{by_hash}` = `{aliases[by_hash]}`")
    else:
        operators = {
            key: "<=>" if nullable_keys is None or key in nullable_keys else "="
            for key in keys
        }
        conditions = [
            f"`{key}` {operators[key]} `{alias}`" for key, alias in aliases.items()
        ]
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


class Lookup:
    """A lookup table with few rows per key, prepared for joining to potentially skewed DataFrames.

    The table is materialized once and its size is measured. If it fits within ``spark.sql.autoBroadcastJoinThreshold``,
    it is broadcast to avoid a shuffle. Otherwise, both sides are shuffled and each hot key is salted in proportion to
    its share of the rows. Null keys match each other; filter them out of the table to prevent this.

    If the table is already ``stored``, it is not checkpointed. Passing its ``size`` also skips the scan to measure it.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        stored: bool = False,
        size: int | None = None,
    ):
        self.table = table
        self.keys = list(keys)
        self._nullable = list(keys)
        if size is None:
            null_count_exprs = (F.expr(f"count_if(`{key}` IS NULL)") for key in keys)
            action = compute if stored else checkpoint
            materialized, [size, *null_counts] = measured(
                table, action, size_in_bytes(table), *null_count_exprs
            )
            self.table = table if stored else materialized
            self._nullable = list(itertools.compress(keys, null_counts))
        self.is_empty = size == 0
        self.is_small = size <= broadcast_limit(table.sparkSession)
        fits_in_memory = size <= _HASHED_BYTES_PER_TASK * shuffle_partitions(
            table.sparkSession
        )
        self.strategy = (
            "broadcast"
            if self.is_small
            else "shuffle_hash" if fits_in_memory else "merge"
        )

    def attach(
        self,
        rows: DataFrame,
        salt_cols: Sequence[str],
        how: str = "left",
        keys_as_in: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table to ``rows`` using a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

        ``salt_cols`` names columns that distinguish rows with the same key; leave it empty if the keys cannot be skewed.
        Hot keys are detected in ``rows``, or in ``keys_as_in`` if given as a cheaper source of the same keys.
        """
        may_be_skewed = salt_cols and not self.is_small
        hot_keys = (
            find_hot_keys(rows if keys_as_in is None else keys_as_in, self.keys)
            if may_be_skewed
            else None
        )
        return self._join(rows, salt_cols, how, hot_keys)

    @staticmethod
    def attach_all(
        lookups: Sequence["Lookup"], rows: DataFrame, salt_cols: Sequence[str]
    ) -> DataFrame:
        """Left-join each lookup in order, detecting hot keys for all shuffle joins in one pass over ``rows``."""
        shuffled = [lookup for lookup in lookups if not lookup.is_small]
        hot_keys_by_lookup = dict(
            zip(
                shuffled,
                find_hot_keys_of_each(rows, [lookup.keys for lookup in shuffled]),
            )
        )
        for lookup in lookups:
            rows = lookup._join(rows, salt_cols, "left", hot_keys_by_lookup.get(lookup))
        return rows

    def _join(
        self,
        rows: DataFrame,
        salt_cols: Sequence[str],
        how: str,
        hot_keys: HotKeys | None,
    ) -> DataFrame:
        if not hot_keys:
            return null_safe_join(
                rows, self.table.hint(self.strategy), self.keys, how, self._nullable
            )

        salted = rows.withColumn("_salt", hot_keys.salt(salt_cols))
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0).cast("long"), hot_keys.shards() - 1))
        )
        joined = null_safe_join(
            salted,
            replicated.hint(self.strategy),
            [*self.keys, "_salt"],
            how,
            self._nullable,
        )
        return joined.drop("_salt")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(f"sum({' + '.join(size_exprs)})")
