"""Skew handling by salting hot keys.

A placeholder key, a null key or one large lake can hold a third of all rows. Adaptive query
execution splits a skewed join only when both sides come straight from a shuffle, and never splits
a window. Here each hot key is split into salt buckets (*slices*): its rows are distributed across
them, and the few matching lookup rows are replicated to every bucket. The choice of keys to salt
affects performance, never results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
)

from watchbook.operators.frames import union_all
from watchbook.workspace import materialize

SLICE = "_slice"
_KEY = "_key"

_SAMPLED_SHARE = 0.01
_ROWS_PER_SLICE = 4000
# A key excluded by this cap is smaller than this many others, so it holds under 0.025% of the rows.
_MOST_HOT_KEYS = 4096
_SLICES_PER_TASK = 4

# Each hash takes eight bytes, regardless of key length.
_MOST_BROADCAST_HASHES = 1_000_000
MOST_BROADCAST_BYTES = 16 * 2**20


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def get_task_count(rows: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class HotKeys:
    """Salt bucket counts for the hot keys in the ``by`` columns, indexed by key hash."""

    by: tuple[str, ...]
    slices: dict[int, int]

    @classmethod
    def of(cls, by: Sequence[str], *tables: DataFrame) -> HotKeys:
        """Estimate the hot keys of ``tables`` by sampling their key columns in one pass."""
        rows = union_all(
            table.selectExpr(f"{_hash_sql(by)} AS key_hash") for table in tables
        )
        samples_per_bucket = _ROWS_PER_SLICE * _SAMPLED_SHARE
        top_keys = (
            rows.sample(_SAMPLED_SHARE, seed=0)
            .groupBy("key_hash")
            .count()
            .filter(f"count >= {2 * samples_per_bucket}")
            .orderBy(desc("count"))
            .take(_MOST_HOT_KEYS)
        )
        max_buckets = _SLICES_PER_TASK * get_task_count(rows)
        return cls(
            tuple(by),
            {
                key: min(max_buckets, int(count / samples_per_bucket))
                for key, count in top_keys
            },
        )

    def _is_hot(self) -> str:
        hashes = ", ".join(f"{key}L" for key in self.slices)
        return f"{_hash_sql(self.by)} IN ({hashes})"

    def _slice_count(self) -> str:
        counts = ", ".join(f"{key}L, {count}" for key, count in self.slices.items())
        return f"if({self._is_hot()}, map({counts})[{_hash_sql(self.by)}], 1)"

    def is_sliced(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return expr(self._is_hot()) if self.slices else lit(False)

    def condense(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate hot-key rows with ``aggregate``; all other rows skip that shuffle."""
        if not self.slices:
            return rows
        return rows.filter(f"NOT {self._is_hot()}").unionByName(
            aggregate(rows.filter(self._is_hot()))
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt includes the input partition ID so that duplicate rows are distributed too. It
        does not depend on row order, so a retried task assigns the same buckets.
        """
        if not self.slices:
            return rows.withColumn(SLICE, lit(0))
        salt_sql = (
            f"int(pmod(xxhash64(*, spark_partition_id()), {self._slice_count()}))"
        )
        return rows.selectExpr("*", f"{salt_sql} AS {SLICE}")

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row to all of its key's salt buckets."""
        if not self.slices:
            return lookup_df.withColumn(SLICE, lit(0))
        return lookup_df.selectExpr(
            "*", f"explode(sequence(0, {self._slice_count()} - 1)) AS {SLICE}"
        )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join skewed ``rows`` to ``lookup_df``, salting the hot keys.

    ``lookup_df`` must have one row per key. Supports inner, left, semi and anti joins.
    """
    hot_keys = HotKeys.of(on, rows)
    if not hot_keys.slices:
        return rows.join(lookup_df, list(on), how)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(lookup_df), [*on, SLICE], how)
        .drop(SLICE)
    )


class LookupTable:
    """A materialized table for null-safe joins, with one row per join key ``on``.

    It is broadcast if its measured size allows. Otherwise it is shuffled, and the hot keys on the
    other side of the join are salted. The result is the same either way.
    """

    def __init__(self, lookup_df: DataFrame, on: Sequence[str]):
        self.on = list(on)
        self.table = materialize(lookup_df)
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        self.n_bytes = self.table.agg(F.sum(octet_length(row_json))).first()[0] or 0

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.n_bytes == 0

    def onto(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to this table using an inner, left, semi or anti join."""
        if how == "left_anti" and self.is_empty():
            return rows
        join_key = struct(*self.on)
        keyed_df = rows.withColumn(_KEY, join_key)
        lookup_df = self.table.withColumn(_KEY, join_key).drop(*self.on)
        if self.n_bytes <= MOST_BROADCAST_BYTES:
            return keyed_df.join(broadcast(lookup_df), _KEY, how).drop(_KEY)
        return salted_join(keyed_df, lookup_df, [_KEY], how).drop(_KEY)


def prefilter_by_keys(
    lookup_df: DataFrame, rows: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Prefilter ``lookup_df`` to the keys in ``rows`` with a broadcast semi join on key hashes.

    This avoids shuffling the full history for a small batch. Hash collisions can leave false
    positives, and nothing is filtered if ``rows`` is too large to broadcast, so callers must still
    join on the actual keys.
    """
    if rows.count() > _MOST_BROADCAST_HASHES:
        return lookup_df
    key_hashes = broadcast(rows.selectExpr(f"{_hash_sql(by)} AS _wanted"))
    return lookup_df.join(key_hashes, expr(f"{_hash_sql(by)} = _wanted"), "left_semi")


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    No task receives a whole group. For small limits, Spark applies the limit to each input
    partition before the shuffle; larger limits are first applied per salt bucket.
    """

    def rank_and_limit(df: DataFrame, *partition_by: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return df.withColumn(rank, row_number).filter(col(rank) <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted_df = rows.selectExpr(
            "*", f"pmod(xxhash64(*), {get_task_count(rows)}) AS {SLICE}"
        )
        rows = rank_and_limit(salted_df, *group_by, SLICE).drop(SLICE, rank)
    return rank_and_limit(rows, *group_by)
