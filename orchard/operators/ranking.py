"""Top-k and ranking without funnelling a whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import run_folder


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows of ``df`` by ``order`` with a 1-based rank.

    ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
    its own k best rows and only those reach the final merge, so the rank
    window below runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` first rows of each group by ``order``, with a 1-based rank.

    A ``row_number() <= k`` filter lets Catalyst insert a ``WindowGroupLimit``
    on both sides of the shuffle, so each task forwards only k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _in_ranges(df: DataFrame, order: Sequence[Column], part: str) -> DataFrame:
    """``df`` in range partitions by ``order``, numbered in ``part`` and written
    once: Spark samples the boundaries anew for each use of a range partitioning,
    so positions and offsets must come from the same rows."""
    ranged = df.repartitionByRange(*order).withColumn(part, F.spark_partition_id())
    path = run_folder(df.sparkSession, "ranges")
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def global_row_number(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row of ``df`` 1..n by ``order`` (ties broken by ``order``
    only, so make it total) without a single-partition window.

    The rows are range-partitioned by ``order``; each partition numbers its own
    rows, and a prefix sum over the per-partition counts (one row per
    partition, so it is tiny) shifts them to global positions.
    """
    part = "__part"
    ranged = _in_ranges(df, order, part)
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(part).orderBy(*order))
    )
    sizes = local.groupBy(part).agg(F.max("__local").alias("__size"))
    offsets = sizes.select(
        part,
        (
            F.sum("__size").over(
                Window.orderBy(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - F.col("__size")
        ).alias("__offset"),
    )
    return (
        local.join(F.broadcast(offsets), part)
        .withColumn(rank_col, (F.col("__offset") + F.col("__local")).cast("bigint"))
        .drop(part, "__local", "__offset")
    )


def global_running_sum(
    df: DataFrame, order: Sequence[Column], value: str, out: str = "running", rank_col: str = "rank"
) -> DataFrame:
    """Number the rows 1..n by ``order`` (make it total) and add the running
    sum of ``value`` in that order, without a single-partition window.

    Same scheme as ``global_row_number``: range partitions by ``order``, a
    running count and sum inside each partition, and per-partition offsets
    from a prefix sum over one row per partition.
    """
    part = "__part"
    ranged = _in_ranges(df, order, part)
    within = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__n", F.count(F.lit(1)).over(within)).withColumn(
        "__s", F.sum(value).over(within)
    )
    sizes = local.groupBy(part).agg(F.max("__n").alias("__pn"), F.sum(value).alias("__ps"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        part,
        F.coalesce(F.sum("__pn").over(before), F.lit(0)).alias("__on"),
        F.sum("__ps").over(before).alias("__os"),
    )
    joined = local.join(F.broadcast(offsets), part)
    return joined.select(
        *df.columns,
        (F.col("__on") + F.col("__n")).cast("bigint").alias(rank_col),
        (F.coalesce(F.col("__os"), F.lit(0)) + F.col("__s")).alias(out),
    )
