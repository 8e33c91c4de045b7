"""Order statistics over a column without a global sort.

For columns with few distinct values (ages: about a hundred) they come from the
histogram, one row per distinct value.  For any others, such as balances,
``exact_quantiles`` narrows down the range that holds a value until few rows are left.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(df: DataFrame, col: str) -> DataFrame:
    """``col, c, cum``: count of each non-null value and the running count."""
    hist = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("c"))
    running = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hist.withColumn("cum", F.sum("c").over(running))


def counting_sort(df: DataFrame, col: str, run: int = 4096) -> DataFrame:
    """``position, col``: every non-null value in ascending order, counted from 0.

    Equal values are alike, so no row is sorted: the histogram is written out again.
    Each value comes in runs of bounded length, which spread over all tasks."""
    start = F.col("cum") - F.col("c")
    runs = histogram(df, col).select(col, "cum", F.explode(F.sequence(start, F.col("cum") - 1, F.lit(run).cast("long"))).alias("start"))
    places = F.sequence("start", F.least(F.col("start") + run, F.col("cum")) - 1)
    return runs.repartition("start").select(F.explode(places).alias("position"), col)


def value_at(hist: DataFrame, col: str, k: Column) -> Column:
    """Scalar subquery: the value at 0-based position ``k`` of the sorted
    non-null values described by ``hist``."""
    return hist.where(F.col("cum") > k).agg(F.min(col)).scalar()


def median_as_coded(df: DataFrame, col: str) -> Column:
    """Scalar subquery: the median with its odd and even branches swapped.

    With sorted non-null values ``a`` (0-based) and count ``n``: odd ``n`` gives
    ``(a[n div 2 - 1] + a[n div 2]) / 2``, where position -1 (``n = 1``) means the
    last value; even ``n > 0`` gives ``a[n div 2]``; ``n = 0`` gives null.
    Computed in one aggregate over the histogram.
    """
    hist = histogram(df, col).withColumn("__n", F.sum("c").over(Window.partitionBy()))
    n = F.col("__n")
    half = F.floor(n / 2)
    lower = F.when(n == 1, n - 1).otherwise(half - 1)
    picked = hist.agg(
        F.max("__n").alias("n"),
        F.min(F.when(F.col("cum") > lower, F.col(col))).alias("lo"),
        F.min(F.when(F.col("cum") > half, F.col(col))).alias("hi"),
    )
    median = (
        F.when(F.col("n") % 2 == 1, (F.col("lo") + F.col("hi")) / F.lit(2.0))
        .otherwise(F.col("hi").cast("double"))
    )
    return picked.select(median).scalar()


def _in_range(col: str, low, high) -> Column:
    return F.col(col).between(F.lit(low), F.lit(high))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], small: int = 10_000, accuracy: int = 10_000) -> list[float | None]:
    """The exact ``qs`` quantiles of the non-null values of ``col``, in bounded memory.

    Between two values the result is interpolated, as Spark's ``percentile`` does
    (0.5 of an even number of values: the mean of the middle two).  Each step takes a
    narrower range around every rank from a quantile sketch and counts the rows below,
    inside and at the ends of it, which makes ranks exact.  The ends themselves are left
    out of the next range, so every step gets on, however often a value occurs.  Ranges of
    at most ``small`` rows end the search.  Without values every quantile is None."""
    values = df.where(F.col(col).isNotNull()).select(col)
    n, low, high = values.agg(F.count(col), F.min(col), F.max(col)).first()
    if not n:
        return [None for _ in qs]
    places = [q * (n - 1) for q in qs]
    ranks = sorted({rank for p in places for rank in (math.floor(p), math.ceil(p))})
    # rank -> the range that holds it, the rows below that and the rows in it
    ranges, found = {rank: (low, high, 0, n) for rank in ranks}, {}
    while ranges:
        for rank, (low, high, below, inside) in list(ranges.items()):
            if low == high:
                found[rank] = low
            elif inside <= small:
                held = F.sort_array(F.collect_list(F.when(_in_range(col, low, high), F.col(col))))
                found[rank] = values.agg(held).first()[0][rank - below]
            if rank in found:
                del ranges[rank]
        if not ranges:
            break
        near = []
        for rank, (low, high, below, inside) in ranges.items():
            share, margin = (rank - below + 0.5) / inside, 2 / accuracy
            around = F.array(F.lit(max(0.0, share - margin)), F.lit(min(1.0, share + margin)))
            near.append(F.percentile_approx(F.when(_in_range(col, low, high), F.col(col)), around, accuracy))
        near = [tuple(x) for x in values.agg(*near).first()]
        value = F.col(col)
        counts = values.agg(*[
            F.struct(
                F.count_if(value < a), F.count_if(value == a), F.count_if((value > a) & (value < b)), F.count_if((value == b) & (value > a)),
                F.max(F.when(value < a, value)), F.min(F.when((value > a) & (value < b), value)),
                F.max(F.when((value > a) & (value < b), value)), F.min(F.when(value > b, value)),
            )
            for a, b in near
        ]).first()
        for (rank, (low, high, below, inside)), (a, b), (under, at_a, within, at_b, before, first, last, after) in zip(list(ranges.items()), near, counts):
            up_to_b = under + at_a + within + at_b
            if rank < under:  # the sketch was off: go on below or above its range
                ranges[rank] = (low, before, below, under - below)
            elif rank >= up_to_b:
                ranges[rank] = (after, high, up_to_b, below + inside - up_to_b)
            elif under + at_a <= rank < up_to_b - at_b:
                ranges[rank] = (first, last, under + at_a, within)
            else:
                end = a if rank < under + at_a else b
                ranges[rank] = (end, end, under, at_a)
    return [float(found[math.floor(p)]) * (1 - p % 1) + float(found[math.ceil(p)]) * (p % 1) for p in places]
