"""Frequencies and modes ("most common" values) with reproducible ties.

A mode table keeps *every* value tied for the highest count, and orders the
ties by where each value was first seen in the input (an order column such as
``line_no``), the order a first-seen counter would list them in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.ranking import global_row_number


def value_counts(
    df: DataFrame, value: str, keys: Sequence[str] = (), order: str = "line_no"
) -> DataFrame:
    """``keys..., value, n, first_seen``: how often each value occurs (per
    group of ``keys``) and the smallest ``order`` it occurs at.  Null is a value
    of its own."""
    return df.groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("first_seen")
    )


def modes(
    counts: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: str = "n",
    rank_col: str | None = "tie_rank",
) -> DataFrame:
    """Rows of ``counts`` whose ``n`` is the highest of their group, numbered
    1.. by ``order`` in ``rank_col``.

    With group ``keys`` this is a rank filter over a window partitioned by the
    keys; Catalyst adds a ``WindowGroupLimit`` before the shuffle so only each
    task's local leaders travel.  Without keys there is a single group, so the
    maximum comes from a scalar subquery and the ties are numbered with a
    range-partitioned row number rather than a one-partition window.  With
    ``rank_col=None`` the ties are returned unnumbered.
    """
    if keys:
        # The rank filter and the tie numbering are separate windows: a rank
        # filter alone is what lets Catalyst add the group limit, and the
        # numbering then runs over the tied rows only (same partitioning, so
        # no second shuffle).
        by_count = Window.partitionBy(*keys).orderBy(F.desc(n))
        tied = counts.withColumn("__rank", F.rank().over(by_count)).where(F.col("__rank") == 1)
        if rank_col is None:
            return tied.drop("__rank")
        by_order = Window.partitionBy(*keys).orderBy(*order)
        return tied.withColumn(rank_col, F.row_number().over(by_order)).drop("__rank")
    # The maximum reads every column (a struct led by the count), so its plan
    # below the final aggregate is identical to the filtered query's and the
    # shuffle that builds ``counts`` runs once and is reused by both.
    everything = F.struct(F.col(n), *[F.col(c) for c in counts.columns if c != n])
    top = counts.agg(F.max(everything).alias("__m")).select(f"__m.{n}").scalar()
    tied = counts.where(F.col(n) == top)
    if rank_col is None:
        return tied
    return global_row_number(tied, list(order), rank_col)


def mode_lists(
    tied: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], out: str = "modes"
) -> DataFrame:
    """Fold a mode table into one row per group holding the tied values as an
    array, ordered by the ``order`` columns (first seen first)."""
    # Every column rides along in the collected struct: the tie table then
    # keeps its full shape, which lets a global tie table share its counting
    # shuffle with the scalar maximum in ``modes`` (tied rows are few).
    rest = [c for c in tied.columns if c not in (*keys, *order, value)]
    entry = F.struct(*[F.col(c) for c in order], F.col(value).alias("__v"), *[F.col(c) for c in rest])
    pairs = F.sort_array(F.collect_list(entry))
    return tied.groupBy(*keys).agg(F.transform(pairs, lambda s: s["__v"]).alias(out))


def first_mode(counts: DataFrame, value: str, order: Sequence[Column], n: str = "n") -> Column:
    """Scalar subquery: the single most frequent value, the first seen by
    ``order`` on a tie; null when ``counts`` is empty."""
    best = counts.orderBy(F.desc(n), *order).limit(1)
    return best.select(value).scalar()
