"""Exact distinct counts that merge: products sold in any range of days.

``daily_sets`` stores the products of each day as bitmaps, in buckets of neighbouring
ids.  Bitmaps of any days, shops or loads merge by OR, so a distinct count over them
needs neither the sales nor a new shuffle of ids.  For windows that end on every day,
``rolling_products`` counts each product's days of presence instead of merging sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_sets(sales: DataFrame, keys: Sequence[str] = ("sale_date",)) -> DataFrame:
    """``keys..., bucket, products``: which product ids occur, as bitmaps."""
    bucket = F.bitmap_bucket_number("product_id").alias("bucket")
    return sales.groupBy(*keys, bucket).agg(F.bitmap_construct_agg(F.bitmap_bit_position("product_id")).alias("products"))


def distinct_products(sets: DataFrame, first: date, last: date) -> DataFrame:
    """``products``: how many different products the days from ``first`` to ``last`` have."""
    merged = sets.where(F.col("sale_date").between(first, last)).groupBy("bucket").agg(F.bitmap_or_agg("products").alias("products"))
    return merged.agg(F.coalesce(F.sum(F.bitmap_count("products")), F.lit(0)).alias("products"))


def rolling_products(sales: DataFrame, days: Sequence[int] = (7, 28, 365)) -> DataFrame:
    """Per day of sale, the distinct products of the last ``days`` calendar days,
    that day included (``products_7`` and so on).

    After a sale a product counts for as many days, or until its next sale.  These
    stretches never overlap, so adding up where they begin and end gives the count."""
    sold = sales.select("product_id", "sale_date").distinct()
    following = F.lead("sale_date").over(Window.partitionBy("product_id").orderBy("sale_date"))
    sold = sold.withColumn("next", following)
    ends = [F.struct(F.least(F.date_add("sale_date", n), "next").alias("day"), *[F.lit(-(m == n)).cast("long").alias(f"products_{m}") for m in days]) for n in days]
    begins = F.struct(F.col("sale_date").alias("day"), *[F.lit(1).cast("long").alias(f"products_{m}") for m in days])
    changes = sold.select(F.inline(F.array(begins, *ends)))
    daily = changes.groupBy("day").agg(*[F.sum(f"products_{n}").alias(f"products_{n}") for n in days])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    running = daily.select(F.col("day").alias("sale_date"), *[F.sum(f"products_{n}").over(so_far).alias(f"products_{n}") for n in days])
    return running.join(sold.select("sale_date").distinct(), "sale_date", "left_semi")
