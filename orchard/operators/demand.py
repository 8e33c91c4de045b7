"""Forecasting how many units of each product sell in the next four weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 28
PERIODS = 13  # 13 x 28 days: one year of whole weeks


def _forecast(first: int) -> Column:
    """Units of the period before ``first``, from the ``PERIODS`` periods from it on.

    A product's level is the median of its periods, which single bulk orders
    don't move.  The season is what all products sold in the same four weeks a
    year earlier, compared with that year's mean."""
    level = F.expr(f"array_sort(transform(sequence({first}, {first + PERIODS - 1}), k -> coalesce(units[k], 0)))[{PERIODS // 2}]")
    year = F.expr(f"aggregate(sequence({first}, {first + PERIODS - 1}), 0D, (s, k) -> s + coalesce(totals[k], 0))")
    same = F.expr(f"coalesce(totals[{first + PERIODS - 1}], 0)")
    season = F.when((year > 0) & (same > 0), same * PERIODS / year).otherwise(1.0)
    return F.greatest(level * season, F.lit(0.0)).cast("double")


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Per product sold before the last 28 days: ``test_units`` sold in these
    days, ``test_forecast`` made without them, and ``next_forecast`` for the 28
    days that follow the last day of sale, made the same way from all rows.

    Sales shrink to one row of fixed size per product as they are read: its units in
    each of the four-week periods in use.  All products' totals are one row."""
    last_day = sales.agg(F.max("sale_date")).scalar()
    period = F.floor(F.datediff(last_day, F.col("sale_date")) / DAYS).cast("int")
    sold = sales.select("product_id", "quantity", period.alias("period"))
    units = [F.sum(F.when(F.col("period") == k, F.col("quantity"))) for k in range(PERIODS + 1)]
    by_product = sold.groupBy("product_id").agg(F.array(*units).alias("units"), F.max("period").alias("oldest"))
    # The totals read ``oldest``, too, so that they share the products' shuffle.
    sums = [F.sum(F.col("units")[k]) for k in range(PERIODS + 1)]
    totals = by_product.where("oldest >= 0").agg(F.array(*sums)).scalar()
    return by_product.where("oldest > 0").withColumn("totals", totals).select(
        "product_id",
        F.expr("coalesce(units[0], 0)").alias("test_units"),
        _forecast(1).alias("test_forecast"),
        _forecast(0).alias("next_forecast"),
    )
