"""Sales parsing and revenue aggregation.

Input is sales lines as text (``product_id``, ``sale_date``, ``sale_price``,
``quantity``) with their load metadata (``file_name``, ``line_no``,
``landed_at``).  A line is *valid* when all four fields parse (see
``orchard.functions.sales_fields``); revenue is ``sale_price * quantity`` as an
exact ``DECIMAL(38,2)``.

Every aggregate here is a hash aggregate with a partial (map-side) step, so a
product that owns a large share of all lines is combined inside each task
before the shuffle instead of landing on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions import sales_fields as sf
from orchard.operators.ranking import global_running_sum, top_k, top_k_per_group

LOAD_COLUMNS = ("file_name", "line_no", "landed_at")
TYPED_COLUMNS = ("product_id", "sale_date", "sale_price", "quantity")
MONEY = "decimal(38,2)"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def parse_sales(
    raw: DataFrame, keep: Sequence[str] = LOAD_COLUMNS, raw_text: bool = True
) -> DataFrame:
    """Typed sales columns, the ``keep`` columns, the original text as
    ``raw_<field>`` when ``raw_text``, and ``reason``: the first field
    (product_id, sale_date, sale_price, quantity) that does not parse, or null
    when the line is valid.

    The parsed fields come out of a one-row generator.  Catalyst cannot push a
    filter on them below it, so the validity filter reads the parsed values
    instead of re-running every parse expression (it halves the cost of a
    parse-and-filter pass).  Columns are not pruned through the generator,
    which is why callers name the columns they keep.
    """
    fields = [sf.PARSERS[c](c).alias(c) for c in sf.SALES_FIELDS]
    if raw_text:
        fields += [F.col(c).alias(f"raw_{c}") for c in sf.SALES_FIELDS]
    fields += [F.col(c) for c in keep]
    typed = raw.select(F.inline(F.array(F.struct(*fields))))
    reason = F.lit(None).cast("string")
    for c in reversed(sf.SALES_FIELDS):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return typed.withColumn("reason", reason)


def valid_sales(raw: DataFrame, keep: Sequence[str] = LOAD_COLUMNS) -> DataFrame:
    """Typed rows of the lines whose four fields parse, repeats kept, with the
    ``keep`` load columns (pass ``()`` when only the sale itself matters, so
    the scan skips them)."""
    parsed = parse_sales(raw, keep, raw_text=False)
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS, *keep)


def quarantined_sales(raw: DataFrame) -> DataFrame:
    """Raw lines with a field that does not parse, with the first bad field."""
    parsed = parse_sales(raw)
    return parsed.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in sf.SALES_FIELDS], *LOAD_COLUMNS, "reason"
    )


def require_valid_sales(raw: DataFrame, keep: Sequence[str] = LOAD_COLUMNS) -> DataFrame:
    """Strict reading: raise on the first line with a field that does not
    parse (naming the field, and its file and line if kept); otherwise return the typed
    rows.  The check is one probe for a single bad row, not a count."""
    bad = parse_sales(raw, keep, raw_text=False).where(F.col("reason").isNotNull()).select(*keep, "reason").limit(1).collect()
    if bad:
        place = ":".join(str(bad[0][c]) for c in ("file_name", "line_no") if c in keep)
        raise ValueError(f"{place}: {bad[0].reason} does not parse")
    return valid_sales(raw, keep)


def line_revenue() -> Column:
    return (F.col("sale_price") * F.col("quantity")).cast(MONEY)


def revenue_by_product(sales: DataFrame) -> DataFrame:
    """Lifetime revenue, units and line count of every product sold."""
    return sales.groupBy("product_id").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_product_day(sales: DataFrame) -> DataFrame:
    """Revenue of every product on every day it sold."""
    return sales.groupBy("product_id", "sale_date").agg(F.sum(line_revenue()).alias("revenue"))


def best_days(daily: DataFrame) -> DataFrame:
    """From daily revenue, each product's best day (ties: earlier date) and
    lifetime revenue.  The window runs over daily totals, one row per product
    and day, never over raw lines."""
    w_all = Window.partitionBy("product_id")
    w_best = w_all.orderBy(F.desc("revenue"), F.asc_nulls_last("sale_date"))
    # The ordered window goes first: its sort (product, revenue, date) also
    # satisfies the whole-partition sum above it, so the plan sorts once.
    return (
        daily.withColumn("__rn", F.row_number().over(w_best))
        .withColumn("lifetime_revenue", F.sum("revenue").over(w_all))
        .where(F.col("__rn") == 1)
        .select(
            "product_id",
            F.col("sale_date").alias("best_date"),
            F.col("revenue").alias("best_day_revenue"),
            F.col("lifetime_revenue").cast(MONEY).alias("lifetime_revenue"),
        )
    )


def best_day_per_product(sales: DataFrame) -> DataFrame:
    return best_days(revenue_by_product_day(sales))


def _top_by_revenue(lifetime: DataFrame, k: int) -> DataFrame:
    return top_k(lifetime, k, [F.desc("revenue"), F.asc_nulls_last("product_id")])


def top_products(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest lifetime revenue (ties: lower id)."""
    return _named_totals(sales.groupBy("product_id").agg(F.sum(line_revenue()).alias("revenue")), k)


def top_of_days(daily: DataFrame, k: int = 3) -> DataFrame:
    """``top_products`` from daily revenue by product."""
    return _named_totals(daily.groupBy("product_id").agg(F.sum("revenue").alias("revenue")), k)


def _named_totals(lifetime: DataFrame, k: int) -> DataFrame:
    return _top_by_revenue(lifetime, k).select(
        F.col("rank").cast("int"), "product_id", F.col("revenue").alias("product_total_sale")
    )


def sales_of_top_products(sales: DataFrame, k: int = 3) -> DataFrame:
    """``product_id, sale_date, revenue`` of every line of the ``k`` leading products.
    The leaders are k rows, so the lines stay where they are read; over a table
    bucketed by product, finding them needs no shuffle, either."""
    leaders = top_products(sales, k).select("product_id")
    return sales.join(F.broadcast(leaders), "product_id", "left_semi").select("product_id", "sale_date", line_revenue().alias("revenue"))


def top_product_report(
    sales: DataFrame, products: DataFrame, k: int = 3, semantics: str = "documented"
) -> DataFrame:
    """Name, revenue and best day of the ``k`` top-revenue products.

    ``semantics='documented'`` reports lifetime revenue; ``'as_coded'`` reports
    the revenue of the best day only.  One row per catalog row of a top
    product: none when the catalog lacks it, two when it is listed twice.

    One pass over the sales: totals by product and day, then one window per
    product giving both its lifetime revenue and its best day, then the k
    leaders (each task keeps only its own k before the final merge).  The
    catalog join broadcasts those k rows.
    """
    if semantics not in ("documented", "as_coded"):
        raise ValueError(f"unknown semantics {semantics!r}")
    return report_of_days(revenue_by_product_day(sales), products, k, semantics)


def report_of_days(daily: DataFrame, products: DataFrame, k: int = 3, semantics: str = "documented") -> DataFrame:
    """``top_product_report`` from daily revenue by product."""
    per_product = best_days(daily)
    top = top_k(per_product, k, [F.desc("lifetime_revenue"), F.asc_nulls_last("product_id")])
    amount = "lifetime_revenue" if semantics == "documented" else "best_day_revenue"
    return (
        F.broadcast(top)
        .join(products, "product_id")
        .select(
            "product_id",
            "product_name",
            F.col(amount).alias("cumulative_revenue_amount"),
            F.col("best_date").alias("most_revenue_date"),
        )
    )


def product_revenue_report(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalog row with its lifetime revenue (0.00 when unsold), best
    day and best-day revenue (null when unsold)."""
    best = best_day_per_product(sales)
    return products.join(best, "product_id", "left").select(
        "product_id",
        "product_name",
        F.coalesce("lifetime_revenue", _zero()).alias("lifetime_revenue"),
        "best_date",
        "best_day_revenue",
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units, lines and distinct products of every sale day.

    Two plain aggregates (by day and product, then by day) instead of a
    distinct count next to sums, which Catalyst would plan as an ``Expand``
    doubling every input row before the first shuffle.
    """
    per_product = sales.groupBy("sale_date", "product_id").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_product.groupBy("sale_date").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("products"),
    )


def _month(c: str = "sale_date") -> Column:
    return F.trunc(F.col(c), "month").alias("month")


def monthly_revenue_by_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id", _month()).agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def monthly_top_products(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of every calendar month."""
    monthly = sales.groupBy("product_id", _month()).agg(F.sum(line_revenue()).alias("revenue"))
    ranked = top_k_per_group(
        monthly, ["month"], k, [F.desc("revenue"), F.asc_nulls_last("product_id")]
    )
    return ranked.select("month", F.col("rank").cast("int"), "product_id", "revenue")


def monthly_revenue_change(sales: DataFrame) -> DataFrame:
    """Every product's revenue per calendar month next to its revenue in the
    calendar month before (null when it sold nothing then) and the change.

    The window runs over monthly totals (one row per product and month), so
    a product with a huge share of sales lines is still only a few dozen rows.
    """
    monthly = sales.groupBy("product_id", _month()).agg(F.sum(line_revenue()).alias("revenue"))
    w = Window.partitionBy("product_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_revenue = F.lag("revenue").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)
    previous = F.when(adjacent, prev_revenue)
    return monthly.select(
        "product_id",
        "month",
        "revenue",
        previous.alias("previous_revenue"),
        (F.col("revenue") - F.coalesce(previous, _zero())).cast(MONEY).alias("change"),
    )


def revenue_pareto(sales: DataFrame) -> DataFrame:
    """Products ranked by lifetime revenue (ties: lower id) with the running
    total of revenue down the ranking and its share of all revenue: the
    catalog's concentration curve."""
    lifetime = sales.groupBy("product_id").agg(F.sum(line_revenue()).alias("revenue"))
    total = lifetime.agg(F.sum("revenue")).scalar()
    ranked = global_running_sum(
        lifetime, [F.desc("revenue"), F.asc_nulls_last("product_id")], "revenue", "cumulative_revenue"
    )
    return ranked.select(
        "rank",
        "product_id",
        "revenue",
        F.col("cumulative_revenue").cast(MONEY).alias("cumulative_revenue"),
        F.try_divide(F.col("cumulative_revenue").cast("double"), total.cast("double")).alias("cumulative_share"),
    )


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Valid lines per landing month (UTC) in three lateness bands: landed on
    the sale day or the next (``on_time``), 2-29 days late, 30 or more days
    late; plus lines dated after their landing day (``ahead``)."""
    sales = valid_sales(raw, keep=("landed_at",))
    landed = utc_date("landed_at")
    days = F.datediff(landed, F.col("sale_date"))
    return sales.groupBy(F.trunc(landed, "month").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(days < 0).alias("ahead"),
        F.count_if(days.between(0, 1)).alias("on_time"),
        F.count_if(days.between(2, 29)).alias("late_2_29"),
        F.count_if(days >= 30).alias("late_30_plus"),
    )


def monthly_restatements(sales: DataFrame) -> DataFrame:
    """Per month of sale and month of landing (UTC): lines, the revenue that
    landed then, and ``revenue_known``, all of the sale month's revenue landed
    by then.  The window runs over monthly totals."""
    sale_month, landed_month = F.trunc("sale_date", "month"), F.trunc(utc_date("landed_at"), "month")
    monthly = sales.groupBy(sale_month.alias("sale_month"), landed_month.alias("landed_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_revenue()).alias("revenue")
    )
    so_far = Window.partitionBy("sale_month").orderBy("landed_month")
    return monthly.withColumn("revenue_known", F.sum("revenue").over(so_far).cast(MONEY))


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Catalog ids that no valid sales line refers to.  Sold ids are reduced to
    distinct values (map-side) before the anti join."""
    sold = sales.select("product_id").distinct()
    return products.select("product_id").distinct().join(sold, "product_id", "left_anti")


def sales_of_unknown_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Valid sales whose product id the catalog lacks, totalled per id."""
    per_id = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line_revenue()).alias("revenue")
    )
    return per_id.join(products.select("product_id").distinct(), "product_id", "left_anti")


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Catalog ids listed more than once, with how many distinct names."""
    return (
        products.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("product_name").alias("names"),
        )
        .where(F.col("listings") > 1)
    )


def sales_load_audit(raw: DataFrame) -> DataFrame:
    """Per delivery of a file: all rows, valid and rejected rows, and revenue."""
    parsed = parse_sales(raw, ("file_name", "landed_at"), raw_text=False)
    valid = F.col("reason").isNull()
    return parsed.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(valid, line_revenue())), _zero()).alias("revenue"),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def late_sales_rows(raw: DataFrame, max_days: int = 1) -> DataFrame:
    """Valid lines that landed more than ``max_days`` after the day of sale."""
    sales = valid_sales(raw)
    days_late = F.datediff(utc_date("landed_at"), F.col("sale_date"))
    return sales.where(days_late > max_days).select(
        "file_name",
        "line_no",
        "landed_at",
        "product_id",
        "sale_date",
        days_late.cast("int").alias("days_late"),
    )


def approx_distinct_products_per_day(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per sale day."""
    return sales.groupBy("sale_date").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("products")
    )
