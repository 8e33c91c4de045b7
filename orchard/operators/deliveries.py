"""Catalog and sales lines as delivered: parsing, strict checks, name history.

Input rows are ``file_name, line_no, line``.  Parsing is a per-row projection;
files and products are then aggregated, so one very large file or one product
with most of the lines is combined inside each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions import sales_fields as sf
from orchard.functions.csv_lines import clean_csv_line, csv_fields
from orchard.operators.revenue import MONEY, line_revenue, utc_date

CATALOG_FIELDS = ("product_id", "product_name")


def _field(i: int) -> Column:
    return F.get("fields", F.lit(i))


def _typed(lines: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``file_name, line_no, line, n_fields`` and the named leading fields under
    their types; fields that are missing or don't parse are null.  The one-row
    generator keeps later filters from parsing each line again."""
    split = lines.select("file_name", "line_no", "line", F.inline(F.array(F.struct(csv_fields("line").alias("fields")))))
    values = [sf.PARSERS.get(name, lambda c: c)(_field(i)).alias(name) for i, name in enumerate(names)]
    row = F.struct("file_name", "line_no", "line", F.coalesce(F.size("fields"), F.lit(0)).alias("n_fields"), *values)
    return split.select(F.inline(F.array(row)))


def _complete(names: tuple[str, ...]) -> Column:
    found = F.lit(True)
    for name in names:
        found = found & F.col(name).isNotNull()
    return found


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``product_id, product_name, n_fields`` and ``accepted``: an
    integer id and a name (kept exactly, maybe empty); further fields don't matter."""
    return _typed(lines, CATALOG_FIELDS).withColumn("accepted", _complete(CATALOG_FIELDS))


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Every line with the four typed sales fields, ``n_fields`` and ``accepted``:
    all four parse; further fields don't matter."""
    return _typed(lines, sf.SALES_FIELDS).withColumn("accepted", _complete(sf.SALES_FIELDS))


def split_catalog_plainly(lines: DataFrame) -> DataFrame:
    """Catalog rows of lines cut at every comma, quotes being plain text: for
    files written without any quoting.  Lines without an integer id and a second
    piece are left out."""
    pieces = F.split(clean_csv_line("line"), ",", -1)
    cut = lines.select("file_name", "line_no", pieces.alias("fields"))
    rows = cut.select("file_name", "line_no", sf.parse_product_id(_field(0)).alias("product_id"), _field(1).alias("product_name"))
    return rows.where("product_id IS NOT NULL AND product_name IS NOT NULL")


def check_files(parsed: DataFrame, n_fields: int) -> DataFrame:
    """Per file its ``lines``, ``bad_lines``, ``first_bad_line`` and whether it is
    ``accepted``.  A good line has exactly ``n_fields`` fields that all parse; one
    bad line refuses the whole file."""
    bad = ~(F.col("accepted") & (F.col("n_fields") == n_fields))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("bad_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
    ).withColumn("accepted", F.col("bad_lines") == 0)


def name_history(catalog: DataFrame, delivered: DataFrame) -> DataFrame:
    """Periods in which a product kept one name: ``product_id, product_name,
    valid_from, valid_to`` (null for the current name).

    ``catalog`` comes from ``parse_catalog_lines``.  A listing counts from its
    file's arrival; files without one are left out.  The last listing of a
    product in one moment (by file name, then line) wins."""
    listings = catalog.where("accepted").join(delivered, "file_name")
    last = F.max_by("product_name", F.struct("file_name", "line_no")).alias("product_name")
    at_once = listings.groupBy("product_id", "delivered_at").agg(last)
    by_time = Window.partitionBy("product_id").orderBy("delivered_at")
    changes = at_once.withColumn("before", F.lag("product_name").over(by_time))
    changes = changes.where("before IS NULL OR before != product_name")
    return changes.select(
        "product_id",
        "product_name",
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(by_time).alias("valid_to"),
    )


def revenue_by_name_at_sale(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue and lines of each product under the name in force at the end of
    the day of sale (UTC); the name is null where none was known yet.

    Sales are first summed by product and day.  Names and days of a product then
    share one ordered window, which carries the latest name forward, so nothing
    is joined by range."""
    daily = sales.groupBy("product_id", "sale_date").agg(F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    names = history.select("product_id", utc_date("valid_from").alias("sale_date"), "valid_from", "product_name")
    both = names.unionByName(daily, allowMissingColumns=True)
    # Names come before the sales of their day.
    so_far = Window.partitionBy("product_id").orderBy("sale_date", F.asc_nulls_last("valid_from"))
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = both.withColumn("product_name", F.last("product_name", ignorenulls=True).over(so_far)).where("lines IS NOT NULL")
    return named.groupBy("product_id", "product_name").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("lines").alias("lines")
    )
