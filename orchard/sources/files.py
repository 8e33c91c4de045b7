"""Readers for the delivered file formats, always with a declared schema.

* user files: JSON Lines, one nested user object per line
* products: headerless CSV ``product_id,product_name``
* sales: headerless CSV of four text fields, converted later by
  ``orchard.operators.revenue.parse_sales``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from orchard.session import run_folder
from orchard.sources.tables import PRODUCTS_SCHEMA, SALES_TEXT_FIELDS, USER_FIELDS


def read_users_jsonl(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """User records from JSON Lines files with ``line_no`` 1..n in input order.

    ``strict`` fails on a malformed line; otherwise such lines are dropped.
    Input order is (file path, split start, position in split); Spark packs
    files into tasks by size, so a plain row id does not follow it.  Rows are
    numbered inside their split, and a running count over the splits (one row
    each) moves them to their place in the whole input.  Splits depend on the cores
    at hand when files are read, so both steps use one stored read.
    """
    mode = "FAILFAST" if strict else "DROPMALFORMED"
    df = spark.read.schema(USER_FIELDS).option("mode", mode).json(path)
    placed = df.select(
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
        *[f.name for f in USER_FIELDS.fields],
    )
    path = run_folder(spark, "user-lines")
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    split = ["__file", "__block"]
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*split).count().withColumn("__offset", F.coalesce(F.sum("count").over(before), F.lit(0)))
    local = placed.withColumn("__local", F.row_number().over(Window.partitionBy(*split).orderBy("__pos")))
    return local.join(offsets, split).select(
        (F.col("__offset") + F.col("__local")).cast("bigint").alias("line_no"), *[f.name for f in USER_FIELDS.fields]
    )


def _csv(spark: SparkSession, header: bool, quoted: bool, strict: bool = True) -> DataFrameReader:
    """``strict`` parses every field of a row, even where a query reads few columns,
    and fails on a row of the wrong width.  An empty quote character turns quoting off."""
    options = {"header": str(header).lower(), "mode": "FAILFAST" if strict else "PERMISSIVE", "columnPruning": str(not strict).lower()}
    return spark.read.options(**options, **({"escape": '"'} if quoted else {"quote": ""}))


def read_products_csv(spark: SparkSession, path: str, header: bool = False, quoted: bool = True) -> DataFrame:
    """Catalog rows.  Quoted fields may hold commas and doubled quotes; with
    ``quoted=False`` quotes are plain text and every comma separates fields."""
    rows = _csv(spark, header, quoted).schema(PRODUCTS_SCHEMA).csv(path)
    # Always true; it makes every query read, and so convert, the id.
    return rows.where("product_id IS NULL OR length(cast(product_id AS string)) > 0")


def read_sales_csv(
    spark: SparkSession, path: str, header: bool = False, quoted: bool = True, strict: bool = False
) -> DataFrame:
    """Sales lines as four text fields plus the file they came from.  Fields that a
    short line lacks are null; ``strict`` fails on lines of the wrong width."""
    df = _csv(spark, header, quoted, strict).schema(SALES_TEXT_FIELDS).csv(path)
    return df.withColumn("file_name", F.col("_metadata.file_path"))
