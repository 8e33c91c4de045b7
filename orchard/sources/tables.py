"""Reading the input tables from a folder of Parquet files.

A *tables folder* holds one ``<name>.parquet`` per table.  Every reader
selects a declared schema so a query never depends on what the files happen to
carry, and the scan only reads the columns the query later uses (Catalyst
prunes the rest and pushes filters into the Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NAME_TYPE = StructType([StructField("first", StringType()), StructField("last", StringType())])
POSTS_TYPE = ArrayType(StructType([StructField("post", StringType())]))

# One nested user object, as delivered on a JSON line.
USER_FIELDS = StructType(
    [
        StructField("name", NAME_TYPE),
        StructField("posts", POSTS_TYPE),
        StructField("age", IntegerType()),
        StructField("isActive", BooleanType()),
        StructField("favoriteFruit", StringType()),
        StructField("balance", StringType()),
    ]
)

USER_RECORDS_SCHEMA = StructType([StructField("line_no", LongType(), False), *USER_FIELDS.fields])

USER_FEED_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

# Lines of any delivered text file, and when each file arrived.
FILE_LINES_SCHEMA = USER_FEED_LINES_SCHEMA
DELIVERED_FILES_SCHEMA = StructType(
    [StructField("file_name", StringType(), False), StructField("delivered_at", TimestampType(), False)]
)

PRODUCTS_SCHEMA = StructType(
    [StructField("product_id", LongType(), False), StructField("product_name", StringType())]
)

# Sales lines as a headerless CSV reader returns them: four text fields, plus
# where and when each line was loaded.
SALES_TEXT_FIELDS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("sale_date", StringType()),
        StructField("sale_price", StringType()),
        StructField("quantity", StringType()),
    ]
)
PRODUCT_SALES_SCHEMA = StructType(
    [
        *SALES_TEXT_FIELDS.fields,
        StructField("file_name", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("landed_at", TimestampType(), False),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` and project it onto ``schema``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_records", USER_RECORDS_SCHEMA)


def user_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_feed_lines", USER_FEED_LINES_SCHEMA)


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products", PRODUCTS_SCHEMA)


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_sales", PRODUCT_SALES_SCHEMA)


def catalog_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_file_lines", FILE_LINES_SCHEMA)


def sales_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_file_lines", FILE_LINES_SCHEMA)


def delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivered_files", DELIVERED_FILES_SCHEMA)
