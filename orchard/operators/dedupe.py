"""Removing double loads and redelivered copies of sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.sources.tables import SALES_TEXT_FIELDS


def first_delivery_lines(raw: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the copy with the earliest landed_at.

    Copies that landed at the same time are identical, so taking the minimum of
    ``(landed_at, fields...)`` is deterministic.  Lines are dealt out by key before
    they are sorted: a minimum of text needs a sort, and a task that reads a large
    file would otherwise sort all of it only to find hardly any copies there.
    Every key holds only a handful of copies, so this does not skew.
    """
    fields = [f.name for f in SALES_TEXT_FIELDS.fields]
    first = F.min(F.struct("landed_at", *fields)).alias("first")
    return raw.repartition("file_name", "line_no").groupBy("file_name", "line_no").agg(first).select(
        "file_name",
        "line_no",
        *[F.col(f"first.{c}").alias(c) for c in fields],
        F.col("first.landed_at").alias("landed_at"),
    )
