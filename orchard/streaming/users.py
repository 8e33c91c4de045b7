"""Streaming jobs over delivered JSON Lines user files.

The source is a landing folder of Parquet files holding raw user lines
(``file_name, line_no, line``), taken in arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orchard.functions.text import words
from orchard.operators import feed, running_summary
from orchard.operators import users as U
from orchard.sources.tables import DELIVERED_FILES_SCHEMA, USER_FEED_LINES_SCHEMA
from orchard.streaming.outputs import read_batches, run_to_end, write_batch


ARRIVED_LINES_SCHEMA = StructType([*USER_FEED_LINES_SCHEMA.fields, DELIVERED_FILES_SCHEMA["delivered_at"]])


def feed_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 10, schema: StructType = USER_FEED_LINES_SCHEMA
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def profiles(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 10) -> DataFrame:
    """Append flat profiles of accepted lines to ``out_dir/profiles`` and
    lines that are not one JSON object to ``out_dir/quarantine``."""
    profiles_dir = os.path.join(out_dir, "profiles")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(feed.user_feed_quarantine(batch), quarantine_dir, batch_id)
        write_batch(feed.feed_user_profiles(batch), profiles_dir, batch_id)

    writer = feed_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(load)
    run_to_end(writer, os.path.join(out_dir, "_checkpoint"))
    return read_batches(spark, profiles_dir).drop("batch_id")


def corpus_word_counts(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 10) -> DataFrame:
    """Running word totals over the posts of accepted lines.

    The totals live in the stream's state store; after every batch the words
    whose totals changed are appended to ``out_dir/counts`` under the batch
    id.  The current table is each word's newest total."""
    counts_dir = os.path.join(out_dir, "counts")
    records = feed.parse_user_feed(feed_stream(spark, landing_dir, files_per_batch))
    posts = records.select(F.explode("posts").alias("p"))
    tokens = posts.select(F.explode(words(F.col("p.post"))).alias("word"))
    totals = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, counts_dir, batch_id)

    run_to_end(totals.writeStream.outputMode("update").foreachBatch(store), os.path.join(out_dir, "_checkpoint"))
    return current_word_counts(spark, out_dir)


def current_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = read_batches(spark, os.path.join(out_dir, "counts"))
    return updates.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def summaries(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 10) -> DataFrame:
    """After each delivered file, the user summary of all files so far.

    Landed rows also carry ``delivered_at``; files count in that order (ties: file
    name), and a batch never brings a file older than those of earlier batches.
    Accepted lines are parsed once into ``out_dir/records``, under the batch id like all
    that follows.  What they add to the summary's counts goes to ``out_dir/added``, and
    later batches read only that.  Returns ``file_name, delivered_at`` and the summary's
    columns."""
    summaries_dir, files_dir = os.path.join(out_dir, "summaries"), os.path.join(out_dir, "files")

    def stored(name: str, batch_id: int, rows: DataFrame) -> DataFrame:
        """All rows of a table up to this batch, whose own are ``rows``."""
        path = os.path.join(out_dir, *name.split("/"))
        write_batch(rows, path, batch_id)
        return read_batches(spark, path).where(F.col("batch_id") <= batch_id)

    def load(batch: DataFrame, batch_id: int) -> None:
        before = 0
        if batch_id:
            before = read_batches(spark, files_dir).where(F.col("batch_id") < batch_id).count()
        arrived = batch.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
        order = Window.orderBy("delivered_at", "file_name")  # one row per file
        arrived = arrived.withColumn("file_no", (F.row_number().over(order) + before).cast("long"))
        files = stored("files", batch_id, arrived).where(F.col("batch_id") == batch_id).drop("batch_id")
        if files.isEmpty():
            return

        records = feed.parse_user_feed(batch).join(files.select("file_name", "file_no"), "file_name")
        records = records.withColumns({"line_no": running_summary.place(), "post_count": U.post_count()})
        records = stored("records", batch_id, records).where(F.col("batch_id") == batch_id)
        added = {}
        for name, table in (("people", running_summary.people), ("balances", running_summary.balances), ("words", running_summary.top_words)):
            added[name] = stored(f"added/{name}", batch_id, table(records))
        own = added["balances"].where(F.col("batch_id") == batch_id)
        added["levels"] = stored("added/levels", batch_id, running_summary.levels(own))
        write_batch(running_summary.after_each_file(files, added), summaries_dir, batch_id)

    lines = feed_stream(spark, landing_dir, files_per_batch, ARRIVED_LINES_SCHEMA)
    run_to_end(lines.writeStream.foreachBatch(load), os.path.join(out_dir, "_checkpoint"))
    written = read_batches(spark, summaries_dir)
    # A file that went on in a later batch has its last summary there.
    newest = written.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    return written.join(newest, ["file_name", "batch_id"], "left_semi").drop("batch_id", "file_no")
