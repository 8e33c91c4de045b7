"""Global positions on more rows than Spark samples for its range boundaries."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orchard.operators.ranking import global_row_number, global_running_sum
from orchard.sources.files import read_users_jsonl

N = 3_000_000


def _shuffled(spark):
    return spark.range(N).select(F.expr(f"id * 7919 % {N}").alias("k"), F.lit("payload").alias("more")).repartition(6)


def test_row_numbers_are_1_to_n_in_order(spark):
    got = global_row_number(_shuffled(spark), [F.col("k")])
    assert got.where("rank != k + 1").count() == 0 and got.count() == N


def test_running_sums_are_exact(spark):
    got = global_running_sum(_shuffled(spark), [F.col("k")], "k")
    assert got.where("rank != k + 1 OR running != k * (k + 1) / 2").count() == 0


def test_line_numbers_of_a_large_file_are_distinct(spark, out_dir):
    path = os.path.join(out_dir, "users")
    spark.range(400_000).selectExpr("cast(id AS int) AS age").coalesce(3).write.json(path)
    lines = read_users_jsonl(spark, path)
    assert tuple(lines.selectExpr("count(DISTINCT line_no)", "min(line_no)", "max(line_no)").first()) == (400_000, 1, 400_000)
    assert lines.selectExpr("line_no - age AS gap").distinct().count() == 1
