"""Distinct products over days, the leaders' lines, sorted ages and user files."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from orchard.operators import distinct_sets, revenue
from orchard.operators.quantiles import counting_sort
from orchard.plans import jobs, sales
from orchard.sources import files


def test_stored_bitmaps_count_any_range_of_days(spark, out_dir):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [(p, day(n)) for n in range(20) for p in {n % 3, 100_000 + n // 2, -5, 10**15 + n % 2}] * 2
    sold = spark.createDataFrame(rows, "product_id long, sale_date date")
    distinct_sets.daily_sets(sold).write.parquet(f"{out_dir}/sets")
    stored = spark.read.parquet(f"{out_dir}/sets")
    rolling = {r.sale_date: r for r in distinct_sets.rolling_products(sold, (1, 7, 28)).collect()}
    for first, last in [(0, 0), (3, 9), (0, 19), (25, 30)]:
        want = len({p for p, d in rows if day(first) <= d <= day(last)})
        assert distinct_sets.distinct_products(stored, day(first), day(last)).first().products == want
    for n, r in ((k, rolling[day(k)]) for k in range(20)):
        assert [r.products_1, r.products_7, r.products_28] == [len({p for p, d in rows if day(n - w) < d <= day(n)}) for w in (1, 7, 28)]


def test_totals_of_a_bucketed_table_need_no_shuffle(spark, data_root):
    tables_dir, name = os.path.join(data_root, "sf0.001"), f"sales_{uuid.uuid4().hex}"
    stored = jobs.save_sales_by_product(spark, tables_dir, name, buckets=4)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan(revenue.revenue_by_product(stored))
    found = revenue.sales_of_top_products(stored)
    assert "hashpartitioning" not in plan(found)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, sales.sales_of_top_products(spark, tables_dir).collect()))
    spark.sql(f"DROP TABLE {name}")


def test_ages_in_order(spark):
    ages = [30] * 50 + [0, 7, 7, None, 150]
    rows = spark.createDataFrame([(a,) for a in ages], "age int")
    got = sorted(map(tuple, counting_sort(rows, "age", run=8).collect()))
    assert got == list(enumerate(sorted(a for a in ages if a is not None)))
    assert counting_sort(rows.where("age IS NULL"), "age").collect() == []


def test_no_user_is_lost_when_files_are_cut_anew(spark, out_dir):
    """Between two reads of the same file Spark may cut it differently."""
    path = os.path.join(out_dir, "users.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.writelines(json.dumps({"age": k % 90, "balance": f"${k}.00", "posts": [{"post": "word " * 30}]}) + "\n" for k in range(3000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        users = files.read_users_jsonl(spark, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "17k")
        rows = users.orderBy("line_no").select("line_no", F.col("balance")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.line_no, r.balance) for r in rows] == [(k + 1, f"${k}.00") for k in range(3000)]
