"""Readers, writers and the jobs that write reports.  File contents are made
up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from orchard.plans import jobs
from tests.compare import assert_same_rows
from orchard.sources.files import read_products_csv, read_sales_csv, read_users_jsonl
from orchard.sources.tables import USER_RECORDS_SCHEMA


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_users_jsonl_strict_and_lenient(spark, out_dir):
    path = _write(os.path.join(out_dir, "users.jsonl"), '{"age": 1}\n{broken\n{"age": 3}\n')
    with pytest.raises(Exception):
        read_users_jsonl(spark, path).collect()
    ages = [r.age for r in read_users_jsonl(spark, path, strict=False).orderBy("line_no").collect()]
    assert ages == [1, 3]


def test_users_jsonl_keeps_order_across_files(spark, out_dir):
    folder = os.path.join(out_dir, "many")
    os.makedirs(folder)
    for i in range(3):
        _write(os.path.join(folder, f"part-{i}.jsonl"), "".join(f'{{"age": {i * 10 + j}}}\n' for j in range(5)))
    ages = [r.age for r in read_users_jsonl(spark, folder).orderBy("line_no").collect()]
    assert ages == sorted(ages) and len(ages) == 15


def test_products_csv_quotes_and_header(spark, out_dir):
    path = _write(os.path.join(out_dir, "products.csv"), 'product_id,product_name\n1,Plain\n2,"Salt, Lime"\n')
    rows = read_products_csv(spark, path, header=True).orderBy("product_id").collect()
    assert [(r.product_id, r.product_name) for r in rows] == [(1, "Plain"), (2, "Salt, Lime")]


def test_sales_csv_is_text(spark, out_dir):
    path = _write(os.path.join(out_dir, "sales.csv"), "1,2024-01-01,1.005,2\nN/A,01/02/2024,$4.50,two\n")
    rows = read_sales_csv(spark, path).collect()
    assert rows[1].product_id == "N/A" and rows[1].quantity == "two"
    assert rows[0].file_name.endswith("sales.csv")


def test_run_all_reports(spark, data_root, out_dir):
    tables_dir = os.path.join(data_root, "sf0.001")
    counts = {r.report: r.rows for r in jobs.run_all_reports(spark, tables_dir, os.path.join(out_dir, "all")).collect()}
    users = spark.read.parquet(os.path.join(tables_dir, "user_records.parquet")).count()
    assert list(counts) == list(jobs.REPORT_ORDER) or set(counts) == set(jobs.REPORT_ORDER)
    assert counts["user_profiles"] == users
    assert counts["user_summary"] == 1 and counts["top_products"] == 3
    summary = spark.read.json(os.path.join(out_dir, "all", "user_summary"))
    assert set(summary.columns) == {"total_post_count", "most_common_word_overall", "account_balance", "age", "favorite_fruit"}
    # The sales reports refuse to overwrite an earlier run.
    with pytest.raises(AnalysisException):
        jobs.run_all_reports(spark, tables_dir, os.path.join(out_dir, "all"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reports_of_a_whole_run_equal_those_written_alone(spark, data_root, out_dir, tables):
    tables_dir, whole = os.path.join(data_root, tables), os.path.join(out_dir, "whole")
    jobs.run_all_reports(spark, tables_dir, whole)
    alone = {
        "user_summary": jobs.export_user_summary,
        "top_products": jobs.export_top_products,
        "top_product_report": jobs.export_top_product_report,
    }
    for name, export in alone.items():
        export(spark, tables_dir, os.path.join(out_dir, name))
        lines = [sorted(r.value for r in spark.read.text(os.path.join(d, name)).collect()) for d in (whole, out_dir)]
        assert lines[0] == lines[1] != []


def test_empty_user_file_stops_the_run(spark, out_dir):
    empty = os.path.join(out_dir, "empty_tables")
    spark.createDataFrame([], USER_RECORDS_SCHEMA).write.parquet(os.path.join(empty, "user_records.parquet"))
    with pytest.raises(ValueError, match="no rows"):
        jobs.run_all_reports(spark, empty, os.path.join(out_dir, "nothing"))
    assert not os.path.exists(os.path.join(out_dir, "nothing", "top_products"))


def test_export_jobs_round_trip(spark, data_root, out_dir):
    tables_dir = os.path.join(data_root, "sf0.001")
    profiles = jobs.export_user_profiles(spark, tables_dir, os.path.join(out_dir, "p"))
    direct = spark.read.parquet(os.path.join(tables_dir, "user_records.parquet")).count()
    assert profiles.count() == direct
    summary = jobs.export_user_summary(spark, tables_dir, os.path.join(out_dir, "s")).collect()
    assert len(summary) == 1 and summary[0].total_post_count > 0
    sales = jobs.export_parsed_sales(spark, tables_dir, os.path.join(out_dir, "sales"))
    quarantine = spark.read.parquet(os.path.join(out_dir, "sales", "quarantine"))
    raw = spark.read.parquet(os.path.join(tables_dir, "product_sales.parquet")).count()
    assert sales.count() + quarantine.count() == raw


def test_run_all_reports_matches_reference_sql(spark, data_root, out_dir):
    tables_dir = os.path.join(data_root, "odd")
    counts = jobs.run_all_reports(spark, tables_dir, os.path.join(out_dir, "all_odd"))
    assert_same_rows(counts, tables_dir, jobs.RUN_ALL_REPORTS_SQL)
