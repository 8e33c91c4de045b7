"""What a task holds must not grow with all the words or lines that it reads."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest

from orchard.operators import revenue
from orchard.operators import users as U
from orchard.operators import words as W
from orchard.plans import jobs, sales, users
from orchard.sources import tables

USERS = "line_no long, name struct<first:string,last:string>, posts array<struct<post:string>>, age int, isActive boolean, favoriteFruit string, balance string"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def small(spark, out_dir):
    rows = [
        (1, ("A", "B"), [("b a b",), (None,), (" a  c ",)], 30, True, "apple", "$1.00"),
        (2, ("C", "D"), [("",)], 40, False, "pear", "$2.00"),
        (3, None, None, None, None, None, None),
        (4, ("E", "F"), [("x y x",)], 50, True, "apple", "$3.00"),
        (4, ("E", "F"), [("y",), ("x",)], 50, True, "apple", "$3.00"),
    ]
    spark.createDataFrame(rows, USERS).write.parquet(f"{out_dir}/user_records.parquet")
    return out_dir


def test_words_counted_within_rows_match_single_occurrences(spark, small):
    parted = W.by_user(spark.read.parquet(f"{small}/user_records.parquet"))
    counted, single = W.counted_by_user(parted), W.user_word_counts(W.tokenize(parted))
    assert sorted(W.word_counts_of(counted).collect()) == sorted(single.collect())
    assert sorted(W.top_words_of(counted).collect()) == sorted(W.user_top_words(single).collect())
    lists = {r.line_no: r.most_common_word_in_posts for r in W.top_word_lists(counted).collect()}
    assert lists == {1: ["b", "a"], 4: ["x"]}


def _reports(spark, tables_dir):
    """What a run of all reports works out from the users."""
    records = tables.user_records(spark, tables_dir)
    return U.user_summary(records, built=U.profiles(records))


QUERIES = {
    "user_profiles": users.user_profiles,
    "user_word_diversity": users.user_word_diversity,
    "user_summary_as_coded": users.user_summary_as_coded,
    "corpus_word_counts": users.corpus_word_counts,
    "user_word_counts": users.user_word_counts,
    "user_summary": users.user_summary,
    "user_top_words": users.user_top_words,
    "run_all_reports": _reports,
}


@pytest.mark.parametrize("name", QUERIES)
def test_words_are_counted_within_each_users_row(spark, small, name):
    # Grouping by user and word would hold every word of a task's users at once.
    assert not re.search(r"Aggregate \[line_no#\d+L?, word#", _plan(QUERIES[name](spark, small)))


def test_mode_of_top_words_starts_from_counted_users(spark, small, monkeypatch):
    # Its tie numbers come from a stored table, which hides the steps before from the plan.
    monkeypatch.delattr(W, "user_word_counts")
    found = users.mode_of_user_top_words(spark, small).collect()
    assert [(r.word, r.users, r.tie_rank) for r in found] == [("b", 1, 1), ("a", 1, 2), ("x", 1, 3)]


@pytest.fixture()
def lines(spark, out_dir):
    at = datetime(2024, 1, 2, tzinfo=timezone.utc)
    rows = [("7", "2024-01-01", "2.50", "2", "a.csv", 1, at), ("7", "2024-01-01", "2.50", "2", "a.csv", 1, at), ("7", "2023-11-01", "x", "1", "a.csv", 2, at)]
    spark.createDataFrame(rows, tables.PRODUCT_SALES_SCHEMA).write.parquet(f"{out_dir}/product_sales.parquet")
    return out_dir


@pytest.mark.parametrize("query", [sales.dedupe_redelivered_sales, sales.deduplicated_revenue_by_product])
def test_lines_are_dealt_out_before_copies_are_sorted(spark, lines, query):
    # A task would otherwise sort all lines of the file that it reads.
    key = r"\[file_name#\d+, line_no#\d+\]"
    assert re.search(rf"Aggregate {key}.*\n[\s:|]*\+- RepartitionByExpression {key}", _plan(query(spark, lines)))


def test_forecast_keeps_one_row_per_product(spark, lines):
    # Not one for each day on which a product sold.
    keys = re.findall(r"Aggregate \[(product_id[^\]]*)\]", _plan(sales.product_demand_forecast(spark, lines)))
    assert keys and all("," not in k for k in keys)


@pytest.fixture()
def shop(spark, small):
    """``small`` with two days of sales of six products."""
    at = datetime(2024, 1, 2, tzinfo=timezone.utc)
    rows = [(str(p), f"2024-01-0{d}", f"{p}.00", str(d), "a.csv", 10 * p + d, at) for p in range(1, 7) for d in (1, 2)]
    spark.createDataFrame(rows, tables.PRODUCT_SALES_SCHEMA).write.parquet(f"{small}/product_sales.parquet")
    spark.createDataFrame([(p, f"P{p}") for p in range(1, 7)], "product_id long, product_name string").write.parquet(f"{small}/products.parquet")
    return small


def test_whole_run_builds_each_profile_once(spark, shop, monkeypatch):
    # Users with the same line, without posts and without any value included.
    built, profiles = spark.sparkContext.accumulator(0), U.profiles
    stored = spark.sparkContext._jsc.getPersistentRDDs
    before = set(stored())

    def counted(batches):
        for batch in batches:
            built.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(U, "profiles", lambda users: profiles(users).mapInArrow(counted, profiles(users).schema))
    jobs.run_all_reports(spark, shop, f"{shop}/out").collect()
    assert built.value == 5
    found = spark.read.json(f"{shop}/out/user_profiles").collect()
    assert sorted((r.line_no, r.full_name or "", r.post_count, *r.most_common_word_in_posts) for r in found) == [
        (1, "A B", 3, "b", "a"), (2, "C D", 1), (3, "", 0), (4, "E F", 1, "x"), (4, "E F", 2, "x"),
    ]
    assert set(stored()) <= before


def test_whole_run_sums_only_leaders_by_day(spark, shop, monkeypatch):
    summed, by_day = [], revenue.revenue_by_product_day
    monkeypatch.setattr(revenue, "revenue_by_product_day", lambda df: summed.append(df) or by_day(df))
    jobs.run_all_reports(spark, shop, f"{shop}/out").collect()
    assert [sorted(r.product_id for r in df.select("product_id").distinct().collect()) for df in summed] == [[4, 5, 6]]
    found = spark.read.json(f"{shop}/out/top_product_report").collect()
    assert sorted((r.product_id, r.product_name, float(r.cumulative_revenue_amount), r.most_revenue_date) for r in found) == [
        (p, f"P{p}", 3.0 * p, "2024-01-02") for p in (4, 5, 6)
    ]
