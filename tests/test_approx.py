"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orchard.operators import revenue
from orchard.operators import users as U
from orchard.operators import words as W
from orchard.plans import sales, users
from orchard.sources import tables


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_words_within_two_percent(spark, tables_dir):
    est = users.approx_distinct_words(spark, tables_dir).collect()[0].distinct_words
    exact = W.tokenize(tables.user_records(spark, tables_dir)).select("word").distinct().count()
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters(spark, tables_dir):
    got = {r.word: r.n_estimate for r in users.approx_corpus_top_words(spark, tables_dir).collect()}
    tokens = W.tokenize(tables.user_records(spark, tables_dir))
    n = tokens.count()
    exact = {r.word: r.n for r in tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    for word, count in exact.items():
        if count >= 0.001 * n:
            assert word in got
        if count < 0.0005 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0001 * n


def _rank_ok(values, q, v, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return below <= q + tol and at_or_below >= q - tol


def test_age_quantiles(spark, tables_dir):
    ages = [r.age for r in tables.user_records(spark, tables_dir).where("age is not null").collect()]
    rows = users.approx_age_quantiles(spark, tables_dir).orderBy("q").collect()
    assert [r.q for r in rows] == users.AGE_QUANTILES
    assert all(_rank_ok(ages, r.q, r.age) for r in rows)
    assert [r.age for r in rows] == sorted(r.age for r in rows)


def test_balance_quantiles(spark, tables_dir):
    vals = [float(r.bal) for r in U.facts(tables.user_records(spark, tables_dir)).where("bal is not null").collect()]
    rows = users.approx_balance_quantiles(spark, tables_dir).orderBy("q").collect()
    assert all(_rank_ok(vals, r.q, r.balance) for r in rows)


def test_distinct_products_per_day_within_five_percent(spark, tables_dir):
    est = {r.sale_date: r.products for r in sales.approx_distinct_products_per_day(spark, tables_dir).collect()}
    valid = revenue.valid_sales(tables.product_sales(spark, tables_dir), keep=())
    exact = {r.sale_date: r.n for r in valid.groupBy("sale_date").agg(F.count_distinct("product_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_balance_quartiles_by_cohort(spark, tables_dir):
    users_df = tables.user_records(spark, tables_dir)
    flags = U.cohort_flags(users_df).where("balance is not null").collect()
    members = {
        "active_users": [r.balance for r in flags if r.is_active],
        "apple_lovers": [r.balance for r in flags if r.apple_lover],
        "strawberry_lovers": [r.balance for r in flags if r.strawberry_lover],
    }
    rows = {r.cohort: r for r in users.balance_quartiles_by_cohort(spark, tables_dir).collect()}
    assert set(rows) == set(members)
    for cohort, vals in members.items():
        row = rows[cohort]
        assert row.users == len(vals)
        assert _rank_ok(vals, 0.25, row.q1) and _rank_ok(vals, 0.5, row.median) and _rank_ok(vals, 0.75, row.q3)
