"""Every report equals its reference SQL (run by DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from orchard.plans import deliveries, feed, sales, users
from tests.compare import assert_same_rows

HELPERS = {"VALID_SALES_SQL", "WORD_SQL_PATTERN", "BALANCE_SQL", "TOKENS_SQL"}


def _pairs():
    for module in (sales, users, feed, deliveries):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and not name.startswith("_") and name not in HELPERS:
                yield module, name[: -len("_SQL")].lower(), name


PAIRS = list(_pairs())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query,sql_name", PAIRS, ids=[p[1] for p in PAIRS])
def test_report_matches_reference_sql(spark, data_root, folder, module, query, sql_name):
    tables_dir = os.path.join(data_root, folder)
    df = getattr(module, query)(spark, tables_dir)
    assert_same_rows(df, tables_dir, getattr(module, sql_name))


@pytest.mark.parametrize(
    "query", ["user_profiles", "user_summary", "cohort_top_fruit", "mode_of_user_top_words"]
)
def test_user_reports_match_at_sf001(spark, data_root, query):
    tables_dir = os.path.join(data_root, "sf0.01")
    df = getattr(users, query)(spark, tables_dir)
    assert_same_rows(df, tables_dir, getattr(users, query.upper() + "_SQL"))


@pytest.mark.parametrize("query", ["top_product_report", "best_day_per_product", "sales_quarantine"])
def test_sales_reports_match_at_sf001(spark, data_root, query):
    tables_dir = os.path.join(data_root, "sf0.01")
    df = getattr(sales, query)(spark, tables_dir)
    assert_same_rows(df, tables_dir, getattr(sales, query.upper() + "_SQL"))
