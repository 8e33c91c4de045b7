"""Reports on a few rows whose answers were worked out by hand.  All names,
texts and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from orchard.plans import sales, users
from orchard.sources.files import read_users_jsonl
from orchard.sources.tables import PRODUCT_SALES_SCHEMA, PRODUCTS_SCHEMA
from tests.test_golden import PRODUCTS, SALES, USERS_JSONL, sales_rows

JAN, FEB = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
LANDED = dt.datetime(2020, 1, 6)
LINES = [*SALES, ("2", "2020-02-01", "1.00", "3"), ("9", "2020-01-01", "5.00", "1"), ("x", "2020-01-01", "1.00", "1")]


def _day(d: int) -> dt.date:
    return dt.date(2020, 1, d)


def _money(text: str) -> Decimal:
    return Decimal(text).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def tables_dir(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "hand-worked")
    catalog = [*PRODUCTS, (4, "Still Water"), (4, "Plain Water")]
    lines = folder + ".jsonl"
    with open(lines, "w", encoding="utf-8") as f:
        f.write(USERS_JSONL + 2 * USERS_JSONL.splitlines(keepends=True)[0] + '{"balance":"12 pounds","favoriteFruit":"Apple"}\n')
    tables = {
        "product_sales": spark.createDataFrame(sales_rows(LINES, LANDED), PRODUCT_SALES_SCHEMA),
        "products": spark.createDataFrame(catalog, PRODUCTS_SCHEMA),
        "user_records": read_users_jsonl(spark, lines),
    }
    for name, rows in tables.items():
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


EXPECTED = {
    sales.daily_revenue: {
        (_day(1), _money("65"), 10, 4, 3), (_day(2), _money("99.97"), 4, 2, 2), (_day(3), _money("70"), 28, 1, 1),
        (_day(4), _money("19.99"), 1, 1, 1), (_day(5), _money("75"), 1, 1, 1), (FEB, _money("3"), 3, 1, 1),
    },
    sales.monthly_revenue_by_product: {
        (1, JAN, _money("90"), 6), (2, JAN, _money("80"), 32), (2, FEB, _money("3"), 3),
        (3, JAN, _money("79.96"), 4), (4, JAN, _money("75"), 1), (9, JAN, _money("5"), 1),
    },
    sales.monthly_top_products: {
        (JAN, 1, 1, _money("90")), (JAN, 2, 2, _money("80")), (JAN, 3, 3, _money("79.96")), (FEB, 1, 2, _money("3")),
    },
    sales.monthly_revenue_change: {
        (1, JAN, _money("90"), None, _money("90")), (2, JAN, _money("80"), None, _money("80")),
        (2, FEB, _money("3"), _money("80"), _money("-77")), (3, JAN, _money("79.96"), None, _money("79.96")),
        (4, JAN, _money("75"), None, _money("75")), (9, JAN, _money("5"), None, _money("5")),
    },
    sales.unsold_products: {(5,)},
    sales.sales_of_unknown_products: {(9, 1, _money("5"))},
    sales.duplicate_product_ids: {(4, 3, 2)},
    sales.sales_load_audit: {("sales.csv", LANDED, 11, 10, 1, _money("332.96"))},
    sales.late_arrival_profile: {(JAN, 10, 1, 1, 8, 0)},
    users.fruit_value_counts: {("apple", 5, 1), ("strawberry", 2, 3), ("banana", 1, 4), ("Apple", 1, 9)},
    users.top_words_by_fruit: {("apple", "b", 6), ("apple", "a", 6), ("apple", "z", 6), ("strawberry", "a", 2),
                               ("strawberry", "c", 2), ("banana", "a", 1), ("banana", "c", 1)},
    users.user_word_diversity: {(1, 5, 3, 0.6), (2, 6, 1, 1 / 6), (3, 4, 3, 0.75), (4, 2, 2, 1.0), (5, 3, 2, 2 / 3),
                                (6, 1, 1, 1.0), (7, 5, 3, 0.6), (8, 5, 3, 0.6)},
    users.repeated_user_records: {(1, 3, (7, 8))},
    users.balance_by_fruit: {("apple", 5, 3101.0, 620.2, 3), ("strawberry", 2, 6000.0, 3000.0, 1), ("banana", 1, 100.0, 100.0, 1),
                             ("Apple", 1, 0.0, None, 0)},
    users.balance_parse_failures: {(9, "12 pounds")},
    users.name_initial_counts: {("J", 4), ("j", 1), ("M", 1), ("A", 1), ("K", 1), (None, 1)},
    users.fruit_counts_by_age: {(30, "apple", 3, 1), (20, "apple", 1, 2), (20, "strawberry", 1, 3), (40, "banana", 1, 4),
                                (56, "strawberry", 1, 5), (56, "apple", 1, 6), (None, "Apple", 1, 9)},
    users.fruit_preference_by_age_band: {(30, "apple", 3, 1.0), (20, "apple", 1, 0.5), (20, "strawberry", 1, 0.5), (40, "banana", 1, 1.0),
                                         (50, "strawberry", 1, 0.5), (50, "apple", 1, 0.5), (None, "Apple", 1, 1.0)},
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_report(spark, tables_dir, report):
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in report(spark, tables_dir).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == EXPECTED[report]


def test_lines_that_landed_late(spark, tables_dir):
    # All landed on 6 January: the sale of the 5th is in time, that of February is dated ahead.
    late = {(r.line_no, r.sale_date) for r in sales.late_sales_rows(spark, tables_dir).collect()}
    assert late == {(1, _day(1)), (2, _day(1)), (3, _day(2)), (4, _day(1)), (5, _day(3)), (6, _day(2)), (7, _day(4)), (10, _day(1))}


def test_redelivered_lines_count_once(spark, tables_dir, out_dir):
    again = sales_rows(LINES, LANDED + dt.timedelta(days=2))
    both = spark.createDataFrame(sales_rows(LINES, LANDED) + again, PRODUCT_SALES_SCHEMA)
    both.write.parquet(os.path.join(out_dir, "product_sales.parquet"))
    once = sales.revenue_by_product(spark, tables_dir).collect()
    assert set(sales.deduplicated_revenue_by_product(spark, out_dir).collect()) == set(once)
    grown = sales.monthly_revenue_restatements(spark, out_dir).collect()
    assert {tuple(r) for r in grown} == {(JAN, JAN, 9, _money("329.96"), _money("329.96")), (FEB, JAN, 1, _money("3"), _money("3"))}
