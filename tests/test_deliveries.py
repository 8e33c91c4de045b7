"""Delivered catalog and sales lines: splitting, strict checks, names over time.
All lines, names and dates are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orchard.functions.csv_lines import csv_fields
from orchard.operators import deliveries
from orchard.plans import sales

LINES = "file_name string, line_no long, line string"
CASES = {
    "1,Tea": ["1", "Tea"],
    '2,"Salt, Lime"': ["2", "Salt, Lime"],
    '3,"6"" loaf"': ["3", '6" loaf'],
    '4,6" loaf': ["4", '6" loaf'],
    '5,"open': None,
    '6,"a"b': None,
    '"7","","x"': ["7", "", "x"],
    ",": ["", ""],
    "": [""],
    "﻿8,Oil\r": ["8", "Oil"],
    '9,""""': ["9", '"'],
    "10,é ½ ": ["10", "é ½ "],
}


def test_fields_of_odd_lines(spark):
    rows = spark.createDataFrame([(c,) for c in CASES], "line string").select("line", csv_fields("line").alias("f")).collect()
    assert {r.line: r.f for r in rows} == CASES


def _fields_by_hand(line: str) -> list[str] | None:
    fields, rest = [], line
    while True:
        if rest.startswith('"'):
            text, i = "", 1
            while i < len(rest) and (rest[i] != '"' or rest[i : i + 2] == '""'):
                text, i = text + rest[i], i + (2 if rest[i] == '"' else 1)
            if i >= len(rest) or rest[i + 1 : i + 2] not in ("", ","):
                return None
            rest = rest[i + 1 :]
        else:
            text, comma, after = rest.partition(",")
            rest = comma + after
        fields.append(text)
        if not rest:
            return fields
        rest = rest[1:]


@settings(max_examples=3, deadline=None)
@given(lines=st.lists(st.text(alphabet='a1", ', max_size=12), min_size=200, max_size=300))
def test_fields_equal_a_character_loop(spark, lines):
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", csv_fields("line").alias("f")).collect()
    assert [r.f for r in rows] == [_fields_by_hand(r.line) for r in rows]


def test_one_bad_line_refuses_a_file(spark):
    rows = [("a", 1, "1,Tea"), ("a", 2, ' 2 ,"Milk, whole"'), ("b", 1, "1,Tea"), ("b", 2, "x,Oil"), ("b", 3, "3,Oil,more"), ("c", 1, "")]
    checked = deliveries.check_files(deliveries.parse_catalog_lines(spark.createDataFrame(rows, LINES)), 2)
    assert {tuple(r) for r in checked.collect()} == {("a", 2, 0, None, True), ("b", 3, 2, 2, False), ("c", 1, 1, 1, False)}


def test_names_over_time(spark):
    day = lambda d: dt.datetime(2024, 1, d, 12)  # noon in the session's UTC
    rows = [("f1", 1, "1,Tea"), ("f1", 2, "1,Green Tea"), ("f2", 1, "1,Green Tea"), ("f3", 1, "1,Tea"), ("f4", 1, "1,Lost")]
    files = spark.createDataFrame([("f1", day(2)), ("f2", day(3)), ("f3", day(5))], "file_name string, delivered_at timestamp")
    history = deliveries.name_history(deliveries.parse_catalog_lines(spark.createDataFrame(rows, LINES)), files)
    assert {tuple(r) for r in history.collect()} == {(1, "Green Tea", day(2), day(5)), (1, "Tea", day(5), None)}
    sold = [(1, dt.date(2024, 1, d), 2, 1) for d in (1, 2, 4, 5, 9)] + [(7, dt.date(2024, 1, 1), 1, 1)]
    sold = spark.createDataFrame(sold, "product_id long, sale_date date, sale_price int, quantity int")
    named = deliveries.revenue_by_name_at_sale(sold, history).collect()
    assert {(r.product_id, r.product_name, int(r.revenue), r.lines) for r in named} == {
        (1, None, 2, 1), (1, "Green Tea", 4, 2), (1, "Tea", 4, 2), (7, None, 1, 1)
    }


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_month_before(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    rows = sales.product_demand_forecast(spark, tables_dir).toPandas()
    path = os.path.join(tables_dir, "product_sales.parquet")
    valid = sales.VALID_SALES_SQL.replace("FROM product_sales", f"FROM '{path}'")
    units = duckdb.sql(f"""
        WITH v AS ({valid}), last AS (SELECT max(sale_date) AS d FROM v)
        SELECT product_id, coalesce(sum(quantity) FILTER (sale_date > d - 28), 0)::BIGINT AS test,
               coalesce(sum(quantity) FILTER (sale_date <= d - 28 AND sale_date > d - 56), 0)::BIGINT AS month_before
        FROM v, last GROUP BY product_id HAVING min(sale_date) <= any_value(d) - 28""").df()
    both = rows.merge(units, on="product_id", how="outer")
    assert len(both) == len(rows) == len(units) and (both.test_units == both.test).all()
    assert rows.next_forecast.notna().all() and rows.next_forecast.sum() > 0
    assert (both.test_forecast - both.test).abs().sum() < (both.month_before - both.test).abs().sum()
