"""Odd inputs: dirty text, nulls, empty groups and ties.  All rows are made
up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orchard.functions.money import balance_value
from orchard.functions.text import words
from orchard.operators import dedupe, feed, revenue
from orchard.operators import users as U
from orchard.operators import words as W
from orchard.sources.tables import (
    PRODUCT_SALES_SCHEMA,
    PRODUCTS_SCHEMA,
    USER_FEED_LINES_SCHEMA,
    USER_RECORDS_SCHEMA,
)

T0 = dt.datetime(2024, 3, 1, 5, 0)


def one(spark, text, expr):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).collect()[0].v


@pytest.mark.parametrize(
    "text,value",
    [
        ("$1,234.56", Decimal("1234.56")),
        ("$-994.28", Decimal("-994.28")),
        ("$1234.50", Decimal("1234.50")),
        ("$ 12.00", Decimal("12.00")),
        ("  $7.00 ", Decimal("7.00")),
        ("-$5.00", None),
        ("2,787.78", None),
        ("123.45", None),
        ("", None),
        ("$", None),
        ("$1.2.3", None),
        (None, None),
    ],
)
def test_balance_value(spark, text, value):
    got = one(spark, text, balance_value)
    assert (got is None and value is None) or Decimal(got) == value


@pytest.mark.parametrize(
    "text,expected",
    [
        ("a  b\tc\nd", ["a", "b", "c", "d"]),
        ("  padded  ", ["padded"]),
        ("", []),
        ("   \t ", []),
        ("x\u00a0y\u2003z\u3000w", ["x", "y", "z", "w"]),
        ("zero\u200bwidth", ["zero\u200bwidth"]),
        ("The the, THE!", ["The", "the,", "THE!"]),
        ("emoji 👍 end", ["emoji", "👍", "end"]),
    ],
)
def test_words_match_python_split(spark, text, expected):
    assert one(spark, text, words) == expected == text.split()


def _users(spark, rows):
    return spark.createDataFrame(rows, USER_RECORDS_SCHEMA)


def test_profiles_without_words_or_names(spark):
    rows = [
        (1, {"first": "Al", "last": None}, None, 30, True, "apple", "$1.00"),
        (2, None, [], None, None, None, None),
        (3, {"first": "Bo", "last": "X"}, [{"post": "   "}, {"post": None}, {"post": ""}], 5, False, "kiwi", "-$5.00"),
        (4, {"first": "Cy", "last": "Y"}, [{"post": "b a"}, {"post": "a b c"}], 7, True, "kiwi", "$0.50"),
    ]
    got = {r.line_no: r for r in U.profiles(_users(spark, rows)).collect()}
    assert got[1].full_name is None and got[1].post_count == 0 and got[1].most_common_word_in_posts == []
    assert got[2].post_count == 0 and got[2].balance is None
    assert got[3].post_count == 3 and got[3].most_common_word_in_posts == [] and got[3].balance is None
    assert got[4].most_common_word_in_posts == ["b", "a"]


def test_summary_on_empty_cohorts(spark):
    rows = [(1, {"first": "A", "last": "B"}, [], 20, False, "apple", "$1.00"), (2, {"first": "C", "last": "D"}, [], 30, False, "apple", "$3.00")]
    s = U.user_summary(_users(spark, rows), "documented").collect()[0]
    assert s.active_user_mean is None and s.strawberry_lovers_mean is None
    assert s.fruit_active_users == [] and s.most_common_word_overall == []
    assert s.youngest_age_hating_apples is None and s.age_median == 25.0
    assert s.fruit_median_age == []
    c = U.user_summary(_users(spark, rows), "as_coded").collect()[0]
    assert c.fruit_active_users is None and c.strawberry_lovers_mean == 0.0
    assert c.youngest_age_hating_apples is None


def test_fruit_compares_exactly(spark):
    rows = [
        (1, None, [], 20, True, "Apple", "$1.00"),
        (2, None, [], 20, True, " apple", "$1.00"),
        (3, None, [], 21, True, "apple", "$1.00"),
    ]
    no_apples = [r.age for r in U.ages_without_apple_lovers(_users(spark, rows)).collect()]
    assert no_apples == [20]


def _raw_sales(spark, rows):
    return spark.createDataFrame(
        [(*r, "f.csv", i + 1, T0) for i, r in enumerate(rows)], PRODUCT_SALES_SCHEMA
    )


def test_sales_parsing_rules(spark):
    rows = [
        ("1", "2024-02-28", "1.005", "2"),
        (" 1", "2024-02-28", " 7.25", " 3"),
        ("product_id", "sale_date", "sale_price", "quantity"),
        ("N/A", "2024-02-28", "1.00", "1"),
        ("100000.0", "2024-02-28", "1.00", "1"),
        ("1", "02/28/2024", "1.00", "1"),
        ("1", "2024-02-30", "1.00", "1"),
        ("1", "2025-13-01", "1.00", "1"),
        ("1", "2024-02-28", "$4.50", "1"),
        ("1", "2024-02-28", "4,50", "1"),
        ("1", "2024-02-28", "1.00", "1.5"),
        ("1", "2024-02-28", "1.00", "two"),
        ("1", "2024-02-28", None, None),
        ("", "", "", ""),
        ("2", "2024-02-28", "-3.00", "-1"),
    ]
    raw = _raw_sales(spark, rows)
    valid = {r.line_no: r for r in revenue.valid_sales(raw).collect()}
    assert set(valid) == {1, 2, 15}
    assert valid[1].sale_price == Decimal("1.01")
    assert (valid[2].product_id, valid[2].sale_price, valid[2].quantity) == (1, Decimal("7.25"), 3)
    reasons = {r.line_no: r.reason for r in revenue.quarantined_sales(raw).collect()}
    assert reasons == {
        3: "product_id", 4: "product_id", 5: "product_id", 6: "sale_date", 7: "sale_date",
        8: "sale_date", 9: "sale_price", 10: "sale_price", 11: "quantity", 12: "quantity",
        13: "sale_price", 14: "product_id",
    }
    assert raw.count() == len(valid) + len(reasons)


def test_ties_go_to_lower_id_and_earlier_date(spark):
    rows = [
        ("5", "2024-01-02", "10.00", "1"),
        ("5", "2024-01-01", "10.00", "1"),
        ("3", "2024-01-01", "20.00", "1"),
        ("4", "2024-01-01", "20.00", "1"),
        ("9", "2024-01-01", "1.00", "1"),
    ]
    sales = revenue.valid_sales(_raw_sales(spark, rows))
    top = [(r.rank, r.product_id) for r in revenue.top_products(sales, 3).orderBy("rank").collect()]
    assert top == [(1, 3), (2, 4), (3, 5)]
    best = {r.product_id: r.best_date for r in revenue.best_day_per_product(sales).collect()}
    assert best[5] == dt.date(2024, 1, 1)


def test_report_rows_follow_catalog(spark):
    sales = revenue.valid_sales(_raw_sales(spark, [("1", "2024-01-01", "9.00", "1"), ("2", "2024-01-01", "8.00", "1"), ("3", "2024-01-01", "7.00", "1"), ("4", "2024-01-01", "1.00", "1")]))
    catalog = spark.createDataFrame([(1, "one"), (1, "uno"), (3, "three"), (4, "four")], PRODUCTS_SCHEMA)
    got = sorted((r.product_id, r.product_name) for r in revenue.top_product_report(sales, catalog).collect())
    assert got == [(1, "one"), (1, "uno"), (3, "three")]


def test_first_delivery_wins(spark):
    early, late = T0, T0 + dt.timedelta(days=2)
    rows = [
        ("1", "2024-01-01", "1.00", "1", "a.csv", 1, early),
        ("1", "2024-01-01", "1.00", "1", "a.csv", 1, early),
        ("1", "2024-01-01", "1.00", "1", "a.csv", 1, late),
        ("2", "2024-01-01", "1.00", "1", "a.csv", 2, late),
    ]
    out = dedupe.first_delivery_lines(spark.createDataFrame(rows, PRODUCT_SALES_SCHEMA)).collect()
    assert sorted((r.line_no, r.landed_at) for r in out) == [(1, early), (2, late)]


FEED = [
    ("\ufeff{\"name\":{\"first\":\"A\",\"last\":\"B\"},\"age\":31}", True),
    ("  {\"age\":\"31\",\"isActive\":\"yes\",\"posts\":\"none\",\"favoriteFruit\":\"kiwi\"}\r", True),
    ("{\"IsActive\":true,\"unused\":1,\"tags\":[]}", True),
    ("{\"posts\":[{\"post\":\"x\"},{\"nope\":1},{\"post\":7}]}", True),
    ("{\"balance\":12,\"favoriteFruit\":{\"a\":1},\"name\":{\"first\":3,\"last\":\"Z\"}}", True),
    ("", False),
    ("   ", False),
    ("{'age': 5}", False),
    ("{\"age\":5} trailing", False),
    ("{\"age\":5}{\"age\":6}", False),
    ("{\"age\":5", False),
    ("[{\"age\":5}]", False),
    ("\"text\"", False),
]


def test_feed_acceptance_and_types(spark):
    lines = spark.createDataFrame([("f", i + 1, t) for i, (t, _) in enumerate(FEED)], USER_FEED_LINES_SCHEMA)
    parsed = {r.line_no: r for r in feed.parse_user_feed(lines).collect()}
    rejected = {r.line_no for r in feed.user_feed_quarantine(lines).collect()}
    assert set(parsed) == {i + 1 for i, (_, ok) in enumerate(FEED) if ok}
    assert rejected == {i + 1 for i, (_, ok) in enumerate(FEED) if not ok}
    assert parsed[1].name.first == "A" and parsed[1].age == 31
    assert parsed[2].age is None and parsed[2].isActive is None and parsed[2].posts is None
    assert parsed[2].favoriteFruit == "kiwi"
    assert parsed[3].isActive is None
    assert [p.post for p in parsed[4].posts] == ["x", None, None]
    assert parsed[5].balance is None and parsed[5].favoriteFruit is None
    assert parsed[5].name.first is None and parsed[5].name.last == "Z"


def test_types_hold_for_repeated_keys_and_mixed_lists(spark):
    rows = [
        '{"favoriteFruit":5,"balance":7,"age":1,"age":2}',
        '{"name":{"first":1,"first":"b"},"posts":[{"post":"x","post":"y"},{"post":2},null],"balance":{"a":1,"a":2}}',
        '{"posts":["a",{"post":"b"}],"favoriteFruit":"\\u00e9"}',
    ]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(rows)], USER_FEED_LINES_SCHEMA)
    a, b, c = feed.parse_user_feed(lines).orderBy("line_no").collect()
    assert (a.favoriteFruit, a.balance, a.age) == (None, None, 2)
    assert (b.name.first, b.name.last, b.balance) == ("b", None, None)
    assert [p and p.post for p in b.posts] == ["y", None, None] and b.posts[2] is None
    assert [p and p.post for p in c.posts] == [None, "b"] and c.posts[0] is None and c.favoriteFruit == "\u00e9"


def test_corpus_ties_ranked_in_input_order(spark):
    rows = [
        (5, None, [{"post": "b a"}], 1, True, "x", None),
        (2, None, [{"post": "c"}, {"post": "a b c"}], 1, True, "x", None),
    ]
    counts = W.user_word_counts(W.tokenize(W.by_user(_users(spark, rows))))
    top = W.corpus_top_words(W.corpus_word_counts(counts))
    assert [(r.word, r.tie_rank) for r in top.orderBy("tie_rank").collect()] == [("c", 1), ("a", 2), ("b", 3)]


def test_strict_sales_reading(spark):
    good = _raw_sales(spark, [("1", "2024-01-01", "1.00", "1")])
    assert revenue.require_valid_sales(good).count() == 1
    bad = _raw_sales(spark, [("1", "2024-01-01", "1.00", "1"), ("1", "2024-01-01", "1.00", "1.5")])
    with pytest.raises(ValueError, match="f.csv:2: quantity"):
        revenue.require_valid_sales(bad)


def test_global_ties_on_users_without_words(spark):
    rows = [(1, None, [], 20, True, "x", None), (2, None, None, 21, True, "x", None), (3, None, [{"post": " "}], 22, True, "x", None)]
    counts = W.user_word_counts(W.tokenize(W.by_user(_users(spark, rows))))
    assert W.corpus_top_words(W.corpus_word_counts(counts)).count() == 0
    assert W.mode_of_user_top_words(W.user_top_words(counts)).count() == 0
    assert U.user_summary(_users(spark, rows), "as_coded").collect()[0].most_common_word_overall == []
