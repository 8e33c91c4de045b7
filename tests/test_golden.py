"""Hand-checked answers on a six-user file and a five-product catalog, built
so that every difference between the documented and the as-coded readings
changes the answer.  All names and values are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from orchard.operators import revenue
from orchard.operators import users as U
from orchard.plans import jobs
from orchard.sources.files import read_products_csv, read_users_jsonl
from orchard.sources.tables import PRODUCT_SALES_SCHEMA, PRODUCTS_SCHEMA
from orchard.streaming import users as user_streams

USERS_JSONL = r"""{"name":{"first":"Jane","last":"Doe"},"age":30,"isActive":true,"favoriteFruit":"apple","balance":"$1,000.50","posts":[{"post":"b a b"},{"post":"a c"}]}
{"name":{"first":"jo","last":"Park"},"age":20,"isActive":false,"favoriteFruit":"apple","balance":"$10.00","posts":[{"post":"z z z z z z"}]}
{"name":{"first":"Max","last":"Roe"},"age":20,"isActive":true,"favoriteFruit":"strawberry","balance":"$2,500.25","posts":[{"post":"a  a\tA"},{"post":"a."}]}
{"name":{"first":"John","last":"Wu"},"age":40,"isActive":true,"favoriteFruit":"banana","balance":"$100.00","posts":[{"post":" a c\n"}]}
{"name":{"first":"Ana","last":"Li"},"age":56,"isActive":false,"favoriteFruit":"strawberry","balance":"$3,499.75","posts":[{"post":"c"},{"post":""},{"post":"b\u00a0c"}]}
{"name":{"first":"Kim","last":"Ode"},"age":56,"isActive":false,"favoriteFruit":"apple","balance":"$89.50","posts":[{"post":"d"}],"unused":1}
"""

PRODUCTS = [(1, "Alpha Tea"), (2, "Baker's Mix"), (3, "Salt & Lime (Large)"), (4, "Plain Water"), (5, "Unsold Item")]
SALES = [
    ("1", "2020-01-01", "10.00", "3"),
    ("1", "2020-01-01", "10.00", "2"),
    ("1", "2020-01-02", "40.00", "1"),
    ("2", "2020-01-01", "2.50", "4"),
    ("2", "2020-01-03", "2.50", "28"),
    ("3", "2020-01-02", "19.99", "3"),
    ("3", "2020-01-04", "19.99", "1"),
    ("4", "2020-01-05", "75.00", "1"),
]


@pytest.fixture(scope="module")
def users(spark, scratch_dir):
    path = os.path.join(scratch_dir, "golden_users.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write(USERS_JSONL)
    return read_users_jsonl(spark, path).persist()


def sales_rows(rows, landed=dt.datetime(2020, 1, 6)):
    return [(*r, "sales.csv", i + 1, landed) for i, r in enumerate(rows)]


@pytest.fixture(scope="module")
def sales(spark):
    raw = spark.createDataFrame(sales_rows(SALES), PRODUCT_SALES_SCHEMA)
    return revenue.valid_sales(raw)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA)


def test_profiles(users):
    rows = U.profiles(users).orderBy("line_no").collect()
    got = [(r.full_name, r.post_count, r.most_common_word_in_posts, r.age, r.is_active, r.favorite_fruit, r.balance) for r in rows]
    assert got == [
        ("Jane Doe", 2, ["b", "a"], 30, True, "apple", 1000.50),
        ("jo Park", 1, ["z"], 20, False, "apple", 10.00),
        ("Max Roe", 2, ["a"], 20, True, "strawberry", 2500.25),
        ("John Wu", 1, ["a", "c"], 40, True, "banana", 100.00),
        ("Ana Li", 3, ["c"], 56, False, "strawberry", 3499.75),
        ("Kim Ode", 1, ["d"], 56, False, "apple", 89.50),
    ]


def test_initial_filter(users):
    profiles = U.profiles(users)
    upper = [r.full_name for r in U.by_initial(profiles, ("J",)).orderBy("line_no").collect()]
    both = [r.full_name for r in U.by_initial(profiles, ("J", "j")).orderBy("line_no").collect()]
    assert upper == ["Jane Doe", "John Wu"]
    assert both == ["Jane Doe", "jo Park", "John Wu"]


EXPECTED_SUMMARY = {
    "documented": dict(
        total_post_count=10, most_common_word_overall=["a"], balance_total=7200.0, balance_mean=1200.0,
        active_user_mean=1200.25, strawberry_lovers_mean=3000.0, age_min=20, age_max=56, age_mean=37.0,
        age_median=35.0, age_with_most_apple_lovers=30, youngest_age_hating_apples=20,
        oldest_age_hating_apples=56, fruit_active_users=["apple", "strawberry", "banana"],
        fruit_median_age=[], fruit_acct_balance_gt_mean=["strawberry"],
    ),
    "as_coded": dict(
        total_post_count=10, most_common_word_overall=["z"], balance_total=7200.0, balance_mean=1200.0,
        active_user_mean=1200.25, strawberry_lovers_mean=6000.0, age_min=20, age_max=56, age_mean=37.0,
        age_median=40.0, age_with_most_apple_lovers=30, youngest_age_hating_apples=40,
        oldest_age_hating_apples=40, fruit_active_users="apple", fruit_median_age="banana",
        fruit_acct_balance_gt_mean="apple",
    ),
}


@pytest.mark.parametrize("semantics", ["documented", "as_coded"])
def test_summary(users, semantics):
    rows = U.user_summary(users, semantics).collect()
    assert len(rows) == 1
    assert rows[0].asDict() == EXPECTED_SUMMARY[semantics]


def test_median_as_coded_small_counts(spark):
    one = spark.createDataFrame([(1, 33)], "line_no long, age int")
    assert one.select(U.median_as_coded(one, "age").alias("m")).collect()[0].m == 33.0
    three = spark.createDataFrame([(1, 20), (2, 30), (3, 40)], "line_no long, age int")
    assert three.select(U.median_as_coded(three, "age").alias("m")).collect()[0].m == 25.0
    empty = spark.createDataFrame([(1, None)], "line_no long, age int")
    assert empty.select(U.median_as_coded(empty, "age").alias("m")).collect()[0].m is None


@pytest.mark.parametrize(
    "semantics,amounts",
    [
        ("documented", {1: Decimal("90.00"), 2: Decimal("80.00"), 3: Decimal("79.96")}),
        ("as_coded", {1: Decimal("50.00"), 2: Decimal("70.00"), 3: Decimal("59.97")}),
    ],
)
def test_top_product_report(sales, products, semantics, amounts):
    rows = revenue.top_product_report(sales, products, 3, semantics).collect()
    got = {r.product_id: (r.product_name, r.cumulative_revenue_amount, r.most_revenue_date) for r in rows}
    assert got == {
        1: ("Alpha Tea", amounts[1], dt.date(2020, 1, 1)),
        2: ("Baker's Mix", amounts[2], dt.date(2020, 1, 3)),
        3: ("Salt & Lime (Large)", amounts[3], dt.date(2020, 1, 2)),
    }


def test_top_products_ranks(sales):
    got = [(r.rank, r.product_id, r.product_total_sale) for r in revenue.top_products(sales, 3).collect()]
    assert sorted(got) == [(1, 1, Decimal("90.00")), (2, 2, Decimal("80.00")), (3, 3, Decimal("79.96"))]


def test_product_revenue_report_covers_catalog(sales, products):
    rows = {r.product_id: r for r in revenue.product_revenue_report(sales, products).collect()}
    assert rows[4].best_date == dt.date(2020, 1, 5) and rows[4].best_day_revenue == Decimal("75.00")
    assert rows[5].lifetime_revenue == Decimal("0.00") and rows[5].best_date is None


@pytest.mark.parametrize("quoted", [True, False])
def test_all_reports_from_files(spark, out_dir, quoted):
    users, products, sales = (os.path.join(out_dir, n) for n in ("users.jsonl", "products.csv", "sales.csv"))
    name = '"Baker\'s ""Best"", Mix"'
    with open(users, "w", encoding="utf-8") as f:
        f.write(USERS_JSONL)
    with open(products, "w", encoding="utf-8") as f:
        f.writelines(f"{i},{n if i != 2 or not quoted else name}\n" for i, n in PRODUCTS)
    with open(sales, "w", encoding="utf-8") as f:
        f.writelines(",".join(row) + "\n" for row in SALES)
    out = os.path.join(out_dir, "reports")
    counts = jobs.run_reports_from_files(spark, users, products, sales, out, quoted)
    assert {r.report: r.rows for r in counts.collect()} == dict(zip(jobs.REPORT_ORDER, (6, 2, 1, 3, 3)))
    summary = jobs.sinks.read_json_records(spark, os.path.join(out, "user_summary"), jobs._summary_schema("documented"))
    assert jobs.sinks.flatten_summary(summary).first().asDict() == EXPECTED_SUMMARY["documented"]
    report = {r.product_id: r.product_name for r in spark.read.json(os.path.join(out, "top_product_report")).collect()}
    assert report == {1: "Alpha Tea", 2: 'Baker\'s "Best", Mix' if quoted else "Baker's Mix", 3: "Salt & Lime (Large)"}

    with open(sales, "a", encoding="utf-8") as f:
        f.write("1,2020-13-01,1.00,1\n")
    with pytest.raises(ValueError, match="sale_date does not parse"):
        jobs.run_reports_from_files(spark, users, products, sales, os.path.join(out_dir, "second"), quoted)


def test_plain_catalog_keeps_quotes(spark, out_dir):
    path = os.path.join(out_dir, "products.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('1,"Tea"\n2,6" loaf\n')
    assert {r.product_name for r in read_products_csv(spark, path, quoted=False).collect()} == {'"Tea"', '6" loaf'}


def test_reports_from_delivered_lines(spark, out_dir):
    lines = {
        "user_feed_lines": [("u1", i + 1, x) for i, x in enumerate(USERS_JSONL.splitlines())] + [("u2", 1, "{broken")],
        "catalog_file_lines": [("c", i, f'{i},"{n}"') for i, n in PRODUCTS] + [("c", 6, "no id")],
        "sales_file_lines": [("s", i + 1, ",".join(x)) for i, x in enumerate(SALES)] + [("s", 90 + i, "1,2,3") for i in range(2)],
    }
    tables_dir = os.path.join(out_dir, "tables")
    for name, rows in lines.items():
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    out = os.path.join(out_dir, "reports")
    got = {r.report: (r.rows, r.rejected_lines) for r in jobs.run_reports_from_lines(spark, tables_dir, out).collect()}
    assert got == dict(zip(jobs.REPORT_ORDER, ((6, 1), (2, 1), (1, 1), (3, 2), (3, 3))))
    assert [r.line for r in spark.read.parquet(os.path.join(out, "rejected", "users")).collect()] == ["{broken"]


def test_a_summary_after_each_delivery(spark, out_dir):
    """The first file has only broken lines; the last is cut in two by a restart."""
    lines = USERS_JSONL.splitlines()
    day = [dt.datetime(2024, 1, d, 8, 0, 0, 5) for d in (1, 2, 3)]
    appends = [
        [("z", 1, "{broken", day[0]), ("b", 1, lines[0], day[1]), ("b", 2, lines[1], day[1])],
        [("a", 1, lines[2], day[2]), ("a", 2, lines[3], day[2])],
        [("a", 3, lines[4], day[2]), ("a", 4, lines[5], day[2])],
    ]
    landing, out = os.path.join(out_dir, "landing"), os.path.join(out_dir, "out")
    for rows in appends:
        spark.createDataFrame(rows, user_streams.ARRIVED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = user_streams.summaries(spark, landing, out)
    rows = {r.file_name: r.asDict() for r in found.collect()}
    assert {k: (r.pop("file_name"), r.pop("delivered_at")) for k, r in rows.items()} == {k: (k, d) for k, d in zip("zba", day)}
    assert rows["a"] == EXPECTED_SUMMARY["documented"]
    assert (rows["b"]["total_post_count"], rows["b"]["balance_total"], rows["b"]["age_median"]) == (3, 1010.5, 25.0)
    empty = {k: v for k, v in rows["z"].items() if v is not None}
    assert empty == {"total_post_count": 0, "balance_total": 0.0, **{k: [] for k in rows["z"] if k.startswith(("fruit_", "most_"))}}


def test_published_versions(spark, out_dir, monkeypatch):
    """Three months of deliveries; a later run dies between two reports."""
    users, when = USERS_JSONL.splitlines(), lambda m: dt.datetime(2024, m, 3)
    lines = {
        "user_feed_lines": [("u1", i + 1, x) for i, x in enumerate(users[:3])] + [("u2", i + 1, x) for i, x in enumerate(users[3:])] + [("lost", 1, users[0])],
        "catalog_file_lines": [("c", i, f'{i},"{n}"') for i, n in PRODUCTS],
        "sales_file_lines": [("s", i + 1, ",".join(x)) for i, x in enumerate(SALES)],
    }
    arrivals = [("c", when(1)), ("u2", when(2)), ("s", when(2)), ("u1", when(4))]  # the first file comes late
    tables_dir, out = os.path.join(out_dir, "tables"), os.path.join(out_dir, "out")
    for name, rows in lines.items():
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tables_dir}/{name}.parquet")
    spark.createDataFrame(arrivals, "file_name string, delivered_at timestamp").write.parquet(f"{tables_dir}/delivered_files.parquet")
    got = {(r.version.month, r.report): (r.rows, r.changed) for r in jobs.publish_report_versions(spark, tables_dir, out).collect()}
    assert [got[2, r][0] for r in jobs.REPORT_ORDER][::2] == [3, 1, 3] and all(got[2, r][1] for r in jobs.REPORT_ORDER)
    assert [got[4, r] for r in jobs.REPORT_ORDER] == [(6, True), (2, True), (1, True), (3, False), (3, False)]
    assert len(got) == 10

    before = sorted(map(tuple, jobs.sinks.published(spark, out).collect()))
    write, calls = jobs.sinks.write_new_folder, []

    def failing(df, path, fmt="json"):
        calls.append(path)
        if len(calls) == 8:
            raise OSError("disk full")
        write(df, path, fmt)

    monkeypatch.setattr(jobs.sinks, "write_new_folder", failing)
    with pytest.raises(OSError):
        jobs.publish_report_versions(spark, tables_dir, out)
    after = sorted(map(tuple, jobs.sinks.published(spark, out).collect()))
    assert after[1] == before[1] and len(after) == 2
    last = jobs.sinks.read_json_records(spark, f"{after[1][1]}/user_summary", jobs._summary_schema("documented"))
    assert jobs.sinks.flatten_summary(last).first().asDict() == EXPECTED_SUMMARY["documented"]
