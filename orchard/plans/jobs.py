"""Jobs that read inputs with declared schemas and write report outputs.

Each job takes ``(spark, tables_dir)`` plus an optional output folder; without
one it writes to a new run folder under the session's checkpoint folder.  Jobs
return the written output read back with its declared schema, so what they
return is what a downstream reader sees.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from orchard.operators import deliveries, feed, revenue
from orchard.operators import running_summary as rs
from orchard.operators import users as U
from orchard.session import run_folder
from orchard.sources import files, sinks, tables

MONEY = DecimalType(38, 2)

PROFILE_FIELDS = [
    StructField("full_name", StringType()),
    StructField("post_count", IntegerType()),
    StructField("most_common_word_in_posts", ArrayType(StringType())),
    StructField("age", IntegerType()),
    StructField("is_active", BooleanType()),
    StructField("favorite_fruit", StringType()),
    StructField("balance", DoubleType()),
]
PROFILE_SCHEMA = StructType([StructField("line_no", LongType()), *PROFILE_FIELDS])
FEED_PROFILE_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), *PROFILE_FIELDS]
)

TOP_PRODUCTS_SCHEMA = StructType(
    [
        StructField("rank", IntegerType()),
        StructField("product_id", LongType()),
        StructField("product_total_sale", MONEY),
    ]
)
TOP_PRODUCT_REPORT_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("cumulative_revenue_amount", MONEY),
        StructField("most_revenue_date", DateType()),
    ]
)
TYPED_SALES_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("sale_date", DateType()),
        StructField("sale_price", MONEY),
        StructField("quantity", IntegerType()),
        *[f for f in tables.PRODUCT_SALES_SCHEMA.fields if f.name in revenue.LOAD_COLUMNS],
    ]
)
QUARANTINE_SCHEMA = StructType(
    [*tables.PRODUCT_SALES_SCHEMA.fields, StructField("reason", StringType())]
)


def _summary_schema(semantics: str) -> StructType:
    fruit = ArrayType(StringType()) if semantics == "documented" else StringType()
    return StructType(
        [
            StructField("total_post_count", LongType()),
            StructField("most_common_word_overall", ArrayType(StringType())),
            StructField(
                "account_balance",
                StructType(
                    [StructField(n, DoubleType()) for n in ("total", "mean", "active_user_mean", "strawberry_lovers_mean")]
                ),
            ),
            StructField(
                "age",
                StructType(
                    [
                        StructField("min", IntegerType()),
                        StructField("max", IntegerType()),
                        StructField("mean", DoubleType()),
                        StructField("median", DoubleType()),
                        StructField("age_with_most_apple_lovers", IntegerType()),
                        StructField("youngest_age_hating_apples", IntegerType()),
                        StructField("oldest_age_hating_apples", IntegerType()),
                    ]
                ),
            ),
            StructField(
                "favorite_fruit",
                StructType([StructField(n, fruit) for n in ("active_users", "median_age", "acct_balance_gt_mean")]),
            ),
        ]
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no rows (a cheap one-row probe, not a count)."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
    return df


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return require_rows(tables.user_records(spark, tables_dir), "the user file")


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or run_folder(spark, job)


# ------------------------------------------------------------------ users


def export_user_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every profile as JSON records in input order (replacing earlier
    output) and return them."""
    out = _out(spark, out_dir, "user_profiles")
    sinks.write_json_records(U.profiles(_users(spark, tables_dir)), out, order=["line_no"])
    return sinks.read_json_records(spark, out, PROFILE_SCHEMA)


def _export_initial(spark, tables_dir, out_dir, initials, job) -> DataFrame:
    out = _out(spark, out_dir, job)
    users = U.users_by_initial(_users(spark, tables_dir), initials)
    sinks.write_json_records(U.profiles(users), out, order=["line_no"])
    return sinks.read_json_records(spark, out, PROFILE_SCHEMA)


def export_profiles_by_initial(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _export_initial(spark, tables_dir, out_dir, ("J",), "profiles_by_initial")


def export_profiles_by_initial_any_case(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    return _export_initial(spark, tables_dir, out_dir, ("J", "j"), "profiles_by_initial_any_case")


def _export_summary(spark, tables_dir, out_dir, semantics) -> DataFrame:
    out = _out(spark, out_dir, f"user_summary_{semantics}")
    summary = U.user_summary(_users(spark, tables_dir), semantics)
    sinks.write_json_records(sinks.nest_summary(summary).coalesce(1), out)
    nested = sinks.read_json_records(spark, out, _summary_schema(semantics))
    return sinks.flatten_summary(nested)


def export_user_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the documented summary as one nested JSON object and return it
    (flat columns)."""
    return _export_summary(spark, tables_dir, out_dir, "documented")


def export_user_summary_as_coded(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _export_summary(spark, tables_dir, out_dir, "as_coded")


def export_feed_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw user lines with the declared schema, set rejected lines aside
    under ``quarantine/`` and write profiles under ``profiles/`` (replacing
    earlier output)."""
    out = _out(spark, out_dir, "feed_profiles")
    lines = tables.user_feed_lines(spark, tables_dir)
    sinks.write_json_records(feed.user_feed_quarantine(lines), os.path.join(out, "quarantine"))
    profiles_path = os.path.join(out, "profiles")
    sinks.write_json_records(feed.feed_user_profiles(lines), profiles_path)
    return sinks.read_json_records(spark, profiles_path, FEED_PROFILE_SCHEMA)


def export_parsed_user_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted user lines as typed records (Parquet) with rejected lines in
    ``quarantine/``."""
    out = _out(spark, out_dir, "user_feed")
    lines = tables.user_feed_lines(spark, tables_dir)
    sinks.write_json_records(feed.user_feed_quarantine(lines), os.path.join(out, "quarantine"))
    records = os.path.join(out, "records")
    feed.parse_user_feed(lines).write.mode("overwrite").parquet(records)
    return spark.read.parquet(records)


def export_user_feed_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the user lines that are not exactly one JSON object and return them."""
    out = _out(spark, out_dir, "user_feed_quarantine")
    lines = tables.user_feed_lines(spark, tables_dir)
    sinks.write_json_records(feed.user_feed_quarantine(lines), out)
    return sinks.read_json_records(spark, out, tables.FILE_LINES_SCHEMA)


# ------------------------------------------------------------------ sales


def export_parsed_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed valid sales (Parquet, ``sales/``) and rejected lines with their
    reason (``quarantine/``).  Lines are read for each of the two: parsing twice
    costs less than holding the whole table between the writes."""
    out = _out(spark, out_dir, "sales")
    export_sales_quarantine(spark, tables_dir, out)
    sales_path = os.path.join(out, "sales")
    revenue.valid_sales(tables.product_sales(spark, tables_dir)).write.mode("overwrite").parquet(sales_path)
    return spark.read.schema(TYPED_SALES_SCHEMA).parquet(sales_path)


def export_sales_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write only the rejected lines with their reason (``quarantine/``)."""
    path = os.path.join(_out(spark, out_dir, "sales"), "quarantine")
    revenue.quarantined_sales(tables.product_sales(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def save_sales_by_product(spark: SparkSession, tables_dir: str, table: str, buckets: int = 200) -> DataFrame:
    """Save the typed valid sales as a catalog table bucketed by product, for reports
    that sum or join by product again and again without a shuffle.  Fails if ``table``
    exists.  One bucket should fit a task; a product's lines share one."""
    sales = revenue.valid_sales(tables.product_sales(spark, tables_dir))
    sales.repartition(buckets, "product_id").write.bucketBy(buckets, "product_id").sortBy("product_id", "sale_date").saveAsTable(table)
    return spark.table(table)


def load_csv_files_strictly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load delivered catalog and sales files into typed tables (``catalog/``,
    ``sales/``), refusing a whole file for one bad line.  Returns one row per
    file with its line counts, its first bad line and whether it was accepted."""
    out = _out(spark, out_dir, "strict_load")
    checks = os.path.join(out, "files")
    sources = {
        "catalog": (deliveries.parse_catalog_lines(tables.catalog_file_lines(spark, tables_dir)), deliveries.CATALOG_FIELDS),
        "sales": (deliveries.parse_sales_lines(tables.sales_file_lines(spark, tables_dir)), revenue.TYPED_COLUMNS),
    }
    found = [deliveries.check_files(lines, len(c)).select(F.lit(s).alias("source"), "*") for s, (lines, c) in sources.items()]
    found[0].unionByName(found[1]).write.mode("overwrite").parquet(checks)
    checked = spark.read.parquet(checks)
    for source, (lines, columns) in sources.items():
        good = checked.where((F.col("source") == source) & F.col("accepted")).select("file_name")
        rows = lines.select("file_name", "line_no", *columns).join(good, "file_name", "left_semi")
        rows.write.mode("overwrite").parquet(os.path.join(out, source))
    return checked


def export_top_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the top three products to a new folder (fails if it exists)."""
    out = _out(spark, out_dir, "top_products")
    sales = revenue.valid_sales(tables.product_sales(spark, tables_dir), keep=())
    sinks.write_new_folder(revenue.top_products(sales, 3).coalesce(1), out)
    return sinks.read_json_records(spark, out, TOP_PRODUCTS_SCHEMA)


def _export_report(spark, tables_dir, out_dir, semantics) -> DataFrame:
    out = _out(spark, out_dir, f"top_product_report_{semantics}")
    sales = revenue.valid_sales(tables.product_sales(spark, tables_dir), keep=())
    report = revenue.top_product_report(sales, tables.products(spark, tables_dir), 3, semantics)
    sinks.write_new_folder(report.repartition(1), out)
    return sinks.read_json_records(spark, out, TOP_PRODUCT_REPORT_SCHEMA)


def export_top_product_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _export_report(spark, tables_dir, out_dir, "documented")


def export_top_product_report_as_coded(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    return _export_report(spark, tables_dir, out_dir, "as_coded")


# -------------------------------------------------------------- everything

REPORT_ORDER = (
    "user_profiles",
    "profiles_by_initial",
    "user_summary",
    "top_products",
    "top_product_report",
)


def write_reports(spark: SparkSession, users: DataFrame, sales: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Write the five reports in order: profiles, J-initial profiles, summary
    (JSON, replacing earlier output), top products and the top-product report
    (new folders, failing if they exist).  A failing user report stops the run
    before the sales reports.  Returns ``report, rows`` counted from the outputs.

    Posts are read for the profiles alone, which stay on the executors' disks until the
    user reports are written: a sort runs all steps before it twice, first to sample its
    ranges, and the reports after the profiles read them, too.  Sales are summed by day
    only for the products written as leaders: a task that sums every product by day holds
    nearly a row for each line it reads."""
    path = {name: os.path.join(out, name) for name in REPORT_ORDER}
    profiles = U.profiles(users).persist(StorageLevel.DISK_ONLY)
    try:
        sinks.write_json_records(profiles, path["user_profiles"], order=["line_no"])
        sinks.write_json_records(U.by_initial(profiles, ("J",)), path["profiles_by_initial"], order=["line_no"])
        summary = U.user_summary(users, "documented", built=profiles)
        sinks.write_json_records(sinks.nest_summary(summary).coalesce(1), path["user_summary"])
    finally:
        profiles.unpersist()

    sinks.write_new_folder(revenue.top_products(sales, 3).coalesce(1), path["top_products"])
    leaders = sinks.read_json_records(spark, path["top_products"], TOP_PRODUCTS_SCHEMA).select("product_id")
    daily = revenue.revenue_by_product_day(sales.join(F.broadcast(leaders), "product_id", "left_semi"))
    report = revenue.report_of_days(daily, catalog, 3)
    sinks.write_new_folder(report.repartition(1), path["top_product_report"])

    counts = [
        spark.read.text(path[name]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )
        for name in REPORT_ORDER
    ]
    return reduce(DataFrame.unionByName, counts)


def run_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All five reports (see ``write_reports``) from the tables of users, sales
    and products; fails on an empty user table."""
    users = _users(spark, tables_dir)
    sales = revenue.valid_sales(tables.product_sales(spark, tables_dir), keep=())
    return write_reports(spark, users, sales, tables.products(spark, tables_dir), _out(spark, out_dir, "all_reports"))


def run_reports_from_files(
    spark: SparkSession, users_path: str, products_path: str, sales_path: str, out_dir: str, quoted: bool = True
) -> DataFrame:
    """All five reports straight from a JSON Lines user file and headerless CSV
    catalog and sales files.  A line that doesn't parse stops the run.  With
    ``quoted=False`` quotes in the CSV files are plain text."""
    users = require_rows(files.read_users_jsonl(spark, users_path), "the user file")
    sales = files.read_sales_csv(spark, sales_path, quoted=quoted, strict=True)
    sales = revenue.require_valid_sales(sales, keep=("file_name",))
    catalog = files.read_products_csv(spark, products_path, quoted=quoted)
    return write_reports(spark, users, sales, catalog, out_dir)


def run_reports_from_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All five reports from delivered lines, setting bad lines aside.

    Accepted lines are parsed once into typed tables (``accepted/``), rejected
    ones written as they are (``rejected/``).  Returns ``report, rows`` and
    ``rejected_lines``, those of the deliveries that the report reads."""
    out = _out(spark, out_dir, "delivered_reports")
    lines = require_rows(tables.user_feed_lines(spark, tables_dir), "the user files")
    catalog = deliveries.parse_catalog_lines(tables.catalog_file_lines(spark, tables_dir))
    sales = deliveries.parse_sales_lines(tables.sales_file_lines(spark, tables_dir))
    split = {
        "users": (feed.parse_user_feed(lines), feed.user_feed_quarantine(lines)),
        "catalog": (catalog.where("accepted").select(*deliveries.CATALOG_FIELDS), catalog.where("NOT accepted")),
        "sales": (sales.where("accepted").select(*revenue.TYPED_COLUMNS), sales.where("NOT accepted")),
    }
    accepted, rejected = {}, {}
    for source, (good, bad) in split.items():
        kept, aside = os.path.join(out, "accepted", source), os.path.join(out, "rejected", source)
        bad.select("file_name", "line_no", "line").write.mode("overwrite").parquet(aside)
        good.write.mode("overwrite").parquet(kept)
        accepted[source], rejected[source] = spark.read.parquet(kept), spark.read.parquet(aside).count()
    counts = write_reports(spark, feed.user_records(accepted["users"]), accepted["sales"], accepted["catalog"], out)
    bad_lines = F.when(F.col("report") == "top_products", rejected["sales"])
    bad_lines = bad_lines.when(F.col("report") == "top_product_report", rejected["sales"] + rejected["catalog"])
    return counts.withColumn("rejected_lines", bad_lines.otherwise(rejected["users"]).cast("long"))


def publish_report_versions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the five reports as one version for each month (UTC) in which files
    arrived, over all files that arrived by its end.  Versions start once users,
    catalog and sales have all arrived; files without an arrival are left out.

    Lines are parsed and profiles built once for all versions, the summaries of all
    months come from one plan, and sales are summed by product and day.  Each version
    has a new folder and becomes visible when its five reports are complete (see
    ``sinks.published``).  Returns ``version, report, rows`` and ``changed``: whether the
    rows differ from those of the version before, leaving the users' line numbers aside."""
    out = _out(spark, out_dir, "report_versions")
    run = run_folder(spark, "report-versions")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(os.path.join(run, name))
        return spark.read.parquet(os.path.join(run, name))

    month = F.trunc(revenue.utc_date("delivered_at"), "month")
    arrived = tables.delivered_files(spark, tables_dir).select("file_name", month.alias("month"))
    raw = {
        "users": tables.user_feed_lines(spark, tables_dir),
        "catalog": tables.catalog_file_lines(spark, tables_dir),
        "sales": tables.sales_file_lines(spark, tables_dir),
    }
    # One row per month and source.
    months = {k: {r.month for r in lines.select("file_name").distinct().join(arrived, "file_name").select("month").distinct().collect()} for k, lines in raw.items()}
    if not all(months.values()):
        raise ValueError("users, catalog and sales have not all arrived")
    versions = sorted(m for m in set().union(*months.values()) if m >= max(map(min, months.values())))
    # Everything before the first version belongs to it.
    at = F.greatest("month", F.lit(versions[0]))
    numbers = spark.createDataFrame([(n + 1, v) for n, v in enumerate(versions)], "file_no long, month date")
    files_of = stored("files", arrived.withColumn("month", at).join(F.broadcast(numbers), "month"))

    records = feed.user_records(feed.parse_user_feed(raw["users"]).join(files_of, "file_name"), keep=("file_no",))
    records = stored("users", records.withColumn("post_count", U.post_count()))
    profiles = stored("profiles", U.profiles(records).join(records.select("line_no", "file_no"), "line_no"))
    added = {name: stored(name, part(records)) for name, part in (("people", rs.people), ("balances", rs.balances), ("words", rs.top_words))}
    summaries = stored("summaries", rs.after_each_file(numbers, added | {"levels": rs.levels(added["balances"])}))
    catalog = deliveries.parse_catalog_lines(raw["catalog"]).where("accepted").join(files_of, "file_name")
    catalog = stored("catalog", catalog.select("file_no", *deliveries.CATALOG_FIELDS))
    sales = deliveries.parse_sales_lines(raw["sales"]).where("accepted").join(files_of, "file_name")
    daily = stored("sales", sales.groupBy("file_no", "product_id", "sale_date").agg(F.sum(revenue.line_revenue()).alias("revenue")))

    schemas = (PROFILE_SCHEMA, PROFILE_SCHEMA, _summary_schema("documented"), TOP_PRODUCTS_SCHEMA, TOP_PRODUCT_REPORT_SCHEMA)
    found = []
    for n, version in enumerate(versions, 1):
        folder = os.path.join(out, f"version={version}", os.path.basename(run))
        so_far = [df.where(F.col("file_no") <= n).drop("file_no") for df in (profiles, catalog, daily)]
        days = so_far[2].groupBy("product_id", "sale_date").agg(F.sum("revenue").alias("revenue"))
        reports = (
            so_far[0],
            U.by_initial(so_far[0], ("J",)),
            sinks.nest_summary(summaries.where(F.col("file_no") == n)).coalesce(1),
            revenue.top_of_days(days, 3).coalesce(1),
            revenue.report_of_days(days, so_far[1], 3).repartition(1),
        )
        for name, report, schema in zip(REPORT_ORDER, reports, schemas):
            path = os.path.join(folder, name)
            sinks.write_new_folder(report, path)
            fields = [c for c in schema.names if c != "line_no"]
            rows = sinks.read_json_records(spark, path, schema).select(F.xxhash64(*fields).cast("decimal(38,0)").alias("hash"))
            content = rows.agg(F.count("hash").alias("rows"), F.sum("hash").alias("content"))
            found.append(content.select(F.lit(version).alias("version"), F.lit(name).alias("report"), "*"))
        sinks.publish(spark, out, version, folder)
    before = F.lag(F.struct("rows", "content")).over(Window.partitionBy("report").orderBy("version"))
    same = F.struct("rows", "content").eqNullSafe(before)
    return reduce(DataFrame.unionByName, found).select("version", "report", "rows", (~same).alias("changed"))


# Reference SQL (DuckDB): the row count of each report the whole run writes.
def _run_all_reports_sql() -> str:
    from orchard.plans.sales import TOP_PRODUCT_REPORT_SQL, TOP_PRODUCTS_SQL
    from orchard.plans.users import PROFILES_BY_INITIAL_SQL

    return f"""
SELECT 'user_profiles' AS report, count(*) AS rows FROM user_records
UNION ALL SELECT 'profiles_by_initial', count(*) FROM ({PROFILES_BY_INITIAL_SQL})
UNION ALL SELECT 'user_summary', 1
UNION ALL SELECT 'top_products', count(*) FROM ({TOP_PRODUCTS_SQL})
UNION ALL SELECT 'top_product_report', count(*) FROM ({TOP_PRODUCT_REPORT_SQL})
"""


RUN_ALL_REPORTS_SQL = _run_all_reports_sql()
