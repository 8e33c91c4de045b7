"""Sales reports over the product catalog and raw sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import dedupe, demand, distinct_sets, revenue
from orchard.sources import tables


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.product_sales(spark, tables_dir)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales without load metadata (the scan skips those columns)."""
    return revenue.valid_sales(_raw(spark, tables_dir), keep=())


def parse_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.valid_sales(_raw(spark, tables_dir))


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.quarantined_sales(_raw(spark, tables_dir))


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_product(_valid(spark, tables_dir))


def revenue_by_product_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_product_day(_valid(spark, tables_dir))


def sales_of_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.sales_of_top_products(_valid(spark, tables_dir))


def rolling_active_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_sets.rolling_products(_valid(spark, tables_dir))


def best_day_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.best_day_per_product(_valid(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_products(_valid(spark, tables_dir), 3)


def top_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_product_report(
        _valid(spark, tables_dir), tables.products(spark, tables_dir), 3, "documented"
    )


def top_product_report_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.top_product_report(
        _valid(spark, tables_dir), tables.products(spark, tables_dir), 3, "as_coded"
    )


def product_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.product_revenue_report(
        _valid(spark, tables_dir), tables.products(spark, tables_dir)
    )


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.daily_revenue(_valid(spark, tables_dir))


def monthly_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue_by_product(_valid(spark, tables_dir))


def monthly_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_top_products(_valid(spark, tables_dir), 3)


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.unsold_products(tables.products(spark, tables_dir), _valid(spark, tables_dir))


def sales_of_unknown_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.sales_of_unknown_products(
        tables.products(spark, tables_dir), _valid(spark, tables_dir)
    )


def duplicate_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.duplicate_product_ids(tables.products(spark, tables_dir))


def sales_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.sales_load_audit(_raw(spark, tables_dir))


def late_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.late_sales_rows(_raw(spark, tables_dir))


def dedupe_redelivered_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe.first_delivery_lines(_raw(spark, tables_dir))


def deduplicated_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = dedupe.first_delivery_lines(_raw(spark, tables_dir))
    return revenue.revenue_by_product(revenue.valid_sales(lines, keep=()))


def monthly_revenue_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.monthly_revenue_change(_valid(spark, tables_dir))


def product_revenue_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_pareto(_valid(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.late_arrival_profile(_raw(spark, tables_dir))


def monthly_revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = dedupe.first_delivery_lines(_raw(spark, tables_dir))
    return revenue.monthly_restatements(revenue.valid_sales(lines, keep=("landed_at",)))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.demand_forecast(_valid(spark, tables_dir))


def approx_distinct_products_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.approx_distinct_products_per_day(_valid(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

# Typed sales lines whose four fields all parse, repeats kept.
VALID_SALES_SQL = r"""
SELECT * FROM (
  SELECT
    CASE WHEN regexp_full_match(trim(product_id), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(product_id) AS BIGINT) END AS product_id,
    CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND NOT starts_with(trim(sale_date), '0000')
         THEN TRY_CAST(trim(sale_date) AS DATE) END AS sale_date,
    CASE WHEN regexp_full_match(trim(sale_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(sale_price) AS DECIMAL(38,2)) END AS sale_price,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity,
    file_name, line_no, landed_at
  FROM product_sales
) WHERE product_id IS NOT NULL AND sale_date IS NOT NULL
    AND sale_price IS NOT NULL AND quantity IS NOT NULL
"""

_WITH_VALID = f"WITH valid AS ({VALID_SALES_SQL}),\n" \
    "lines AS (SELECT *, CAST(sale_price * quantity AS DECIMAL(38,2)) AS rev FROM valid)\n"

SALES_OF_TOP_PRODUCTS_SQL = _WITH_VALID + """
SELECT product_id, sale_date, rev AS revenue FROM lines
WHERE product_id IN (SELECT product_id FROM lines GROUP BY product_id ORDER BY sum(rev) DESC, product_id LIMIT 3)
"""

ROLLING_ACTIVE_PRODUCTS_SQL = _WITH_VALID + """,
sold AS (SELECT DISTINCT product_id, sale_date FROM lines), days AS (SELECT DISTINCT sale_date FROM lines)
SELECT d.sale_date,
       count(DISTINCT product_id) FILTER (WHERE s.sale_date > d.sale_date - 7) AS products_7,
       count(DISTINCT product_id) FILTER (WHERE s.sale_date > d.sale_date - 28) AS products_28,
       count(DISTINCT product_id) AS products_365
FROM days d JOIN sold s ON s.sale_date <= d.sale_date AND s.sale_date > d.sale_date - 365
GROUP BY d.sale_date
"""

PARSE_SALES_ROWS_SQL = f"WITH valid AS ({VALID_SALES_SQL}) SELECT * FROM valid"

SALES_QUARANTINE_SQL = r"""
SELECT product_id, sale_date, sale_price, quantity, file_name, line_no, landed_at,
  CASE
    WHEN NOT coalesce(regexp_full_match(trim(product_id), '[+-]?[0-9]+'), false)
         OR TRY_CAST(trim(product_id) AS BIGINT) IS NULL THEN 'product_id'
    WHEN NOT coalesce(regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
         OR starts_with(trim(sale_date), '0000')
         OR TRY_CAST(trim(sale_date) AS DATE) IS NULL THEN 'sale_date'
    WHEN NOT coalesce(regexp_full_match(trim(sale_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
         OR TRY_CAST(trim(sale_price) AS DECIMAL(38,2)) IS NULL THEN 'sale_price'
    WHEN NOT coalesce(regexp_full_match(trim(quantity), '[+-]?[0-9]+'), false)
         OR TRY_CAST(trim(quantity) AS INTEGER) IS NULL THEN 'quantity'
  END AS reason
FROM product_sales
WHERE reason IS NOT NULL
"""

REVENUE_BY_PRODUCT_SQL = _WITH_VALID + """
SELECT product_id, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM lines GROUP BY product_id
"""

REVENUE_BY_PRODUCT_DAY_SQL = _WITH_VALID + """
SELECT product_id, sale_date, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
FROM lines GROUP BY product_id, sale_date
"""

_DAILY = """,
daily AS (SELECT product_id, sale_date, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
          FROM lines GROUP BY product_id, sale_date),
best AS (
  SELECT product_id, sale_date AS best_date, revenue AS best_day_revenue,
         CAST(sum(revenue) OVER (PARTITION BY product_id) AS DECIMAL(38,2)) AS lifetime_revenue,
         row_number() OVER (PARTITION BY product_id ORDER BY revenue DESC, sale_date) AS rn
  FROM daily)
"""

BEST_DAY_PER_PRODUCT_SQL = _WITH_VALID + _DAILY + """
SELECT product_id, best_date, best_day_revenue, lifetime_revenue FROM best WHERE rn = 1
"""

TOP_PRODUCTS_SQL = _WITH_VALID + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue AS product_total_sale
FROM (SELECT product_id, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue FROM lines GROUP BY product_id)
QUALIFY rank <= 3
"""

_TOP_REPORT = _WITH_VALID + _DAILY + """,
top3 AS (SELECT product_id, best_date, best_day_revenue, lifetime_revenue
         FROM best WHERE rn = 1 ORDER BY lifetime_revenue DESC, product_id LIMIT 3)
SELECT t.product_id, p.product_name, AMOUNT AS cumulative_revenue_amount,
       t.best_date AS most_revenue_date
FROM top3 t JOIN products p ON p.product_id = t.product_id
"""

TOP_PRODUCT_REPORT_SQL = _TOP_REPORT.replace("AMOUNT", "t.lifetime_revenue")
TOP_PRODUCT_REPORT_AS_CODED_SQL = _TOP_REPORT.replace("AMOUNT", "t.best_day_revenue")

PRODUCT_REVENUE_REPORT_SQL = _WITH_VALID + _DAILY + """
SELECT p.product_id, p.product_name,
       coalesce(b.lifetime_revenue, CAST(0 AS DECIMAL(38,2))) AS lifetime_revenue,
       b.best_date, b.best_day_revenue
FROM products p LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.product_id = p.product_id
"""

DAILY_REVENUE_SQL = _WITH_VALID + """
SELECT sale_date, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS lines, count(DISTINCT product_id) AS products
FROM lines GROUP BY sale_date
"""

MONTHLY_REVENUE_BY_PRODUCT_SQL = _WITH_VALID + """
SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(sum(rev) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM lines GROUP BY ALL
"""

MONTHLY_TOP_PRODUCTS_SQL = _WITH_VALID + """
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue
FROM (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
             CAST(sum(rev) AS DECIMAL(38,2)) AS revenue FROM lines GROUP BY ALL)
QUALIFY rank <= 3
"""

UNSOLD_PRODUCTS_SQL = f"WITH valid AS ({VALID_SALES_SQL})" + """
SELECT DISTINCT product_id FROM products
WHERE product_id NOT IN (SELECT product_id FROM valid)
"""

SALES_OF_UNKNOWN_PRODUCTS_SQL = _WITH_VALID + """
SELECT product_id, count(*) AS lines, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue
FROM lines WHERE product_id NOT IN (SELECT product_id FROM products)
GROUP BY product_id
"""

DUPLICATE_PRODUCT_IDS_SQL = """
SELECT product_id, count(*) AS listings, count(DISTINCT product_name) AS names
FROM products GROUP BY product_id HAVING count(*) > 1
"""

SALES_LOAD_AUDIT_SQL = f"WITH valid AS ({VALID_SALES_SQL}),\n" + """
v AS (SELECT file_name, landed_at, count(*) AS valid_rows,
             CAST(sum(CAST(sale_price * quantity AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue
      FROM valid GROUP BY ALL),
a AS (SELECT file_name, landed_at, count(*) AS rows FROM product_sales GROUP BY ALL)
SELECT a.file_name, a.landed_at, a.rows, coalesce(v.valid_rows, 0) AS valid_rows,
       a.rows - coalesce(v.valid_rows, 0) AS rejected_rows,
       coalesce(v.revenue, CAST(0 AS DECIMAL(38,2))) AS revenue
FROM a LEFT JOIN v ON a.file_name = v.file_name AND a.landed_at = v.landed_at
"""

LATE_SALES_ROWS_SQL = f"WITH valid AS ({VALID_SALES_SQL})" + """
SELECT file_name, line_no, landed_at, product_id, sale_date,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - sale_date AS INTEGER) AS days_late
FROM valid WHERE CAST(timezone('UTC', landed_at) AS DATE) - sale_date > 1
"""

_FIRST_DELIVERY = """
SELECT file_name, line_no, product_id, sale_date, sale_price, quantity, landed_at
FROM product_sales
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at) = 1
"""

DEDUPE_REDELIVERED_SALES_SQL = _FIRST_DELIVERY

DEDUPLICATED_REVENUE_BY_PRODUCT_SQL = (
    f"WITH product_sales AS ({_FIRST_DELIVERY}),\n"
    + f"valid AS ({VALID_SALES_SQL}),\n"
    + "lines AS (SELECT *, CAST(sale_price * quantity AS DECIMAL(38,2)) AS rev FROM valid)\n"
    + """
SELECT product_id, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
FROM lines GROUP BY product_id
"""
)

MONTHLY_REVENUE_CHANGE_SQL = _WITH_VALID + """,
m AS (SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
             CAST(sum(rev) AS DECIMAL(38,2)) AS revenue FROM lines GROUP BY ALL),
p AS (SELECT *, lag(month) OVER (PARTITION BY product_id ORDER BY month) AS pm,
             lag(revenue) OVER (PARTITION BY product_id ORDER BY month) AS pr FROM m)
SELECT product_id, month, revenue,
       CASE WHEN pm = CAST(month - INTERVAL 1 MONTH AS DATE) THEN pr END AS previous_revenue,
       CAST(revenue - coalesce(CASE WHEN pm = CAST(month - INTERVAL 1 MONTH AS DATE) THEN pr END, 0) AS DECIMAL(38,2)) AS change
FROM p
"""

LATE_ARRIVAL_PROFILE_SQL = f"WITH valid AS ({VALID_SALES_SQL})" + """,
d AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed, sale_date FROM valid)
SELECT CAST(date_trunc('month', landed) AS DATE) AS landing_month, count(*) AS lines,
       count(*) FILTER (WHERE landed - sale_date < 0) AS ahead,
       count(*) FILTER (WHERE landed - sale_date BETWEEN 0 AND 1) AS on_time,
       count(*) FILTER (WHERE landed - sale_date BETWEEN 2 AND 29) AS late_2_29,
       count(*) FILTER (WHERE landed - sale_date >= 30) AS late_30_plus
FROM d GROUP BY 1
"""

PRODUCT_REVENUE_PARETO_SQL = _WITH_VALID + """,
p AS (SELECT product_id, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue FROM lines GROUP BY product_id)
SELECT row_number() OVER w AS rank, product_id, revenue,
       CAST(sum(revenue) OVER w AS DECIMAL(38,2)) AS cumulative_revenue,
       CAST(sum(revenue) OVER w AS DOUBLE) / CAST((SELECT sum(revenue) FROM p) AS DOUBLE) AS cumulative_share
FROM p
WINDOW w AS (ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MONTHLY_REVENUE_RESTATEMENTS_SQL = f"""
WITH product_sales AS (
  SELECT * FROM product_sales QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at) = 1),
valid AS ({VALID_SALES_SQL}),
monthly AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
         CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS landed_month, count(*) AS lines,
         CAST(sum(CAST(sale_price * quantity AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue
  FROM valid GROUP BY ALL)
SELECT *, CAST(sum(revenue) OVER (PARTITION BY sale_month ORDER BY landed_month) AS DECIMAL(38,2)) AS revenue_known
FROM monthly
"""
