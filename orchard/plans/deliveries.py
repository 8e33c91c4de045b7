"""Reports over delivered catalog and sales files, given line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import deliveries, revenue
from orchard.plans.sales import VALID_SALES_SQL
from orchard.sources import tables


def parse_catalog_plain_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.split_catalog_plainly(tables.catalog_file_lines(spark, tables_dir))


def product_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = deliveries.parse_catalog_lines(tables.catalog_file_lines(spark, tables_dir))
    return deliveries.name_history(catalog, tables.delivered_files(spark, tables_dir))


def revenue_by_name_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = revenue.valid_sales(tables.product_sales(spark, tables_dir), keep=())
    return deliveries.revenue_by_name_at_sale(sales, product_name_history(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PARSE_CATALOG_PLAIN_SPLIT_SQL = r"""
SELECT file_name, line_no, CAST(trim(f[1]) AS BIGINT) AS product_id, f[2] AS product_name
FROM (SELECT file_name, line_no,
             string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ',') AS f
      FROM catalog_file_lines)
WHERE len(f) >= 2 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
"""

# The first two fields of each line: id, then a quoted or a plain name.
PRODUCT_NAME_HISTORY_SQL = r"""
WITH c AS (SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS t FROM catalog_file_lines),
good AS (
  SELECT *, regexp_extract(t, '^(?:"([^"]*)"|([^",][^,]*)),', 1) || regexp_extract(t, '^(?:"([^"]*)"|([^",][^,]*)),', 2) AS id,
         regexp_extract(t, '^(?:"[^"]*"|[^",][^,]*),("(?:[^"]|"")*"|[^",][^,]*|)(?:,|$)', 1) AS name
  FROM c WHERE regexp_full_match(t, '("([^"]|"")*"|[^",][^,]*|)(,("([^"]|"")*"|[^",][^,]*|))+')),
listed AS (
  SELECT CAST(trim(id) AS BIGINT) AS product_id, delivered_at, file_name, line_no,
         CASE WHEN starts_with(name, '"') THEN replace(name[2:-2], '""', '"') ELSE name END AS product_name
  FROM good JOIN delivered_files USING (file_name)
  WHERE regexp_full_match(trim(id), '[+-]?[0-9]+') AND TRY_CAST(trim(id) AS BIGINT) IS NOT NULL),
once AS (SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY product_id, delivered_at ORDER BY file_name DESC, line_no DESC) = 1),
changes AS (SELECT * FROM once QUALIFY lag(product_name) OVER (PARTITION BY product_id ORDER BY delivered_at) IS DISTINCT FROM product_name)
SELECT product_id, product_name, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY product_id ORDER BY delivered_at) AS valid_to
FROM changes
"""

REVENUE_BY_NAME_AT_SALE_SQL = f"""
WITH names AS ({PRODUCT_NAME_HISTORY_SQL}), valid AS ({VALID_SALES_SQL})
SELECT v.product_id, n.product_name,
       CAST(sum(CAST(sale_price * quantity AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM valid v LEFT JOIN names n ON n.product_id = v.product_id
  AND n.valid_from < timezone('UTC', CAST(v.sale_date + 1 AS TIMESTAMP))
  AND coalesce(n.valid_to >= timezone('UTC', CAST(v.sale_date + 1 AS TIMESTAMP)), true)
GROUP BY ALL
"""
