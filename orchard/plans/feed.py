"""Reports over raw JSON Lines user deliveries (``user_feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import feed
from orchard.sources import tables


def parse_user_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.parse_user_feed(tables.user_feed_lines(spark, tables_dir))


def user_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.user_feed_quarantine(tables.user_feed_lines(spark, tables_dir))


def feed_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_user_profiles(tables.user_feed_lines(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

# Python str.split() whitespace as an RE2 class (see orchard.functions.text).
_WS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Lines cleaned of one leading BOM and surrounding whitespace, with a flag for
# "exactly one JSON object".
_CHECKED = f"""
WITH c AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '^[{_WS}]+|[{_WS}]+$', '', 'g') AS clean
  FROM user_feed_lines),
k AS (SELECT *, CASE WHEN coalesce(json_valid(clean), false) THEN json_type(clean) = 'OBJECT' ELSE false END AS accepted FROM c)
"""

USER_FEED_QUARANTINE_SQL = _CHECKED + "SELECT file_name, line_no, line FROM k WHERE NOT accepted"

PARSE_USER_FEED_SQL = _CHECKED + """,
j AS (SELECT file_name, line_no, json(clean) AS j FROM k WHERE accepted)
SELECT file_name, line_no,
  CASE WHEN json_type(j, '$.name') = 'OBJECT' THEN {
    'first': CASE WHEN json_type(j, '$.name.first') = 'VARCHAR' THEN j->>'$.name.first' END,
    'last': CASE WHEN json_type(j, '$.name.last') = 'VARCHAR' THEN j->>'$.name.last' END} END AS name,
  CASE WHEN json_type(j, '$.posts') = 'ARRAY' THEN
    [CASE WHEN json_type(x) = 'OBJECT' THEN {'post': CASE WHEN json_type(x, '$.post') = 'VARCHAR' THEN x->>'$.post' END} END
     FOR x IN CAST(j->'$.posts' AS JSON[])] END AS posts,
  CASE WHEN json_type(j, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.age' AS INTEGER) END AS age,
  CASE WHEN json_type(j, '$.isActive') = 'BOOLEAN' THEN CAST(j->>'$.isActive' AS BOOLEAN) END AS isActive,
  CASE WHEN json_type(j, '$.favoriteFruit') = 'VARCHAR' THEN j->>'$.favoriteFruit' END AS favoriteFruit,
  CASE WHEN json_type(j, '$.balance') = 'VARCHAR' THEN j->>'$.balance' END AS balance
FROM j
"""


def _feed_profiles_sql() -> str:
    from orchard.plans.users import USER_PROFILES_SQL

    return f"""
WITH feed AS ({PARSE_USER_FEED_SQL}),
user_records AS (
  SELECT row_number() OVER (ORDER BY file_name, line_no) AS line_no, file_name AS fn, line_no AS ln,
         name, posts, age, isActive, favoriteFruit, balance FROM feed)
SELECT r.fn AS file_name, r.ln AS line_no, p.full_name, p.post_count, p.most_common_word_in_posts,
       p.age, p.is_active, p.favorite_fruit, p.balance
FROM ({USER_PROFILES_SQL}) p JOIN user_records r ON r.line_no = p.line_no
"""


FEED_USER_PROFILES_SQL = _feed_profiles_sql()
