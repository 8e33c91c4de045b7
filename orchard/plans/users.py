"""User reports over the nested user records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import users as U
from orchard.operators import words as W
from orchard.operators.quantiles import counting_sort, exact_quantiles
from orchard.sources import tables

# Quantiles reported by the approximate quantile reports.
AGE_QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
BALANCE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.user_records(spark, tables_dir)


def _counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.counted_by_user(W.by_user(_users(spark, tables_dir).select("line_no", "posts")))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.profiles(_users(spark, tables_dir))


def profiles_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.profiles(U.users_by_initial(_users(spark, tables_dir), ("J",)))


def profiles_by_initial_any_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.profiles(U.users_by_initial(_users(spark, tables_dir), ("J", "j")))


def name_initial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.name_initial_counts(_users(spark, tables_dir))


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A pure per-row explode: no shuffle, scan tasks tokenise their own rows.
    return W.tokenize(_users(spark, tables_dir).select("line_no", "posts"))


def user_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_counts_of(_counted(spark, tables_dir)).drop("first_pos")


def user_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.top_words_of(_counted(spark, tables_dir)).drop("first_pos")


def user_word_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_diversity(_counted(spark, tables_dir))


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = W.corpus_word_counts(W.word_counts_of(_counted(spark, tables_dir)))
    return corpus.select("word", "n", "users", "first_line")


def corpus_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.most_frequent_words(_users(spark, tables_dir).select("line_no", "posts"))


def mode_of_user_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.mode_of_user_top_words(W.top_words_of(_counted(spark, tables_dir)))


def top_words_by_fruit(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = _users(spark, tables_dir).select("favoriteFruit", "posts")
    tops = W.top_words_by_group(users, "favoriteFruit")
    return tops.withColumnRenamed("favoriteFruit", "favorite_fruit")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = _users(spark, tables_dir).select("line_no", "posts")
    return W.approx_distinct_words(W.tokenize(users))


def approx_corpus_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = _users(spark, tables_dir).select("line_no", "posts")
    return W.heavy_hitter_words(W.tokenize(users))


def fruit_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.fruit_value_counts(_users(spark, tables_dir))


def fruit_counts_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.fruit_counts_by_age(_users(spark, tables_dir))


def fruit_preference_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.fruit_preference_by_age_band(_users(spark, tables_dir))


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.age_histogram(_users(spark, tables_dir))


def ages_without_apple_lovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.ages_without_apple_lovers(_users(spark, tables_dir))


def age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.age_summary(_users(spark, tables_dir))


def median_age_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.median_age_as_coded(_users(spark, tables_dir))


def balance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.balance_summary(_users(spark, tables_dir))


def strawberry_balance_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.strawberry_balance_total(_users(spark, tables_dir))


def balance_by_fruit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.balance_by_fruit(_users(spark, tables_dir))


def balance_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.balance_parse_failures(_users(spark, tables_dir))


def user_cohort_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.cohort_flags(_users(spark, tables_dir)).drop("fruit")


def cohort_top_fruit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.cohort_top_fruit(_users(spark, tables_dir))


def cohort_top_fruit_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.cohort_top_fruit_as_coded(_users(spark, tables_dir))


def user_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.user_summary(_users(spark, tables_dir), "documented")


def user_summary_as_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.user_summary(_users(spark, tables_dir), "as_coded")


def repeated_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.repeated_user_records(_users(spark, tables_dir))


def balance_quartiles_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.balance_quartiles_by_cohort(_users(spark, tables_dir))


def sorted_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counting_sort(_users(spark, tables_dir), "age")


def exact_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``q, balance``: quartiles and outer percentiles of all balances, exactly."""
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    found = exact_quantiles(U.facts(_users(spark, tables_dir)), "bal", qs)
    return spark.createDataFrame(list(zip(qs, found)), "q double, balance double")


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = _users(spark, tables_dir)
    return U.approx_quantiles(users, "age", AGE_QUANTILES, "age")


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = U.facts(_users(spark, tables_dir)).select(F.col("bal").cast("double").alias("b"))
    return U.approx_quantiles(values, "b", BALANCE_QUANTILES, "balance")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

# Python str.split() whitespace, as an RE2 class; a word is a run of anything else.
WORD_SQL_PATTERN = (
    r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# Exact balance value of the currency text, or NULL.
BALANCE_SQL = r"""CASE WHEN starts_with(trim(balance), '$')
  AND regexp_full_match(trim(replace(substr(trim(balance), 2), ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  THEN TRY_CAST(trim(replace(substr(trim(balance), 2), ',', '')) AS DECIMAL(38,6)) END"""

# One row per word occurrence: line_no, post_pos, word_pos, word.
TOKENS_SQL = f"""
SELECT line_no, post_pos, unnest(generate_series(0, len(ws) - 1)) AS word_pos, unnest(ws) AS word
FROM (SELECT line_no, post_pos, regexp_extract_all(post, '{WORD_SQL_PATTERN}') AS ws
      FROM (SELECT line_no, unnest(generate_series(0, len(posts) - 1)) AS post_pos,
                   unnest(posts).post AS post
            FROM user_records))
"""

_WC = f"""WITH tokens AS ({TOKENS_SQL}),
wc AS (SELECT line_no, word, count(*) AS n, min(post_pos * 4294967296 + word_pos) AS fp
       FROM tokens GROUP BY line_no, word),
tw AS (SELECT line_no, word, n, fp,
              CAST(row_number() OVER (PARTITION BY line_no ORDER BY fp) AS INTEGER) AS tie_rank
       FROM (SELECT *, max(n) OVER (PARTITION BY line_no) AS mx FROM wc) WHERE n = mx)
"""

TOKENIZE_POSTS_SQL = f"WITH tokens AS ({TOKENS_SQL}) SELECT line_no, CAST(post_pos AS INTEGER) AS post_pos, CAST(word_pos AS INTEGER) AS word_pos, word FROM tokens"

USER_WORD_COUNTS_SQL = _WC + """
SELECT line_no, word, n, CAST(fp // 4294967296 AS INTEGER) AS first_post_pos,
       CAST(fp % 4294967296 AS INTEGER) AS first_word_pos FROM wc
"""

USER_TOP_WORDS_SQL = _WC + "SELECT line_no, word, n, tie_rank FROM tw"

USER_WORD_DIVERSITY_SQL = _WC + """
SELECT line_no, CAST(sum(n) AS BIGINT) AS words, count(*) AS distinct_words,
       count(*) / sum(n) AS distinct_share
FROM wc GROUP BY line_no
"""

CORPUS_WORD_COUNTS_SQL = _WC + """
SELECT word, CAST(sum(n) AS BIGINT) AS n, count(*) AS users, min(line_no) AS first_line
FROM wc GROUP BY word
"""

CORPUS_TOP_WORDS_SQL = _WC + """,
c AS (SELECT word, CAST(sum(n) AS BIGINT) AS n, min(line_no) AS fl, arg_min(fp, line_no) AS ffp
      FROM wc GROUP BY word)
SELECT word, n, CAST(row_number() OVER (ORDER BY fl, ffp) AS INTEGER) AS tie_rank
FROM c WHERE n = (SELECT max(n) FROM c)
"""

MODE_OF_USER_TOP_WORDS_SQL = _WC + """,
c AS (SELECT word, count(*) AS users, min(line_no) AS fl, arg_min(tie_rank, line_no) AS fr
      FROM tw GROUP BY word)
SELECT word, users, CAST(row_number() OVER (ORDER BY fl, fr) AS INTEGER) AS tie_rank
FROM c WHERE users = (SELECT max(users) FROM c)
"""

USER_PROFILES_SQL = _WC + f""",
lists AS (SELECT line_no, list(word ORDER BY tie_rank) AS ws FROM tw GROUP BY line_no)
SELECT u.line_no, u.name.first || ' ' || u.name.last AS full_name,
       CAST(coalesce(len(u.posts), 0) AS INTEGER) AS post_count,
       coalesce(l.ws, CAST([] AS VARCHAR[])) AS most_common_word_in_posts,
       u.age, u.isActive AS is_active, u.favoriteFruit AS favorite_fruit,
       CAST({BALANCE_SQL} AS DOUBLE) AS balance
FROM user_records u LEFT JOIN lists l ON l.line_no = u.line_no
"""

PROFILES_BY_INITIAL_SQL = f"SELECT * FROM ({USER_PROFILES_SQL}) WHERE substr(full_name, 1, 1) = 'J'"
PROFILES_BY_INITIAL_ANY_CASE_SQL = (
    f"SELECT * FROM ({USER_PROFILES_SQL}) WHERE substr(full_name, 1, 1) IN ('J', 'j')"
)

NAME_INITIAL_COUNTS_SQL = """
SELECT CASE WHEN length(fn) > 0 THEN substr(fn, 1, 1) END AS initial, count(*) AS users
FROM (SELECT name.first || ' ' || name.last AS fn FROM user_records) GROUP BY 1
"""

TOP_WORDS_BY_FRUIT_SQL = f"""
WITH tokens AS ({TOKENS_SQL}),
c AS (SELECT u.favoriteFruit AS favorite_fruit, t.word, count(*) AS n
      FROM tokens t JOIN user_records u USING (line_no)
      WHERE u.favoriteFruit IS NOT NULL GROUP BY ALL)
SELECT favorite_fruit, word, n FROM c
QUALIFY n = max(n) OVER (PARTITION BY favorite_fruit)
"""

_FACTS = f"""WITH facts AS (
  SELECT line_no, age, isActive AS is_active, favoriteFruit AS fruit, {BALANCE_SQL} AS bal
  FROM user_records)
"""

FRUIT_VALUE_COUNTS_SQL = _FACTS + """
SELECT fruit AS favorite_fruit, count(*) AS users, min(line_no) AS first_line FROM facts GROUP BY fruit
"""

FRUIT_COUNTS_BY_AGE_SQL = _FACTS + """
SELECT age, fruit AS favorite_fruit, count(*) AS users, min(line_no) AS first_line
FROM facts GROUP BY age, fruit
"""

FRUIT_PREFERENCE_BY_AGE_BAND_SQL = """
SELECT age_band, favorite_fruit, users, users / sum(users) OVER (PARTITION BY age_band) AS share
FROM (SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, favoriteFruit AS favorite_fruit, count(*) AS users
      FROM user_records GROUP BY 1, 2)
"""

AGE_HISTOGRAM_SQL = """
SELECT age, count(*) AS users, count(*) FILTER (WHERE isActive) AS active_users,
       count(*) FILTER (WHERE favoriteFruit = 'apple') AS apple_lovers
FROM user_records GROUP BY age
"""

AGES_WITHOUT_APPLE_LOVERS_SQL = """
SELECT DISTINCT age FROM user_records WHERE age IS NOT NULL
EXCEPT
SELECT DISTINCT age FROM user_records WHERE favoriteFruit = 'apple'
"""

_APPLE_AGE = """(SELECT age FROM (SELECT age, count(*) AS n, min(line_no) AS fl FROM user_records
   WHERE favoriteFruit = 'apple' AND age IS NOT NULL GROUP BY age) ORDER BY n DESC, fl LIMIT 1)"""

AGE_SUMMARY_SQL = f"""
SELECT min(age) AS age_min, max(age) AS age_max, avg(age) AS age_mean,
       median(age)::DOUBLE AS age_median, {_APPLE_AGE} AS age_with_most_apple_lovers,
       min(age) FILTER (WHERE favoriteFruit IS DISTINCT FROM 'apple') AS youngest_age_hating_apples,
       max(age) FILTER (WHERE favoriteFruit IS DISTINCT FROM 'apple') AS oldest_age_hating_apples
FROM user_records
"""

# Sorted non-null ages with their 0-based positions, for the swapped median.
_AS_CODED_MEDIAN = """(
  WITH a AS (SELECT age, row_number() OVER (ORDER BY age) - 1 AS i FROM user_records WHERE age IS NOT NULL),
  n AS (SELECT count(*) AS n FROM a)
  SELECT CASE WHEN n.n = 0 THEN NULL
              WHEN n.n % 2 = 1 THEN ((SELECT age FROM a WHERE i = CASE WHEN n.n = 1 THEN 0 ELSE n.n // 2 - 1 END)
                                   + (SELECT age FROM a WHERE i = n.n // 2)) / 2.0
              ELSE (SELECT age FROM a WHERE i = n.n // 2)::DOUBLE END FROM n)"""

MEDIAN_AGE_AS_CODED_SQL = f"SELECT {_AS_CODED_MEDIAN}::DOUBLE AS median_age"

BALANCE_SUMMARY_SQL = _FACTS + """
SELECT count(*) AS users, count(bal) AS users_with_balance,
       coalesce(sum(bal), 0)::DOUBLE AS balance_total,
       (sum(bal)::DOUBLE / nullif(count(bal), 0)) AS balance_mean,
       (sum(bal) FILTER (WHERE is_active))::DOUBLE / nullif(count(bal) FILTER (WHERE is_active), 0) AS active_user_mean,
       (sum(bal) FILTER (WHERE fruit = 'strawberry'))::DOUBLE
         / nullif(count(bal) FILTER (WHERE fruit = 'strawberry'), 0) AS strawberry_lovers_mean
FROM facts
"""

SORTED_AGES_SQL = """
SELECT row_number() OVER (ORDER BY age) - 1 AS position, age FROM user_records WHERE age IS NOT NULL
"""

EXACT_BALANCE_QUANTILES_SQL = _FACTS + """
SELECT unnest([0.01, 0.25, 0.5, 0.75, 0.99])::DOUBLE AS q,
       unnest(quantile_cont(bal::DOUBLE, [0.01, 0.25, 0.5, 0.75, 0.99])) AS balance
FROM facts
"""

STRAWBERRY_BALANCE_TOTAL_SQL = _FACTS + """
SELECT count(*) AS strawberry_lovers, coalesce(sum(bal), 0)::DOUBLE AS strawberry_lovers_total
FROM facts WHERE fruit = 'strawberry'
"""

BALANCE_BY_FRUIT_SQL = _FACTS + """
SELECT fruit AS favorite_fruit, count(*) AS users, coalesce(sum(bal), 0)::DOUBLE AS balance_total,
       sum(bal)::DOUBLE / nullif(count(bal), 0) AS balance_mean,
       count(*) FILTER (WHERE is_active) AS active_users
FROM facts GROUP BY fruit
"""

BALANCE_PARSE_FAILURES_SQL = _FACTS.replace("favoriteFruit AS fruit,", "favoriteFruit AS fruit, balance,") + """
SELECT line_no, balance FROM facts WHERE balance IS NOT NULL AND bal IS NULL
"""

_FLAGS = _FACTS + """,
s AS (SELECT count(bal) AS nb, sum(bal) AS sb, median(age)::DOUBLE AS med FROM facts),
flags AS (
  SELECT f.line_no, f.fruit, coalesce(f.is_active, false) AS is_active,
         coalesce(f.fruit = 'apple', false) AS apple_lover,
         coalesce(f.fruit = 'strawberry', false) AS strawberry_lover,
         coalesce(f.age = s.med, false) AS median_age,
         coalesce(f.bal * s.nb > s.sb, false) AS above_mean_balance,
         f.bal::DOUBLE AS balance
  FROM facts f, s)
"""

USER_COHORT_FLAGS_SQL = _FLAGS + """
SELECT line_no, is_active, apple_lover, strawberry_lover, median_age, above_mean_balance, balance FROM flags
"""

COHORT_TOP_FRUIT_SQL = _FLAGS + """,
m AS (SELECT line_no, fruit, 'active_users' AS cohort FROM flags WHERE is_active
      UNION ALL SELECT line_no, fruit, 'median_age' FROM flags WHERE median_age
      UNION ALL SELECT line_no, fruit, 'acct_balance_gt_mean' FROM flags WHERE above_mean_balance),
c AS (SELECT cohort, fruit, count(*) AS n, min(line_no) AS fl FROM m WHERE fruit IS NOT NULL GROUP BY ALL),
t AS (SELECT * FROM c QUALIFY n = max(n) OVER (PARTITION BY cohort))
SELECT cohort, fruit AS favorite_fruit, n AS users,
       CAST(row_number() OVER (PARTITION BY cohort ORDER BY fl) AS INTEGER) AS tie_rank
FROM t
"""

COHORT_TOP_FRUIT_AS_CODED_SQL = _FACTS + f""",
s AS (SELECT avg(age) AS mean_age, {_AS_CODED_MEDIAN} AS med FROM facts),
m AS (SELECT line_no, fruit, 'active_users' AS cohort FROM facts WHERE is_active
      UNION ALL SELECT line_no, fruit, 'median_age' FROM facts, s WHERE age = s.med
      UNION ALL SELECT line_no, fruit, 'acct_balance_gt_mean' FROM facts, s WHERE bal > s.mean_age),
c AS (SELECT cohort, fruit, count(*) AS n, min(line_no) AS fl FROM m WHERE fruit IS NOT NULL GROUP BY ALL),
w AS (SELECT cohort, fruit FROM c QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY n DESC, fl) = 1)
SELECT k.cohort, w.fruit AS favorite_fruit
FROM (VALUES ('active_users'), ('median_age'), ('acct_balance_gt_mean')) k(cohort)
LEFT JOIN w ON w.cohort = k.cohort
"""

USER_SUMMARY_SQL = _WC + f""",
facts AS (SELECT line_no, age, isActive AS is_active, favoriteFruit AS fruit, {BALANCE_SQL} AS bal
          FROM user_records),
s AS (SELECT count(bal) AS nb, sum(bal) AS sb, median(age)::DOUBLE AS med FROM facts),
mw AS (SELECT word, count(*) AS users, min(line_no) AS fl, arg_min(tie_rank, line_no) AS fr
       FROM tw GROUP BY word),
overall AS (SELECT list(word ORDER BY fl, fr) AS ws FROM mw WHERE users = (SELECT max(users) FROM mw)),
m AS (SELECT line_no, fruit, 'active_users' AS cohort FROM facts WHERE is_active
      UNION ALL SELECT line_no, fruit, 'median_age' FROM facts, s WHERE age = s.med
      UNION ALL SELECT line_no, fruit, 'acct_balance_gt_mean' FROM facts, s WHERE bal * s.nb > s.sb),
c AS (SELECT cohort, fruit, count(*) AS n, min(line_no) AS fl FROM m WHERE fruit IS NOT NULL GROUP BY ALL),
ct AS (SELECT cohort, list(fruit ORDER BY fl) AS fs FROM c
       WHERE (cohort, n) IN (SELECT cohort, max(n) FROM c GROUP BY cohort) GROUP BY cohort)
SELECT (SELECT CAST(sum(coalesce(len(posts), 0)) AS BIGINT) FROM user_records) AS total_post_count,
  coalesce((SELECT ws FROM overall), CAST([] AS VARCHAR[])) AS most_common_word_overall,
  coalesce(sum(bal), 0)::DOUBLE AS balance_total,
  sum(bal)::DOUBLE / nullif(count(bal), 0) AS balance_mean,
  (sum(bal) FILTER (WHERE is_active))::DOUBLE / nullif(count(bal) FILTER (WHERE is_active), 0) AS active_user_mean,
  (sum(bal) FILTER (WHERE fruit = 'strawberry'))::DOUBLE
     / nullif(count(bal) FILTER (WHERE fruit = 'strawberry'), 0) AS strawberry_lovers_mean,
  min(age) AS age_min, max(age) AS age_max, avg(age) AS age_mean, median(age)::DOUBLE AS age_median,
  {_APPLE_AGE} AS age_with_most_apple_lovers,
  min(age) FILTER (WHERE fruit IS DISTINCT FROM 'apple') AS youngest_age_hating_apples,
  max(age) FILTER (WHERE fruit IS DISTINCT FROM 'apple') AS oldest_age_hating_apples,
  coalesce((SELECT fs FROM ct WHERE cohort = 'active_users'), CAST([] AS VARCHAR[])) AS fruit_active_users,
  coalesce((SELECT fs FROM ct WHERE cohort = 'median_age'), CAST([] AS VARCHAR[])) AS fruit_median_age,
  coalesce((SELECT fs FROM ct WHERE cohort = 'acct_balance_gt_mean'), CAST([] AS VARCHAR[])) AS fruit_acct_balance_gt_mean
FROM facts
"""

REPEATED_USER_RECORDS_SQL = """
SELECT min(line_no) AS first_line, count(*) AS copies,
       list_slice(list(line_no ORDER BY line_no), 2, count(*)) AS other_lines
FROM user_records GROUP BY name, posts, age, isActive, favoriteFruit, balance HAVING count(*) > 1
"""

USER_SUMMARY_AS_CODED_SQL = _WC + f""",
facts AS (SELECT line_no, age, isActive AS is_active, favoriteFruit AS fruit, {BALANCE_SQL} AS bal
          FROM user_records),
s AS (SELECT avg(age) AS mean_age, {_AS_CODED_MEDIAN} AS med FROM facts),
cw AS (SELECT word, CAST(sum(n) AS BIGINT) AS n, min(line_no) AS fl, arg_min(fp, line_no) AS ffp
       FROM wc GROUP BY word),
overall AS (SELECT list(word ORDER BY fl, ffp) AS ws FROM cw WHERE n = (SELECT max(n) FROM cw)),
noapple AS (SELECT min(age) AS lo, max(age) AS hi FROM ({AGES_WITHOUT_APPLE_LOVERS_SQL})),
m AS (SELECT line_no, fruit, 'active_users' AS cohort FROM facts WHERE is_active
      UNION ALL SELECT line_no, fruit, 'median_age' FROM facts, s WHERE age = s.med
      UNION ALL SELECT line_no, fruit, 'acct_balance_gt_mean' FROM facts, s WHERE bal > s.mean_age),
c AS (SELECT cohort, fruit, count(*) AS n, min(line_no) AS fl FROM m WHERE fruit IS NOT NULL GROUP BY ALL),
w AS (SELECT cohort, fruit FROM c QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY n DESC, fl) = 1)
SELECT (SELECT CAST(sum(coalesce(len(posts), 0)) AS BIGINT) FROM user_records) AS total_post_count,
  coalesce((SELECT ws FROM overall), CAST([] AS VARCHAR[])) AS most_common_word_overall,
  coalesce(sum(bal), 0)::DOUBLE AS balance_total,
  sum(bal)::DOUBLE / nullif(count(bal), 0) AS balance_mean,
  (sum(bal) FILTER (WHERE is_active))::DOUBLE / nullif(count(bal) FILTER (WHERE is_active), 0) AS active_user_mean,
  coalesce(sum(bal) FILTER (WHERE fruit = 'strawberry'), 0)::DOUBLE AS strawberry_lovers_mean,
  min(age) AS age_min, max(age) AS age_max, avg(age) AS age_mean,
  (SELECT med FROM s)::DOUBLE AS age_median,
  {_APPLE_AGE} AS age_with_most_apple_lovers,
  (SELECT lo FROM noapple) AS youngest_age_hating_apples,
  (SELECT hi FROM noapple) AS oldest_age_hating_apples,
  (SELECT fruit FROM w WHERE cohort = 'active_users') AS fruit_active_users,
  (SELECT fruit FROM w WHERE cohort = 'median_age') AS fruit_median_age,
  (SELECT fruit FROM w WHERE cohort = 'acct_balance_gt_mean') AS fruit_acct_balance_gt_mean
FROM facts
"""
