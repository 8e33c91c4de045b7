"""Raw JSON Lines user deliveries: accept, quarantine and parse.

Input rows are ``file_name, line_no, line``.  Every step is a per-row
projection, so parsing scales with the number of tasks reading the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.json_lines import clean_line, is_single_object, parse_object, text_only
from orchard.operators import users as U
from orchard.sources.tables import USER_FIELDS

FEED_KEY = ("file_name", "line_no")
#: The user fields with text as it was written, whatever its JSON type.
RAW_FIELDS = (
    "name struct<first: variant, last: variant>, posts array<struct<post: variant>>, "
    "age int, isActive boolean, favoriteFruit variant, balance variant"
)


def _checked(lines: DataFrame) -> DataFrame:
    clean = clean_line("line")
    return lines.select("file_name", "line_no", "line", clean.alias("clean")).withColumn(
        "accepted", is_single_object(F.col("clean"))
    )


def parse_user_feed(lines: DataFrame) -> DataFrame:
    """Accepted lines as user records: ``file_name, line_no`` and the user
    fields under their declared types.

    A value of the wrong JSON type makes only its field null.  The declared parse
    does so for numbers, booleans, arrays and objects; text fields are read as
    VARIANT, which keeps the type they were written in.  Of a repeated key the last
    value counts.  In ``posts`` an element that isn't an object is null."""
    ok = _checked(lines).where("accepted")
    parsed = ok.select("file_name", "line_no", "clean", parse_object(F.col("clean"), RAW_FIELDS).alias("u"))
    again = F.when(F.col("u.posts").isNull(), parse_object(F.col("clean"), "posts array<variant>"))
    parsed = parsed.withColumn("again", again)
    first, last = (text_only(F.col(f"u.name.{part}")).alias(part) for part in ("first", "last"))
    post = F.transform("u.posts", lambda p: F.when(p.isNotNull(), F.struct(text_only(p["post"]).alias("post"))))
    # A list with other elements is no list of objects to the parser, so it is read again.
    is_object = lambda p: F.schema_of_variant(p).startswith("OBJECT")
    mixed = F.transform("again.posts", lambda p: F.when(is_object(p), F.struct(text_only(F.variant_get(p, "$.post", "variant")).alias("post"))))
    return parsed.select(
        "file_name",
        "line_no",
        F.when(F.col("u.name").isNotNull(), F.struct(first, last)).alias("name"),
        F.coalesce(post, mixed).alias("posts"),
        F.col("u.age").alias("age"),
        F.col("u.isActive").alias("isActive"),
        text_only(F.col("u.favoriteFruit")).alias("favoriteFruit"),
        text_only(F.col("u.balance")).alias("balance"),
    )


def user_feed_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object, unchanged."""
    return _checked(lines).where(~F.col("accepted")).select("file_name", "line_no", "line")


def feed_user_profiles(lines: DataFrame) -> DataFrame:
    """Flat profiles of the accepted lines, keyed by ``file_name, line_no``.

    Parsed records are hash-partitioned by key once and the word pipeline runs
    inside that partitioning.  (Catalyst prunes the posts branch and the light
    profile columns separately, so each branch parses only the fields it
    needs.)"""
    key = list(FEED_KEY)
    parted = parse_user_feed(lines).repartition(*key)
    return U.profiles(parted, key, partitioned=True)


def user_records(parsed: DataFrame, order: Sequence[str] = ("file_name",), keep: Sequence[str] = ()) -> DataFrame:
    """Parsed lines as user records in one input order: ``line_no`` goes by
    ``order``, which tells files apart, then by line.  The running offset is taken
    over one row per file.  Columns to ``keep`` come along."""
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    files = parsed.groupBy(*order).agg(F.max("line_no").alias("__last"))
    files = files.select(*order, F.coalesce(F.sum("__last").over(before), F.lit(0)).alias("__before"))
    fields = [f.name for f in USER_FIELDS.fields]
    return parsed.join(files, list(order)).select((F.col("__before") + F.col("line_no")).alias("line_no"), *fields, *keep)
