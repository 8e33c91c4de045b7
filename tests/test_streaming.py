"""Streaming jobs on small landing folders built in the test (made-up rows).

Each job is run, more files land, and the job is run again with the same
folders: the result must equal a single batch computation over all files,
with nothing lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from orchard.operators import revenue
from orchard.sources.tables import PRODUCT_SALES_SCHEMA, USER_FEED_LINES_SCHEMA
from orchard.streaming import users as SU


def _day(d: int, h: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=d, hours=h)


FIRST = [
    ("1", "2024-01-01", "10.00", "2", "a.csv", 1, _day(0)),
    ("2", "2024-01-01", "5.00", "1", "a.csv", 2, _day(0)),
    ("2", "2024-01-01", "5.00", "1", "a.csv", 2, _day(0)),  # loaded twice
    ("x", "2024-01-01", "5.00", "1", "a.csv", 3, _day(0)),  # bad id
    ("3", "2024-01-02", "7.00", "3", "b.csv", 1, _day(1)),
]
SECOND = [
    ("1", "2024-01-01", "10.00", "2", "a.csv", 1, _day(2)),  # a.csv delivered again
    ("2", "2024-01-01", "5.00", "1", "a.csv", 2, _day(2)),
    ("x", "2024-01-01", "5.00", "1", "a.csv", 3, _day(2)),
    ("3", "2024-01-01", "1.00", "1", "c.csv", 1, _day(2, 23)),  # lands before the cutoff
    ("3", "2024-01-01", "1.00", "9", "d.csv", 1, _day(3, 0)),  # lands at the cutoff: late
    ("4", "2024-01-09", "2.50", "4", "e.csv", 1, _day(9)),
    ("5", "2024-01-20", "1.00", "1", "f.csv", 1, _day(20)),
]


def _land(spark, folder: str, name: str, rows, mtime: int) -> None:
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, PRODUCT_SALES_SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))


def _run_twice(spark, out_dir, job):
    landing = os.path.join(out_dir, "landing")
    _land(spark, landing, "part1", FIRST, 1_700_000_000)
    job(landing)
    _land(spark, landing, "part2", SECOND, 1_700_000_100)
    return job(landing)


def _all_rows(spark):
    return spark.createDataFrame(FIRST + SECOND, PRODUCT_SALES_SCHEMA)


def test_feed_streams(spark, out_dir):
    landing = os.path.join(out_dir, "feed")
    lines = [
        ("u1.jsonl", 1, '{"name":{"first":"A","last":"B"},"posts":[{"post":"x y x"}]}'),
        ("u1.jsonl", 2, "not json"),
        ("u2.jsonl", 1, '{"name":{"first":"C","last":"D"},"posts":[{"post":"y"}]}'),
    ]
    for i, name in enumerate(["u1.jsonl", "u2.jsonl"]):
        part = [r for r in lines if r[0] == name]
        path = os.path.join(landing, f"slot={i}")
        spark.createDataFrame(part, USER_FEED_LINES_SCHEMA).coalesce(1).write.parquet(path)
    profiles = SU.profiles(spark, landing, os.path.join(out_dir, "fp"), 1)
    got = {(r.file_name, r.line_no): r.most_common_word_in_posts for r in profiles.collect()}
    assert got == {("u1.jsonl", 1): ["x"], ("u2.jsonl", 1): ["y"]}
    counts = SU.corpus_word_counts(spark, landing, os.path.join(out_dir, "fw"), 1)
    assert {r.word: r.n for r in counts.collect()} == {"x": 2, "y": 2}
