"""The running summary against a full recomputation after every file."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from orchard.operators import feed
from orchard.operators import users as U
from orchard.streaming import users as streams


def _line(rng: random.Random) -> str:
    """A made-up user; few ages, fruits and words, so that counts tie."""
    amount = rng.choice(["$1.00", "$2.00", "$-3.50", "$40.00", "$0.000001", "$12,345,678,901,234.00", "none", None])
    return json.dumps({
        "name": {"first": "A", "last": "B"},
        "posts": rng.choice([None, [], [{"post": " ".join(rng.choices("abcd", k=rng.randint(0, 4)))} for _ in range(rng.randint(1, 3))]]),
        "age": rng.choice([None, 20, 21, 22, 150]),
        "isActive": rng.choice([None, True, False]),
        "favoriteFruit": rng.choice([None, "apple", "apple", "strawberry", "pear", ""]),
        "balance": amount if rng.random() < 0.8 else f"${rng.randint(0, 99)}.{rng.randint(10, 99)}",
    })


def test_every_state_equals_a_recomputation(spark, out_dir):
    rng, landing, rows = random.Random(4), os.path.join(out_dir, "landing"), []
    for k in range(7):
        at = dt.datetime(2024, 1, 1 + k // 2)  # pairs of files arrive at the same time
        rows.append([(f"f{k}", n + 1, _line(rng) if rng.random() < 0.9 else "{broken", at) for n in range(rng.choice([1, 6, 12]))])
    for batch in (rows[:1], rows[1:5], rows[5:]):
        lines = [line for file in batch for line in file]
        spark.createDataFrame(lines, streams.ARRIVED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = streams.summaries(spark, landing, os.path.join(out_dir, "out"))
    got = {r.file_name: r.asDict() for r in found.collect()}
    assert sorted(got) == [f"f{k}" for k in range(7)]
    for k in range(7):
        lines = spark.createDataFrame([r[:3] for file in rows[: k + 1] for r in file], "file_name string, line_no long, line string")
        want = U.user_summary(feed.user_records(feed.parse_user_feed(lines))).first().asDict()
        assert {c: got[f"f{k}"][c] for c in want} == want


def test_a_batch_run_again_after_a_stop_adds_nothing_twice(spark, out_dir, monkeypatch):
    """The job dies in the middle of its second batch, with some of the tables written."""
    landing, out, day = os.path.join(out_dir, "landing"), os.path.join(out_dir, "out"), dt.datetime(2024, 1, 1)
    rng = random.Random(8)
    files = [[(f"f{k}", n, _line(rng), day) for n in range(5)] for k in range(2)]

    def land(file):
        spark.createDataFrame(file, streams.ARRIVED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    land(files[0])
    streams.summaries(spark, landing, out)
    land(files[1])
    with monkeypatch.context() as patch:
        patch.setattr(streams.running_summary, "levels", lambda rows: 1 / 0)
        try:
            streams.summaries(spark, landing, out)
        except Exception as error:
            assert "ZeroDivisionError" in str(error)
    found = streams.summaries(spark, landing, out)
    lines = spark.createDataFrame([r[:3] for file in files for r in file], "file_name string, line_no long, line string")
    want = U.user_summary(feed.user_records(feed.parse_user_feed(lines))).first().asDict()
    last = found.where(F.col("file_name") == "f1").first().asDict()
    assert {c: last[c] for c in want} == want
