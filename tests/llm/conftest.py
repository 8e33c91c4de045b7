"""File reads that Spark cuts differently from one pass to the next."""

from __future__ import annotations

import pytest

from orchard.llm import partwise

SPLITS = "spark.sql.files.minPartitionNum"


@pytest.fixture()
def changing_splits(spark, monkeypatch):
    """A function for a module: once the module has written what a first pass found,
    files are cut into more partitions, as when executors join late."""

    def change(module) -> None:
        def write_parts(rows, job):
            folder = partwise.write_parts(rows, job)
            spark.conf.set(SPLITS, 64)
            return folder

        spark.conf.set(SPLITS, 1)
        monkeypatch.setattr(module, "write_parts", write_parts)

    yield change
    spark.conf.unset(SPLITS)
