"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before it kept, and returns a DataFrame; ``run`` writes it as Parquet and
hands it, read again, to the next.  A run that dies can go on from the last
stage it wrote.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import decontaminate, jaccard_join, piece_codec, secret_ledger, toxicity
from orchard.session import run_folder
from orchard.sources.tables import table_path

TOXIC = 0.7
# What tells rows apart, as columns that are never null.
KEY = {"id": "coalesce(doc_id, -1)", "no_id": "doc_id IS NULL", "content": "xxhash64(text)"}


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that a model trained on the labels finds toxic."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    column = "toxicity"
    while column in map(str.lower, docs.columns):
        column += "_"
    return toxicity.score(docs, model, column).where(F.col(column) < TOXIC).drop(column)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates
    (80 % of five-word shingles in common); texts without words are no duplicates."""
    found = jaccard_join.similar_documents(docs, size=5, percent=80)
    groups = found.where("component IS NOT NULL").groupBy("component")
    kept = groups.agg(F.min(F.struct("doc_id", "content")).alias("first")).select("first.*")
    kept = kept.union(found.where("component IS NULL").select("doc_id", "content"))
    return _matching(docs, kept, "left_semi").dropDuplicates([*KEY]).select("doc.*")  # rows may repeat


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold ten words in a row of a benchmark item."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return _matching(docs, decontaminate.find_windows(docs, items).where("n_hit > 0"), "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, access keys and long hexadecimal strings; every document stays."""
    masked = secret_ledger.mask_secrets(docs, run_folder(spark, "secret-ledger"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return piece_codec.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Documents (as ``doc``) whose id and text are (``left_semi``) or aren't
    (``left_anti``) in ``rows``.  Their own columns may have any names."""
    rows = rows.selectExpr("coalesce(doc_id, -1) AS id", "doc_id IS NULL AS no_id", "content")
    keys = [F.expr(key).alias(name) for name, key in KEY.items()]
    return docs.select(F.struct("*").alias("doc"), *keys).join(rows, [*KEY], how)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_leaked),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{k + 1}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
