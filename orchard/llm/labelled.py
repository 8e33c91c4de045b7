"""Bounded samples of texts and labels for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts with their label: at most ``most`` rows, spread over the ids by a
    hash.  ``labels`` (doc_id, ``label``) is cut first, so the broadcast is
    bounded too.  A repeated id counts once, with its highest label."""
    rows = labels.where(f"doc_id IS NOT NULL AND {label} IS NOT NULL")
    rows = rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id").dropDuplicates(["doc_id"])


def text_sample(docs: DataFrame, most: int) -> DataFrame:
    """Texts of about ``most`` documents, chosen by a hash of their id; one for each id."""
    share = min(1.0, most / max(1, docs.count()))
    spread = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    return docs.select("doc_id", "text").where(spread < int(share * (1 << 30))).dropDuplicates(["doc_id"])
