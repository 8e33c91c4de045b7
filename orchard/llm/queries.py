"""The operators applied to a folder of Parquet tables.

Every function takes ``(spark, tables_dir)`` and returns one row per document
(or per search result) with sizes and digests of what its operator produced, so
that runs can be compared without moving texts.  Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (
    decontaminate,
    fill_in_middle,
    jaccard_join,
    lattice_lm,
    packing,
    piece_codec,
    quality,
    repeats,
    secret_ledger,
    token_files,
    top_k_search,
    toxicity,
)
from orchard.llm.text import id_bucket
from orchard.session import run_folder
from orchard.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vector_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by inner product of
    components in 1/1024 steps."""
    rows = _table(spark, tables_dir, "embeddings").where(
        "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    )
    steps = rows.selectExpr("vec_id", "transform(embedding, x -> cast(floor(1024 * cast(x AS double)) AS long)) AS vector")
    return top_k_search.top_k(steps, steps.where("vec_id % 100 = 0"), k=10)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each one as read back."""
    folder = run_folder(spark, "tokens")
    docs = _table(spark, tables_dir, "documents")
    manifest = token_files.write_token_files(docs, folder, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(manifest, folder).selectExpr(
        "doc_id", "start", "cast(octet_length(tokens) / 4 AS long) AS n_tokens", "crc32(tokens) AS ids_crc32"
    )


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents as SentencePiece ids and decode them again."""
    coded = piece_codec.encode_and_decode(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.selectExpr(
        "doc_id",
        "cast(size(ids) AS long) AS n_tokens",
        "sha2(cast(array_join(cast(ids AS array<string>), ' ') AS binary), 256) AS ids_sha256",
        "sha2(cast(decoded AS binary), 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents.  Labels of every third document (by a checksum
    of its id) are held out of training, to measure the model on them."""
    docs, fold = _table(spark, tables_dir, "documents"), id_bucket("doc_id", 3)
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(f"{fold} != 1"))
    scored = toxicity.score(docs.select("doc_id", "text"), model, "score")
    return scored.selectExpr("doc_id", f"{fold} = 1 AS held_out", "score", "cast(score >= 0.7 AS int) AS predicted")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, with the same held-out third."""
    docs, fold = _table(spark, tables_dir, "documents"), id_bucket("doc_id", 3)
    model = quality.fit(docs, _table(spark, tables_dir, "labels").where(f"{fold} != 1"))
    scored = quality.score(docs.select("doc_id", "text"), model, "score")
    return scored.selectExpr("doc_id", f"{fold} = 1 AS held_out", "score", "cast(score >= 0.5 AS int) AS predicted")


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of all documents, learnt from four fifths of them."""
    held_out = f"{id_bucket('doc_id', 5)} = 1"
    docs, model = _table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model")
    scored = lattice_lm.score_texts(docs, f"NOT {held_out}", model)
    return scored.selectExpr("doc_id", f"{held_out} AS held_out", "* EXCEPT (doc_id)")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, scanned into a new ledger."""
    found = secret_ledger.find_secrets(_table(spark, tables_dir, "documents"), run_folder(spark, "secret-ledger"))
    spans = "array_join(transform(spans, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"cast(size(filter(spans, s -> s.kind = '{k}')) AS long) AS n_{k}" for k in ("assign", "access", "hex")]
    return found.selectExpr("doc_id", *counts, f"sha2(cast({spans} AS binary), 256) AS base_sha256", f"{spans} AS spans")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents' words that lie in ten-word passages of benchmark items."""
    found = decontaminate.find_windows(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) AS long) AS n_items",
        "sha2(cast(array_join(item_ids, ',') AS binary), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 13 words or more that earlier ones have."""
    cut = repeats.remove_repeats(_table(spark, tables_dir, "documents"), window=13)
    return cut.selectExpr("doc_id", "n_words", "n_removed", "sha2(cast(kept AS binary), 256) AS kept_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents that share 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"), size=4, percent=85)


def rearranged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of all documents rearranged for filling in the middle, and put back."""
    docs = _table(spark, tables_dir, "documents")
    return fill_in_middle.fill_in_middle(docs, seed=42, percent=50, suffix_first_percent=80).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored().cast("binary"), 256).alias("restored_sha256"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, one row per piece."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), size=4096, end_id=2)
    return pieces.selectExpr("doc_id", "start", "length", "crc32(tokens) AS ids_crc32", "doc_tokens", "sequence_id", "offset")
