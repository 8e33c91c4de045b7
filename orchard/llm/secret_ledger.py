"""Secret scanning that never scans the same text twice.

A text is a blob named by its SHA-256.  The ledger, a Parquet folder that only
grows, says which rules (name and version) have scanned which blob and what
they found.  A scan looks up every document's blob, reads one copy of each blob
that some current rule has not seen, applies just those rules, appends to the
ledger, and joins findings back to every document that holds the blob.  A
document that changed over time is given as one row per historical version.

A scan that dies before its append leaves the ledger as it was.  Two scans at
once may both record a blob; findings are a set, so results stay the same.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.text import text_slices, written

LEDGER = "blob binary, rules array<string>, spans array<struct<start:int,end:int,rule:string>>"
BLOB = "unhex(sha2(cast(coalesce(text, '') AS binary), 256))"


@dataclass(frozen=True)
class Rule:
    """Finds ``pattern``, leftmost first, where ``group`` has ``least`` characters.
    Raise ``version`` with every change, so that old blobs are scanned again."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"

    def spans(self, text: str) -> Iterator[dict]:
        for m in re.finditer(self.pattern, text, re.ASCII):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield {"start": m.start(), "end": m.end(), "rule": self.name}


# Assigned passwords and keys, cloud access key ids, and long hexadecimal strings.
# The last two patterns ask for the least length themselves, which finds the same
# strings as filtering later, since a match always takes a whole run.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 12, group=2),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def find_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Spans of secrets (start, end in code points, kind) in each row of ``docs``
    (doc_id, text), by start and then in the order of ``rules``: doc_id, blob, spans.

    Null texts are empty ones; repeated rows and null ids are kept.  ``ledger``
    is a shared folder, made on first use."""
    spark, current = docs.sparkSession, F.array(*[F.lit(r.name) for r in rules])
    keyed = docs.selectExpr("cast(doc_id AS long) AS doc_id", "text", f"{BLOB} AS blob")
    paths = written(keyed.select("doc_id", "blob"), "blobs")

    seen = _read(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    # One document stands for its blob: copies are neither moved nor scanned.
    first = paths.groupBy("blob").agg(F.min(F.coalesce("doc_id", F.lit(-1))).alias("at"))
    missing = F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
    unseen = first.join(seen, "blob", "left").select("at", "blob", missing.alias("rules")).where("size(rules) > 0")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_name = {r.name: r for r in rules}
        for part in text_slices(batches):
            texts, names = part.column("text").to_pylist(), part.column("rules")
            spans = [[s for n in ns for s in by_name[n].spans(t or "")] for t, ns in zip(texts, names.to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("blob"), names, pa.array(spans, span_type)], ["blob", "rules", "spans"])

    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("rule", pa.string())]))
    texts = keyed.withColumn("at", F.coalesce("doc_id", F.lit(-1))).drop("doc_id")
    new = texts.join(unseen, ["at", "blob"]).select("blob", "rules", "text").mapInArrow(scan, LEDGER)
    new.write.mode("append").parquet(ledger)

    # Findings of the current rule versions only, in the order of the rules.
    place = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.name, k)])
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    found = _read(spark, ledger).select("blob", F.explode("spans").alias("s"))
    found = found.select("blob", F.struct("s.start", place[F.col("s.rule")].alias("place"), "s.end").alias("s"))
    spans = found.where("s.place IS NOT NULL").groupBy("blob").agg(F.sort_array(F.collect_set("s")).alias("spans"))
    named = F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), kinds[s.place].alias("kind")))
    return paths.join(spans.select("blob", named.alias("spans")), "blob", "left").selectExpr(
        "doc_id", "blob", "coalesce(spans, array()) AS spans"
    )


def mask_secrets(docs: DataFrame, ledger: str, mask: str = "[secret]", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping
    spans are masked as one.  Rows without secrets and all other columns stay as
    they are."""
    found = find_secrets(docs, ledger, rules).where("size(spans) > 0").dropDuplicates(["blob"])
    last, span = "element_at(done, -1)", "array(named_struct('start', {}, 'end', {}))"
    apart = f"""aggregate(spans, cast(array() AS array<struct<start:int,end:int>>), (done, s) ->
        if(size(done) > 0 AND s.start < {last}.end,
           concat(slice(done, 1, size(done) - 1), {span.format(f"{last}.start", f"greatest({last}.end, s.end)")}),
           concat(done, {span.format("s.start", "s.end")})))"""
    found = found.selectExpr("blob", f"reverse({apart}) AS spans")  # from the last, so places stay right
    mask = mask.replace("\\", "\\\\").replace("'", "\\'")
    masked = F.expr(f"""if(spans IS NULL, doc.text, aggregate(spans, doc.text, (t, s) ->
        concat(substring(t, 1, s.start), '{mask}', substring(t, s.end + 1))))""")
    # Each row travels as one value, so its columns may have any names.
    keyed = docs.select(F.expr(BLOB).alias("blob"), F.struct("*").alias("doc"))
    joined = keyed.join(found, "blob", "left")
    return joined.select(*[(masked if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
