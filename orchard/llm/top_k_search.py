"""Exact top-k inner-product search by distributed histogram selection.

Every query is scored against every candidate, block by block.  A histogram of
each query's scores over a range that is known to hold its k-th best score
narrows that range by a factor of ``BINS`` per pass, until it is one value.  A
last pass keeps the scores above that value and, of those equal to it, the
smallest ids.  Passes score again instead of storing scores, a block sends no
bins below its own k-th best score, and nothing is gathered per query but
histograms and the at most k rows that each block can contribute.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.text import written

BINS = 1024
QUERY_BLOCK = 256
CANDIDATE_BLOCK = 2048
EXACT_FLOAT = 1 << 53


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates as blocks of equally long vectors: ids and a matrix, as bytes."""
    for batch in batches:
        ids, vectors = batch.column("vec_id").to_numpy(), batch.column("vector")
        values, sizes = vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for rows in np.split(same, range(CANDIDATE_BLOCK, len(same), CANDIDATE_BLOCK)):
                matrix = values[starts[rows][:, None] + np.arange(size)]
                packed = [[int(size)], [ids[rows].tobytes()], [matrix.tobytes()]]
                yield pa.RecordBatch.from_pydict(dict(zip(("size", "ids", "matrix"), packed)))


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each pair of blocks: query ids, their state, candidate ids, scores and
    which scores count (a vector is no candidate for itself)."""
    for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
        queries = [q for q in row["queries"] if len(q["vector"]) == row["size"]]
        if not queries:
            continue
        ids = np.frombuffer(row["ids"], np.int64)
        matrix = np.frombuffer(row["matrix"], np.int64).reshape(len(ids), row["size"])
        asked = np.array([q["vector"] for q in queries], np.int64).reshape(len(queries), row["size"])
        largest = [float(np.abs(m.astype(float)).max(initial=0)) for m in (asked, matrix)]
        if largest[0] * largest[1] * row["size"] < EXACT_FLOAT:
            scores = (asked.astype(float) @ matrix.T.astype(float)).astype(np.int64)
        else:
            scores = asked @ matrix.T
        query_ids = np.array([q["query_id"] for q in queries])
        state = {k: np.array([q[k] for q in queries], np.int64)[:, None] for k in ("low", "need")}
        yield query_ids, state, ids, scores, ids[None, :] != query_ids[:, None]


def _histograms(shift: int, bins_used: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, state, _, scores, counts in _scored(batches):
            # Differences are taken modulo 2^64, so a range may span all longs.
            bins = (scores.view(np.uint64) - state["low"].view(np.uint64)) >> np.uint64(shift)
            counts = counts & (scores >= state["low"]) & (bins < bins_used)
            flat = (np.arange(len(query_ids))[:, None] * BINS + bins.astype(np.int64))[counts]
            found = np.bincount(flat, minlength=len(query_ids) * BINS).reshape(-1, BINS)
            above = np.cumsum(found[:, ::-1], axis=1)[:, ::-1] - found
            row, at = np.nonzero((found > 0) & (above < state["need"]))
            columns = {"query_id": query_ids[row], "bin": at, "n": found[row, at]}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for query_ids, state, ids, scores, counts in _scored(batches):
        order = np.argsort(ids, kind="stable")
        ids, scores, counts = ids[order], scores[:, order], counts[:, order]
        equal = counts & (scores == state["low"])
        keep = counts & (scores > state["low"]) | equal & (np.cumsum(equal, axis=1) <= state["need"])
        row, at = np.nonzero(keep)
        columns = {"query_id": query_ids[row], "vec_id": ids[at], "score": scores[row, at]}
        yield pa.RecordBatch.from_pydict(columns)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, ties to
    the smaller id: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and ``vector`` (array of longs).  Rows with a null in
    either take no part.  An id that repeats counts once, with its smallest
    vector.  A query is compared with vectors of its own length, never with its
    own id; with fewer than ``k`` such vectors all are returned.  Scores are
    64-bit integers and wrap around like Spark's.  Other columns are ignored."""

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        rows = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
        return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    vectors, queries = written(usable(vectors), "vectors"), written(usable(queries), "queries")
    blocks = written(vectors.mapInArrow(_blocks, "size long, ids binary, matrix binary"), "vector-blocks")
    largest = "max(greatest(abs(cast(array_max(vector) AS double)), abs(cast(array_min(vector) AS double)))) AS x"
    top, asked = vectors.selectExpr(largest, "max(size(vector)) AS n").first(), queries.selectExpr("count(*)", largest).first()
    bound = min(int((top[0] or 0) * (asked[1] or 0) * (top[1] or 0) * 1.01) + 1, (1 << 63) - 1)
    groups = -(-asked[0] // QUERY_BLOCK) or 1
    width = (2 * bound).bit_length()  # 2^width values from -bound on hold every score
    state = queries.selectExpr("vec_id AS query_id", f"{-bound}L AS low", f"{k}L AS need")

    def pairs() -> DataFrame:
        each = queries.withColumnRenamed("vec_id", "query_id").join(state, "query_id")
        each = each.groupBy(F.expr(f"pmod(xxhash64(query_id), {groups})"))
        asked = each.agg(F.collect_list(F.struct("query_id", "vector", "low", "need")).alias("queries"))
        return asked.select("queries").crossJoin(blocks)  # blocks of stated queries, not rows

    best = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    while width:
        bins_used = min(BINS, 1 << width)
        width -= bins_used.bit_length() - 1
        counts = pairs().mapInArrow(_histograms(width, bins_used), "query_id long, bin long, n long")
        reached = counts.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        reached = reached.withColumn("up_to", F.sum("n").over(best))
        # The bin in which the k-th best score lies; with too few scores there is
        # none, and the range's lower end lets all of them pass.
        old = state.withColumnsRenamed({"low": "old_low", "need": "old_need"})
        bins = reached.join(old, "query_id").where("up_to >= old_need AND up_to - n < old_need")
        found = bins.selectExpr("query_id", f"old_low + shiftleft(bin, {width}) AS low", "old_need - (up_to - n) AS need")
        state = written(old.join(found, "query_id", "left").selectExpr(
            "query_id", "coalesce(low, old_low) AS low", "coalesce(need, old_need) AS need"), "top-k-range")

    hits = pairs().mapInArrow(_hits, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
