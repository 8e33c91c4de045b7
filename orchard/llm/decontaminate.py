"""Finding benchmark passages in documents with plain DataFrame operations.

Words are runs of ASCII letters and digits and of anything beyond ASCII, with
A-Z in lower case.  An item's windows are all its runs of ``window`` words; a
shorter item is one window.  A window is looked for by its shingles (runs of a
few words):

1. One pass over the texts keeps the places of all shingles that items have.
2. Each window's shingles are ordered by how rare they are in the documents.  A
   contained window must have all of them, so the rarest one alone is a
   sufficient prefix to join; windows with a shingle that no document has drop out.
3. Its place fixes where the window would start.  Windows that would begin before
   the first word or end after the last are dropped.
4. What is left is verified: every shingle of the window at its exact place.

Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.text import written

SHINGLE = 4
BROADCAST_SHINGLES = 1_000_000
SEPARATORS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words(column: str) -> str:
    """SQL for the words of a text; a null text has none."""
    lower = f"translate({column}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    # Where all characters are ASCII, lower() does the same and is faster.
    lower = f"if(octet_length({column}) = char_length({column}), lower({column}), {lower})"
    return f"array_remove(split(coalesce({lower}, ''), '{SEPARATORS}'), '')"


def _shingle(array: str, at: str, size: int) -> str:
    return f"xxhash64({size}, {', '.join(f'{array}[{at} + {k}]' for k in range(size))})"


def find_windows(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the words that lie in windows of
    ``items`` (item_id, text): doc_id, ``content`` (a hash of the row's text),
    n_words, n_hit, item_ids (sorted as strings).

    Null texts and texts without words have and match nothing.  Repeated rows and
    null ids are kept, repeated items count once, other columns are ignored."""
    texts = items.selectExpr("cast(item_id AS string) AS item_id", f"{words('text')} AS words").where("size(words) > 0")
    starts = f"sequence(0, greatest(size(words) - {window}, 0))"
    windows = texts.selectExpr("item_id", f"explode(transform({starts}, i -> slice(words, i + 1, {window}))) AS words")
    windows = written(windows.selectExpr("item_id", "words", "xxhash64(size(words), words) AS window"), "windows")
    # Windows shorter than a shingle are one shingle of their own size.
    sizes = sorted(r[0] for r in windows.selectExpr(f"least(size(words), {SHINGLE})").distinct().collect())
    by_size = "CASE size " + " ".join(f"WHEN {n} THEN {_shingle('words', 'at', n)}" for n in sizes or [1]) + " END"
    parts = windows.dropDuplicates(["window"]).withColumn("size", F.expr(f"least(size(words), {SHINGLE})"))
    parts = parts.selectExpr("window", "size(words) AS length", "size", "words", "explode(sequence(0, size(words) - size)) AS at")
    parts = written(parts.selectExpr("window", "length", "at", f"{by_size} AS shingle"), "window-shingles")

    wanted = parts.select("shingle").distinct()
    if wanted.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)
    rows = docs.selectExpr("cast(doc_id AS long) AS doc_id", "xxhash64(text) AS content", f"{words('text')} AS words")
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    # Place -1 stands for the text itself, which stays; its hash only spreads it.
    places = [f"transform(sequence(0, size(words) - {n}), i -> struct({n} AS size, i AS at))" for n in sizes]
    if len(sizes) == 1:
        spread = rows.selectExpr("*", f"{sizes[0]} AS size", f"explode(sequence(-1, greatest(size(words) - {sizes[0]}, -1))) AS at")
    else:
        places = [f"if(size(words) >= {n}, {p}, array())" for n, p in zip(sizes, places)]
        both = ", ".join(["array(struct(1 AS size, -1 AS at))", *places])
        spread = rows.selectExpr("*", f"inline(concat({both}))")
    hashed = spread.selectExpr("row", "doc_id", "content", "size(words) AS n_words", "at", f"if(at < 0, row, {by_size}) AS shingle")
    found = hashed.join(wanted.withColumn("wanted", F.lit(True)), "shingle", "left").where("at < 0 OR wanted")
    found = written(found.drop("wanted"), "shingle-places")
    places = found.where("at >= 0").select("row", "n_words", "at", "shingle")

    counts = places.groupBy("shingle").agg(F.count("*").alias("n"))
    prefix = parts.join(counts, "shingle", "left").groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "shingle")).alias("rarest")
    ).where("rarest.n > 0").selectExpr("window", "length", "rarest.at AS offset", "rarest.shingle AS shingle")
    likely = places.join(prefix, "shingle").selectExpr("row", "n_words", "window", "length", "at - offset AS start")
    likely = likely.where("start >= 0 AND start + length <= n_words")

    checks = likely.join(parts.drop("length"), "window").selectExpr("row", "window", "length", "start", "start + at AS at", "shingle")
    held = checks.join(places.select("row", "at", "shingle"), ["row", "at", "shingle"], "left_semi")
    needed = parts.groupBy("window").agg(F.count("*").alias("needed"))
    hits = held.groupBy("row", "window", "length", "start").agg(F.count("*").alias("n"))
    hits = written(hits.join(needed, "window").where("n = needed").select("row", "window", "length", "start"), "window-hits")

    # Words covered: what each window adds beyond the furthest end before it.
    before = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ends = hits.groupBy("row", "start").agg(F.expr("max(start + length) AS end"))
    ends = ends.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = ends.groupBy("row").agg(F.expr("sum(greatest(end - greatest(start, reached), 0)) AS n_hit"))
    whose = hits.select("row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
    whose = whose.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return found.where("at < 0").join(covered, "row", "left").join(whose, "row", "left").selectExpr(
        "doc_id", "content", "cast(n_words AS long) AS n_words", "coalesce(n_hit, 0) AS n_hit", "coalesce(item_ids, array()) AS item_ids"
    )
