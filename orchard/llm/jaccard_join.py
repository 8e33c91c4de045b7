"""Exact Jaccard similarity join of documents on word shingles.

Two texts are linked when ``100 * shared >= percent * all`` of their distinct
shingles.  Texts with equal sets are one class from the start.  Then:

1. Shingles are ordered from rare to common.  In this order, linked sets must
   share at least ``m`` shingles among their first ``n - ceil(percent * n) + m``.
2. Each set gets the ``m`` for which its candidates, estimated from the true
   number of sets per prefix shingle, cost least: a longer prefix asks for more
   shared shingles.  Pairs of sets that share as many are candidates.  Where more
   than ``COMMON`` sets have a shingle in their prefix, they are linked to one of
   them instead of each other, so pairs never grow with the square of a group.
3. Connected candidates are compared exactly, in blocks of at most ``BLOCK``
   sets against another.  A large group takes many blocks, in as many tasks.
4. Links found join the sets to components.

Counting each row's links takes every comparison of step 3, so its work grows with the
square of a large group.  Where only components are asked for, the sets of one block
stand for a large group: the others are compared with them first.  Pairs left over are
those of different components that still share a shingle of their prefixes.  In a
group of near copies these are few or none, so the work follows the group's size.

Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.components import components
from orchard.llm.partwise import HELD_FIELDS, PART, Held, by_part, member, numbered, own_part, write_parts
from orchard.llm.text import LOWER, lists, mix, shingles, signed, split_words, text_slices, written

MATCHES = (1, 2, 4, 8)
COMMON = 64
BLOCK = 256
REPRESENTING_ROUNDS = 3
FREQUENT = 1_000_000
HELD_SHINGLES = 4_000_000
VERIFY_COST = 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's begin.  A text
    of fewer than ``size`` words, but not none, has its whole sequence as one."""
    words = split_words(texts, LOWER)
    hashes, inside = shingles(words, size)
    owner, counts = words.owner, words.counts
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            at = words.first[short]
            hashes[at], inside[at] = mix(shingles(words, n)[0][at] + np.uint64(n)), True
    owner, hashes = owner[inside], hashes[inside]
    order = _by_owner(owner, hashes)
    owner, hashes = owner[order], hashes[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _by_owner(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The order by owner, then hash: one sort of packed keys unless keys clash."""
    if len(owner) and owner[-1] < 1 << 20:
        key = owner.astype(np.uint64) << np.uint64(44) | hashes >> np.uint64(20)
        order = np.argsort(key)
        key, sorted_hashes = key[order], hashes[order]
        if not ((key[1:] == key[:-1]) & (sorted_hashes[1:] != sorted_hashes[:-1])).any():
            return order
    return np.lexsort((hashes, owner))


def _frequent_shingles(rows: DataFrame, size: int) -> dict[str, np.ndarray]:
    """The ``FREQUENT`` most common shingles with their counts, leaving out those of
    stretches (``HELD_SHINGLES`` long) that have them once.  Any order of shingles
    gives right results; the closer it is to rarity, the fewer the candidates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def common() -> pa.RecordBatch:
            hashes, times = np.unique(np.concatenate(held), return_counts=True)
            often = times > 1
            return pa.RecordBatch.from_pydict({"shingle": signed(hashes[often]), "n": times[often]})

        for part in text_slices(batches):
            held.append(shingle_sets(part.column("text"), size)[0])
            n += len(held[-1])
            if n > HELD_SHINGLES:
                yield common()
                held, n = [], 0
        if held:
            yield common()

    found = rows.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found, least, total = written(found, "common-shingles"), 1, 0
    # The lowest count that keeps the table within its bound.
    for least, shingles_of_it in found.groupBy(F.least("n", F.lit(10_000))).count().orderBy(F.desc("least(n, 10000)")).collect():
        total += shingles_of_it
        if total > FREQUENT:
            least += 1
            break
    table = found.where(f"n >= {least}").limit(2 * FREQUENT).toArrow().sort_by("shingle")
    return {c: table.column(c).to_numpy() for c in ("shingle", "n")}


def _least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles that a set of ``n`` shares with any set it is linked to."""
    return -(-n * percent // 100)


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """The component of every row of ``docs`` (doc_id, text) under links of at
    least ``percent`` similarity on shingles of ``size`` words, A-Z in lower case.

    Returns doc_id, ``n_shingles``, ``component_id`` (the smallest doc_id that
    links reach, its own included), ``n_links`` (rows it is linked with; left out, and
    large groups done faster, unless ``count_links``),
    ``component`` (a key of the component, null without shingles) and ``content``
    (a hash of the text, which tells rows that share an id apart).
    Null texts and texts without words have no shingles and no links.  Rows may
    repeat, and a null id is never a component's id unless all its rows have none."""
    rows = numbered(docs.select(F.col("doc_id").cast("long"), "text")).withColumn("content", F.xxhash64("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(rows, size))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for part in text_slices(batches):
            hashes, first = shingle_sets(part.column("text"), size)
            n = np.diff(first)
            owner, hashes = np.repeat(np.arange(len(n)), n), signed(hashes)
            sums, some = np.zeros(len(n), np.uint64), n > 0
            if some.any():
                sums[some] = np.add.reduceat(mix(hashes.view(np.uint64)), first[:-1][some])
            weight = np.zeros(len(hashes), np.int64)
            if len(common["shingle"]):
                at = np.minimum(np.searchsorted(common["shingle"], hashes), len(common["shingle"]) - 1)
                weight = np.where(common["shingle"][at] == hashes, common["n"][at], 0)
            # Hashes are in order already, so only the common ones move.
            order = np.argsort(owner << 32 | np.minimum(weight, (1 << 32) - 1), kind="stable")
            place = np.arange(len(order)) - first[owner]
            spare = n - _least_shared(n, percent)
            # Level m: the place is in the prefix of those that must share m shingles.
            keep = place < np.minimum(spare + MATCHES[-1], n)[owner]
            ends = np.append(0, np.cumsum(keep))[first]
            level = np.maximum(place - spare[owner] + 1, 1)[keep].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("row"), part.column("content"), pa.array(signed(mix(sums + n.astype(np.uint64)))),
                pa.array(n), lists(hashes[order][keep], ends), lists(level, ends),
            ], ["doc_id", "row", "content", "node", "n", "shingles", "levels"])

    fields = "doc_id long, row long, content long, node long, n long, shingles array<long>, levels array<int>"
    sets = written(rows.mapInArrow(prefixes, fields), "prefixes")
    nodes = sets.where("n > 0").groupBy("node", "n").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.min("row").alias("row"))
    nodes = written(nodes, "sets")
    prefixes_left = _chosen_prefixes(written(_shared(sets), "shared-prefixes"), percent)
    if count_links:
        groups = _in_blocks(components(_candidates(prefixes_left, percent)))
        links = written(_verified(rows, nodes, groups, size, percent), "links")
    else:
        links = _connecting_links(rows, nodes, written(prefixes_left, "chosen-prefixes"), size, percent)

    roots = components(links.selectExpr("node AS a", "root AS b"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = nodes.join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = labelled.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labelled = labelled.join(smallest, "root").selectExpr("node", "root", "component_id", "copies - 1 + coalesce(links, 0) AS n_links")
    found = sets.select("doc_id", "content", "node", "n").join(labelled, "node", "left").selectExpr(
        "doc_id", "n AS n_shingles", "if(n = 0, doc_id, component_id) AS component_id", "if(n = 0, 0, n_links) AS n_links",
        "root AS component", "content",
    )
    return found if count_links else found.drop("n_links")


def _shared(sets: DataFrame) -> DataFrame:
    """The prefix shingles that more than one set has, with the number of sets.

    Most shingles are one document's alone.  Tasks first send one row for each
    distinct shingle of a part, and learn which others have it, too;
    then only shared shingles move with their sets."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in by_part(batches):
            held = Held(number)
            for batch in part:
                hashes = batch.column("shingles").flatten().to_numpy()
                yield from held.add(hashes, np.zeros(len(hashes), np.int64))
            yield from held.flush()

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in by_part(batches):
            table = own_part(found, number)
            known = np.sort(table.column("hash").to_numpy()) if table else np.zeros(0, np.int64)
            for batch in part:
                lengths = batch.column("shingles").value_lengths().to_numpy()
                hashes, levels = (batch.column(c).flatten().to_numpy() for c in ("shingles", "levels"))
                hit = member(hashes, known)[0]
                node, n = (np.repeat(batch.column(c).to_numpy(), lengths)[hit] for c in ("node", "n"))
                yield pa.RecordBatch.from_pydict({"shingle": hashes[hit], "node": node, "n": n, "level": levels[hit]})

    rows = sets.where("n > 0").selectExpr("node", "n", "shingles", "levels", PART)
    counts = rows.mapInArrow(distinct, HELD_FIELDS).select("hash", "part", "n")
    counts = counts.withColumn("n", F.sum("n").over(Window.partitionBy("hash"))).where("n > 1")
    found = write_parts(counts.select("hash", "part").distinct(), "shared-shingles")
    prefix = rows.mapInArrow(shared, "shingle long, node long, n long, level int").dropDuplicates(["shingle", "node"])
    prefix = written(prefix, "prefixes")
    return prefix.join(prefix.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1"), "shingle")


def _chosen_prefixes(rows: DataFrame, percent: int) -> DataFrame:
    """The rows of each set's prefix at the length that costs it least."""
    # Reading the sets of m's prefix shingles, and comparing those that share m of them.
    cost = [F.sum(F.when(F.col("level") <= m, F.col("sets"))) * (1 + VERIFY_COST / m) for m in MATCHES]
    most = f"cast(ceil(n * {percent} / 100) AS int)"
    options = F.array(*[F.struct(c.alias("cost"), F.lit(m).alias("m")) for c, m in zip(cost, MATCHES)])
    chosen = rows.groupBy("node").agg(options.alias("options"), F.max("n").alias("n"))
    chosen = chosen.selectExpr("node", f"array_min(filter(options, o -> o.m <= greatest(1, {most}) AND o.cost IS NOT NULL)).m AS matches")
    return rows.join(chosen, "node").where("level <= matches")


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all sets which may be linked."""
    star = rows.where(f"sets > {COMMON}")
    hubs = star.groupBy("shingle").agg(F.min("node").alias("hub"))
    star = star.join(hubs, "shingle").selectExpr("node AS a", "hub AS b")
    few = rows.where(f"sets <= {COMMON}").select("shingle", "node", "n", "matches")
    other = few.withColumnsRenamed({"node": "b", "n": "b_n", "matches": "b_matches"})
    pairs = few.join(other, "shingle").where(f"node < b AND 100 * n >= {percent} * b_n AND 100 * b_n >= {percent} * n")
    pairs = pairs.groupBy(F.col("node").alias("a"), "b").agg(
        F.count("*").alias("shared"), F.min(F.least("matches", "b_matches")).alias("needed")
    )
    return pairs.where("shared >= needed").select("a", "b").union(star)


def _in_blocks(groups: DataFrame) -> DataFrame:
    """The sets of each group (node, root) in ``blocks`` blocks, each set in its ``own``."""
    sizes = groups.groupBy("root").agg(F.expr(f"cast(ceil(count(*) / {BLOCK}) AS int) AS blocks"))
    return groups.join(sizes, "root").withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) AS int)"))


def _connecting_links(rows: DataFrame, nodes: DataFrame, prefixes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that connect all linked sets, though not every link.

    Each round compares a group's first block with all its sets, which settles the sets
    of that block.  The others go on only where a shingle of their prefixes is also in
    the prefix of a set that is not yet connected to them."""
    groups, links = _in_blocks(components(_candidates(prefixes, percent))), None
    for _ in range(REPRESENTING_ROUNDS):
        found = written(_verified(rows, nodes, groups, size, percent, first_block_only=True), "links")
        links = found if links is None else links.union(found)
        left = groups.where("blocks > 1 AND own > 0").select("node")
        if left.isEmpty():
            return links
        roots = components(links.selectExpr("node AS a", "root AS b"))
        still = prefixes.select("shingle", "node").join(left, "node").join(roots, "node", "left")
        still = written(still.selectExpr("shingle", "node", "coalesce(root, node) AS root"), "unsettled-prefixes")
        apart = still.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("node").alias("hub"))
        edges = still.join(apart.where("low < high").select("shingle", "hub"), "shingle").selectExpr("node AS a", "hub AS b")
        groups = _in_blocks(components(edges))
        if groups.isEmpty():
            return links
    return links.union(written(_verified(rows, nodes, groups, size, percent), "links"))


def _verified(
    rows: DataFrame, nodes: DataFrame, groups: DataFrame, size: int, percent: int, first_block_only: bool = False
) -> DataFrame:
    """Links between the sets of each candidate group, or those that a set of its first
    block has: for every linked set, a set that its links reach and the number of rows
    it is linked with."""
    placed = groups.join(nodes.select("node", "row", "copies"), "node")
    wanted = write_parts(placed.selectExpr(PART, "row", "node", "root", "blocks", "copies", "own"), "wanted-texts")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, own in by_part(batches):
            if (table := own_part(wanted, number)) is None:
                continue
            table = table.sort_by("row")
            known, table = table.column("row").to_numpy(), table.select(["node", "root", "blocks", "copies", "own"])
            for part in text_slices(own):
                hit, where = member(part.column("row").to_numpy(), known)
                if hit.any():
                    found = table.take(pa.array(where[hit])).append_column("text", part.column("text").filter(pa.array(hit)))
                    yield from found.combine_chunks().to_batches()

    held = rows.mapInArrow(texts, "node long, root long, blocks int, copies long, own int, text string")
    # Each block meets every other block of its group once, and itself; or the first block alone.
    others = "sequence(0, blocks - 1)"
    held = held.withColumn("other", F.explode(F.expr(f"if(own > 0, array(0), {others})" if first_block_only else others)))
    held = held.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(table: pa.Table) -> pa.Table:
        hashes, first = shingle_sets(table.column("text").combine_chunks(), size)
        own, copies, node = (table.column(c).to_numpy() for c in ("own", "copies", "node"))
        linked = _linked(hashes, first, percent)
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            linked &= own[:, None] != own[None, :]
        reach = np.arange(len(node))
        while True:  # the smallest position that links reach
            lower = np.minimum(reach, np.where(linked, reach[None, :], len(node)).min(1, initial=len(node)))
            lower = np.minimum(lower, lower[lower])
            if (lower == reach).all():
                break
            reach = lower
        some = linked.any(1)
        return pa.table({"node": node[some], "root": node[reach[some]], "links": (linked @ copies)[some]})

    keys = ["root", "low", "high"]
    return held.groupBy(*keys).applyInArrow(compare, "node long, root long, links long")


def _linked(hashes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets are linked, as a matrix."""
    n = np.diff(first)
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    owner, both = np.repeat(np.arange(len(n)), n), times[column] > 1
    owner, (_, column) = owner[both], np.unique(column[both], return_inverse=True)
    shared = np.zeros((len(n), len(n)), np.float64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, (8 << 20) // max(1, len(n)))
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        some = slice(*np.searchsorted(column, [begin, begin + width]))
        present = np.zeros((len(n), min(width, int(column[-1]) + 1 - begin)), np.float32)
        present[owner[some], column[some] - begin] = 1
        shared += present @ present.T
    linked = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
    np.fill_diagonal(linked, False)
    return linked & (shared > 0)
