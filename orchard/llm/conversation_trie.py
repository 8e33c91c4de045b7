"""The prefix trie of conversations: which of them begin with the same turns.

1. Conversations are cut into blocks of ``BLOCK`` turns.  A block is known by digests
   of all turns up to its start and up to its end, so conversations with equal
   beginnings fall into the same groups, one row for each block instead of each turn.
2. Where all conversations that go on after a block go on with the same one, every
   turn of it has the same members.  Only blocks with siblings are taken apart into
   turns and grouped again, by then as single rows however many conversations they have.
3. Sums over subtrees need no walk over levels: each node counts for its smallest
   member, and a node's sum is that of its members from its depth on.

A digest is the exclusive or of two 64-bit hashes of each turn and its position, so
the turns of one long conversation can be digested in stretches, in many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.text import written

BLOCK = 4
#: Rows of one parent are spread over this many groups when they look up its values.
SPREAD = 64
#: Ids are joined to text in runs of this many possible values (a power of two).
RUN = 4096
NODE = ["depth", "x", "y"]
FROM = ["from_x", "from_y"]


def _running(rows: DataFrame, columns: dict[str, str], backwards: bool = False) -> DataFrame:
    """Replace ``columns`` by their running aggregates (``sum`` or ``bit_xor``) over
    each conversation's rows in order of ``place``, the own row included.

    Rows lie in stretches: ``part`` numbers them in the order of conversations and
    turns, and each is added up alone.  At most one conversation of a stretch goes on
    in the next, so what has to be carried over is one row for each stretch."""
    way = F.desc if backwards else F.asc
    within = Window.partitionBy("conv_id", "part").orderBy(way("place")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy(way("part")).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("conv_id", "part").agg(*[F.expr(f"{f}({c}) AS before_{c}") for c, f in columns.items()])
    carried = carried.withColumns({f"before_{c}": F.expr(f"{f}(before_{c})").over(before) for c, f in columns.items()})
    carried = carried.where(f"before_{next(iter(columns))} IS NOT NULL")
    rows = rows.withColumns({c: F.expr(f"{f}({c})").over(within) for c, f in columns.items()})
    both = {c: F.expr(f"{c} {'+' if f == 'sum' else '^'} coalesce(before_{c}, 0)") for c, f in columns.items()}
    return rows.join(F.broadcast(carried), ["conv_id", "part"], "left").withColumns(both).drop(*[f"before_{c}" for c in columns])


def _look_up(rows: DataFrame, values: DataFrame, keys: list[str], own: list[str]) -> DataFrame:
    """Add the ``values`` of ``keys`` to ``rows``, many of which may share a key: it is
    looked up once in each of ``SPREAD`` groups of them, told apart by ``own``."""
    rows = rows.withColumn("spread", F.expr(f"pmod(xxhash64({', '.join(own)}), {SPREAD})"))
    found = rows.select(*keys, "spread").distinct().join(values, keys)
    return rows.join(found, [*keys, "spread"], "left").drop("spread")


def _digested(turns: DataFrame) -> DataFrame:
    """Every turn with its depth (from 1), the digests of all turns up to it (x, y)
    and before it (from_x, from_y), and the bytes of its text."""
    text = "coalesce(role, ''), coalesce(text, '')"
    rows = turns.where("conv_id IS NOT NULL").selectExpr(
        "cast(conv_id AS long) AS conv_id", "turn", f"xxhash64(1, {text}) AS a", f"xxhash64(2, {text}) AS b",
        "cast(octet_length(coalesce(text, '')) AS long) AS bytes",
    )
    rows = written(rows.repartitionByRange("conv_id", "turn", "a", "b").withColumn("part", F.spark_partition_id()), "turns")
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "a", "b")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("depth", F.lit(1).cast("long")).drop("turn")
    rows = _running(rows, {"depth": "sum"}).withColumns({"x": F.expr("xxhash64(depth, a, b)"), "y": F.expr("xxhash64(depth, b, a)")})
    rows = rows.withColumnsRenamed({"a": "from_x", "b": "from_y"}).withColumns({"from_x": F.col("x"), "from_y": F.col("y")})
    return _running(rows, {"x": "bit_xor", "y": "bit_xor"}).withColumns({"from_x": F.expr("from_x ^ x"), "from_y": F.expr("from_y ^ y")})


def _beginnings(turns: DataFrame) -> DataFrame:
    """All distinct beginnings of at least one turn, with the number of their members
    and the smallest of them."""
    turn = F.struct(*NODE, *FROM, "bytes")
    blocks = turns.groupBy("conv_id", F.expr(f"(depth - 1) DIV {BLOCK} AS block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    blocks = blocks.selectExpr("*", *[f"turns[0].{c} AS {c}" for c in FROM], "element_at(turns, -1).x AS x", "element_at(turns, -1).y AS y")
    start, end = ["block", *FROM], ["x", "y"]
    groups = blocks.groupBy(*start, *end).agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"))
    groups = written(groups, "blocks")
    siblings = groups.groupBy(*start).agg(F.count("*").alias("siblings"))
    each = _look_up(groups, siblings, start, end).selectExpr("siblings", "n_convs", "conv_id", "inline(turns)")
    split = each.where("siblings > 1").groupBy(*NODE, *FROM, "bytes").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return each.where("siblings = 1").drop("siblings").unionByName(split)


def _subtree_sums(turns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved bytes of the subtree of every node but the root.

    A node's values count for its smallest member.  That conversation belongs to all
    nodes above, so what the members of a node have from its depth on is the sum."""
    own = nodes.selectExpr("conv_id", "depth", "cast(n_children = 0 AS long) AS n_leaves", "(n_convs - 1) * bytes AS saved_tokens")
    rows = turns.select("conv_id", "part", "place", *NODE).join(own, ["conv_id", "depth"], "left").fillna(0, ["n_leaves", "saved_tokens"])
    rows = _running(rows, {"n_leaves": "sum", "saved_tokens": "sum"}, backwards=True).where("n_leaves > 0 OR saved_tokens > 0")
    sums = [F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    root = own.agg(*sums).selectExpr("0L AS depth", "0L AS x", "0L AS y", "*")
    return rows.groupBy(*NODE).agg(*sums).unionByName(root)


def _ends_digest(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending
    order, joined by commas.  Ids come in runs of bounded size, hashed one by one."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        found = []
        for node, runs in groupby(rows, key=lambda row: row[:3]):
            state, comma = hashlib.sha256(), ""
            for *_, ids in runs:
                state.update((comma + ids).encode())
                comma = ","
            found.append((*node, state.hexdigest()))
            if len(found) == 10_000:
                yield batch(found)
                found = []
        if found:
            yield batch(found)

    def batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], [*NODE, "ends_sha256"])

    runs = ends.groupBy(*NODE, F.expr(f"shiftright(conv_id, {RUN.bit_length() - 1}) AS run")).agg(
        F.expr("array_join(cast(array_sort(collect_list(conv_id)) AS array<string>), ',') AS ids")
    )
    ordered = runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning (node) of the conversations in ``turns``
    (conv_id, turn, role, text), the empty one included.

    Returns conv_id (the smallest of the conversations that begin so: its first ``depth``
    turns are the node's), depth, parent_conv_id (the same for the node with a turn less; null
    for the empty beginning), n_convs, n_children, n_leaves (nodes without children in
    the subtree, itself included), saved_tokens (bytes of text, over the subtree, that
    need no second pass when each beginning is processed once) and ends_sha256
    (SHA-256 of the comma-joined ids of the conversations that end here).

    ``conversations`` (conv_id) may name some without turns.  Null roles and texts are
    empty ones.  Turns are ordered with nulls first; those that share a number are
    ordered by a hash of their content, and repeated rows are turns of their own.
    Rows without conv_id and other columns are ignored.  A very long text or
    conversation counts whole.  Without conversations there are no rows."""
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).where("conv_id IS NOT NULL").distinct()
    turns = written(_digested(turns), "digested-turns")
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").cast("long").alias("conv_id")).where("n_convs > 0")
    root = root.selectExpr("*", "0L AS depth", "0L AS x", "0L AS y", "0L AS from_x", "0L AS from_y", "0L AS bytes")
    nodes = written(_beginnings(turns).unionByName(root), "nodes")

    children = nodes.where("depth > 0").groupBy(F.expr("depth - 1 AS depth"), *[F.col(f).alias(n) for f, n in zip(FROM, NODE[1:])])
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, ["n_children"])
    nodes = written(nodes, "nodes-with-children")
    parents = nodes.selectExpr("depth + 1 AS depth", "x AS from_x", "y AS from_y", "conv_id AS parent_conv_id")
    last = turns.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    ends = ids.join(last, "conv_id", "left").selectExpr("cast(conv_id AS long) AS conv_id", *[f"coalesce(last.{c}, 0) AS {c}" for c in NODE])
    found = _look_up(nodes, parents, ["depth", *FROM], ["x", "y"]).join(_subtree_sums(turns, nodes), NODE).join(_ends_digest(ends), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
