"""Connected components of large graphs, by alternating stars.

Every step points the neighbours of a node at the smallest node among them,
first the larger ones, then the smaller ones and the node itself, until each
component is one star around its smallest node.  Steps are joins and partial
minima over edges; no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.text import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    if larger:
        ways = edges.union(edges.selectExpr("b AS a", "a AS b"))
    else:
        ways = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    low = ways.groupBy("a").agg(F.expr("least(a, min(b)) AS low"))
    near = ways.join(low, "a")
    if larger:
        near = near.where("b > a").selectExpr("b AS a", "low AS b")
    else:
        near = near.selectExpr("inline(array(struct(b AS a, low AS b), struct(a, low AS b)))")
    return near.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b: long): node and ``root``,
    its component's smallest node.  Nodes without an edge to another are left out."""
    edges, before = written(edges.select("a", "b").where("a != b").distinct(), "edges"), None
    while True:
        state = tuple(edges.selectExpr("count(*)", "bit_xor(xxhash64(a, b))").first())
        if state == before or not state[0]:
            return edges.selectExpr("a AS node", "b AS root").union(edges.selectExpr("b AS node", "b AS root").distinct())
        edges, before = written(_star(_star(edges, larger=True), larger=False), "edges"), state
