"""Connected components of links between any orderable keys, by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.rows import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node in the links' first two columns.

    component is the smallest node that can be reached. Each round hangs every
    node's larger neighbours, then its smaller ones, onto the smallest node
    next to it, until all links point to the root of a star. Links with a null
    end or equal ends are ignored; without links the result is empty.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = _state(edges)
    while state[0]:
        edges = cut_lineage(_to_smallest(_to_smallest(edges, larger=True), larger=False))
        state, before = _state(edges), state
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of it and its neighbours."""
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("next"))
    if larger:
        ends = ends.union(edges.select("low", "high"))
    smallest = ends.groupBy("node").agg(F.min("next").alias("root")).select("node", F.least("node", "root").alias("root"))
    moved = ends.where(F.col("next") > F.col("node")) if larger else ends
    linked = moved.join(smallest, "node").select(F.col("next").alias("high"), F.col("root").alias("low"))
    if not larger:
        linked = linked.union(smallest)
    return linked.where("high != low").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
