"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links (a, b)``: the smallest node reachable.

    Two steps take turns until nothing changes. The first links each node's larger
    neighbours to its smallest one, the second does the same for the smaller
    neighbours. Both keep components together and flatten them into stars, in a
    number of turns that grows with the logarithm of their size. Minima are taken
    before the shuffle and stored before the join, so that adaptive execution can split
    the neighbours of a node that has very many.
    """
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low")).checkpoint()
    return (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
    return (edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
            .unionByName(smallest.select("a", F.col("low").alias("b"))).distinct())


class LocalGroups:
    """Groups of ids within one task, each named by its smallest id."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.group = ids.copy()

    def join(self, positions: np.ndarray) -> None:
        """Put the ids at these positions into one group."""
        touched = np.unique(self.group[positions])
        if len(touched) > 1:
            self.group[np.isin(self.group, touched[1:])] = touched[0]
