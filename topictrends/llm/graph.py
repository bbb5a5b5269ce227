"""Connected components of large graphs, with Spark joins and, inside one task, numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictrends.llm import common


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges a-b by one edge from each node to the smallest node of its component."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[: len(a)], index[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def components(edges: DataFrame, save: Callable[[DataFrame], DataFrame] = common.keep) -> DataFrame:
    """(node, root) for every node of `edges` (columns a, b); root is the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number of
    edges never grows and paths shrink fast, so a few rounds suffice. Each
    round is written to the shared checkpoint folder, by `save`. NULL nodes are left out.
    """
    e = edges.select("a", "b").where("a <> b")
    e = save(e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while (state := tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != seen:
        seen = state
        both = e.union(e.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
        )).alias("e")).select("e.*").where("a <> b").distinct()
        e = save(small)
    return e.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        e.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
