"""Connected components of links, on a cluster and within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.batches import stored


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links between numbers by one link from each to its component's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            break
        np.minimum.at(label, high, low)
        while (label != (up := label[label])).any():
            label = up
    inner = label != np.arange(len(nodes))
    return nodes[label[inner]], nodes[inner]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id`` (the smallest reachable node) of every linked node.

    ``links`` has two bigint columns.  Each round ties all neighbours of a node to the
    smallest of them, first the larger neighbours, then the smaller ones, until every
    component is a star around its smallest node.  The number of rounds grows with the
    logarithm of the longest chain.  Rounds are written to the shared folder; nothing but
    two totals per round reaches the driver, and a node with very many links only takes
    part in sums and joins that Spark can split.
    """
    u, v = links.columns
    edges = links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
    edges = stored(edges.where("u <> v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component_id")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"),
                                                            F.col("m").alias("v")).distinct()
        edges = stored(edges, "links")
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u")
        edges = edges.select(F.explode(F.array(F.struct("u", "m"), F.struct(
            F.col("v").alias("u"), "m"))).alias("e")).select("e.u", F.col("e.m").alias("v"))
        edges = stored(edges.where("u <> v").distinct(), "links")
