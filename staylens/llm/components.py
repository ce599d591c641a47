"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.session import reliable_checkpoint


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links a[i]-b[i], the smallest node that each node reaches."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        low = np.minimum(la, lb)
        np.minimum.at(label, la, low)
        np.minimum.at(label, lb, low)
        while (label[label] != label).any():
            label = label[label]


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Smallest neighbours are found by a map-side aggregate and joined back, so
    a node with very many links is split like any skewed join key. The number
    of rounds grows with the logarithm of the longest path.
    """

    def least_neighbour(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("_low")).withColumn("_low", F.least("a", "_low"))

    def signature(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = reliable_checkpoint(links)
    before = signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b")).distinct()
        low = least_neighbour(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("_low").alias("b")).where("a != b")
        links = reliable_checkpoint(small.unionByName(low.select("a", F.col("_low").alias("b"))).distinct())
        after = signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
