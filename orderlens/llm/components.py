"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of links(a, b), whose ids are longs; component is the smallest id it can reach.

    Each round replaces every node by the first of itself and its neighbours, and drops links that became
    loops; the links of a node keep its old and new names connected. First is what hashes lowest (no two longs
    hash alike), so a chain of links halves in a round, also where its ids ascend: the rounds grow with the
    logarithm of its length. No node or link leaves the cluster.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(links.select("a", "b").where("a != b").distinct())
    labels = None
    while not links.isEmpty():
        first = both(links).groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b"))
        parents = stored(first.select(F.col("a").alias("old"), F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(F.col("b")).alias("new")))
        if labels is None:
            labels = parents.select(F.col("old").alias("id"), F.col("new").alias("component"))
        else:
            labels = labels.join(parents, labels.component == parents.old, "left").select("id", F.coalesce("new", "component").alias("component"))
        left = parents.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        right = parents.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        links = links.join(left, "a").join(right, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = stored(links.where("a != b").distinct())
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = stored(labels)
    smallest = labels.groupBy("component").agg(F.min("id").alias("smallest"))
    return stored(labels.join(smallest, "component").select("id", F.col("smallest").alias("component")))
