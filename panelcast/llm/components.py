"""Connected components of a large graph with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.staging import shared_dir


def _state(links: DataFrame):
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that an edge links to another; the component is its smallest node.

    Edges are undirected; those with a null end and loops link nothing. Alternates two
    steps until nothing changes: every node links its larger neighbours, then its smaller
    ones, to the smallest node it knows. Each step is a grouped minimum, which partial
    aggregation shrinks before the shuffle, and a join that adaptive execution may split at
    a node with very many links. Each round is checkpointed, so a lost executor costs one
    round at most and plans stay short.
    """
    shared_dir(edges.sparkSession)  # registers a checkpoint folder where the session has none
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")) \
        .distinct().checkpoint()
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("m"))
        # A node's smaller end of a link is where its larger neighbours learn the minimum.
        large = links.select(F.col("u").alias("far"), F.col("v").alias("u")).join(near, "u") \
            .select(F.col("far").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        links = small.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(roots.select("node", F.col("node").alias("component")))
