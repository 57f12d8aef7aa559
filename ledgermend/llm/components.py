"""Connected components of a large set of links, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.storage import checkpointed, join_lookup


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a, b``); nodes share a root if links connect them.

    In each round every node joins the neighbour that ranks lowest by a hash, and links are redrawn
    between the merged nodes. Their number falls by a constant factor a round, also for long chains.
    """
    edges = checkpointed(links.select("a", "b").where("a <> b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    rounds = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merged = checkpointed(
            both.groupBy(F.col("a").alias("of"))
            .agg(F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("node"))).alias("near"))
            .select("of", F.least("near", F.struct(F.xxhash64("of").alias("rank"), F.col("of").alias("node")))["node"]
                    .alias("into")))
        rounds.append(merged.where("of <> into"))
        edges = checkpointed(
            edges.join(merged.toDF("a", "into_a"), "a").join(merged.toDF("b", "into_b"), "b")
            .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
            .where("a <> b").distinct())
    found = nodes.withColumn("root", F.col("node"))
    for merged in rounds:
        found = found.join(merged, found["root"] == merged["of"], "left").select(
            "node", F.coalesce("into", "root").alias("root"))
    return checkpointed(found)


def with_smallest(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``component_id``, the smallest ``key`` of all rows with the same ``root``; its own where that is null.

    Only roots of several keys are looked up, so neither single rows nor those of a very large component are moved.
    """
    smallest = checkpointed(
        rows.where("root IS NOT NULL").groupBy(F.col("root").alias("of"))
        .agg(F.min(key).alias("component_id"), F.max(key).alias("largest"), F.count_if(F.col(key).isNull()).alias("nulls"))
        .where("component_id <> largest OR nulls > 0").select("of", "component_id"))
    return join_lookup(rows, smallest, F.col("root") == F.col("of"), "left").withColumn(
        "component_id", F.coalesce("component_id", key)).drop("of")
