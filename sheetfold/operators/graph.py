"""Connected components of a graph held as DataFrames.

Labels start as the node's own id and shrink to the smallest id of the
component: each round, every edge offers the smaller of its two endpoint
labels to both endpoints, and then every node jumps to its label's label,
which halves long chains.  Rounds stop when no label changes.  Every round
is written to the working folder and read back, so the lineage stays short
and a lost executor costs one round at most.  Only nodes with an edge take part;
all others are labelled at the end.

A node with a very high degree (a placeholder name shared by many orders)
only makes its edges' join key heavy; AQE splits such join partitions, and
the per-node minimum aggregates partially on the map side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str, max_rounds: int = 200) -> DataFrame:
    """(node, component) with component the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the
    same type.  Isolated nodes are their own component.
    """
    spark = nodes.sparkSession
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    path = os.path.join(work_dir, "edges")
    e.write.parquet(path)
    e = spark.read.parquet(path)
    path = os.path.join(work_dir, "round-000")
    nodes = nodes.select("node").distinct()
    ends = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node")))
    nodes.join(ends, "node", "left_semi").withColumn("label", F.col("node")).write.parquet(path)
    labels = spark.read.parquet(path)
    for i in range(1, max_rounds + 1):
        ls = labels.select(F.col("node").alias("src"), F.col("label").alias("ls"))
        ld = labels.select(F.col("node").alias("dst"), F.col("label").alias("ld"))
        offers = e.join(ls, "src").join(ld, "dst").select("src", "dst", F.least("ls", "ld").alias("m"))
        offered = offers.select(F.col("src").alias("node"), "m").unionByName(offers.select(F.col("dst").alias("node"), "m"))
        best = labels.select("node", F.col("label").alias("m"), F.col("label").alias("old")).unionByName(
            offered.withColumn("old", F.lit(None).cast(labels.schema["label"].dataType))
        ).groupBy("node").agg(F.min("m").alias("label"), F.max("old").alias("old"))
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = best.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label"), "old"
        )
        path = os.path.join(work_dir, f"round-{i:03d}")
        jumped.select("node", "label", (F.col("label") != F.col("old")).alias("changed")).write.parquet(path)
        new = spark.read.parquet(path)
        labels = new.select("node", "label")
        if new.filter("changed").limit(1).count() == 0:
            return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("component"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
