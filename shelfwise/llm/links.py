"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, functions as F


def settled(df: DataFrame) -> DataFrame:
    """The rows written to the session's checkpoint folder, so that later steps survive lost executors.

    A session on one machine that names no folder gets a temporary one.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoint-"))
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, root) for all but the roots.

    edges has columns a and b of one sortable type.  Alternating large and
    small stars: each round links every node's neighbours to the least of
    them, so no node's neighbours are ever gathered in one place, and long
    chains shrink by half or more.
    """
    edges = settled(_downward(edges.select("a", "b")))
    state = None
    while True:
        # large star: neighbours above a node are linked to the node's least neighbour
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        # small star: a node and its neighbours below are linked to the least of them
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        below = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settled(_downward(below.unionAll(least.select("a", F.col("m").alias("b")))))
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
