"""Helpers shared by the corpus operators: written stages, and groups of linked rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import new_job_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = new_job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts_for(rows: int, rows_per_part: int) -> int:
    """Number of parts that keeps each at about ``rows_per_part`` rows."""
    return max(1, math.ceil(rows / rows_per_part))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``): the smallest node reachable.

    Alternates two contractions until nothing changes: every node's larger
    neighbours are linked to the smallest one, then every node's smaller
    neighbours are.  Each pass is a grouped minimum and a join, so no group is
    ever gathered in one task, and the passes grow with the logarithm of the
    longest chain.  Self-links only declare a node; an empty input gives an
    empty result.
    """
    def contracted(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = pairs
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        linked = both.join(least, "a")
        if larger:
            linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b")))
        return linked.where("a > b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    nodes = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    pairs, before = nodes.where("a > b"), None
    while (now := state(pairs)) != before and now[0]:
        before = now
        pairs = written(contracted(contracted(pairs, larger=True), larger=False), "contracted")
    ids = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return ids.join(pairs.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
