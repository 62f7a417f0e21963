"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from infrascope.llm.common import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Joins to every link (a, b) the least node ``low`` linked with a, a itself included."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a").withColumn("low", F.least("a", "low"))


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``. Every round hangs the
    neighbours of each node on their least neighbour, first the larger ones,
    then the smaller ones, until only stars are left. The rounds grow with the
    logarithm of the longest chain. Each round is written to the shared folder.
    Returns ``node`` and ``component``; loops and repeated links change nothing.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _least_neighbour(larger.distinct()).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")).select("x.*")
        links = stored(smaller.where("a > b").distinct(), "links")
