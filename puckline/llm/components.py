"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.sources.tables import materialize


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id that each linked id reaches, as ``node, component``.

    ``links`` has ids ``a`` and ``b``. Each round first ties the larger
    neighbours of every id to its smallest neighbour, then the smaller ones
    and itself. Chains halve with every round, and rounds end when every link
    leads straight to the smallest id. Rounds are written to ``folder``.
    """
    edges = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/links")
    number, before = 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(larger.filter("a != b").distinct(), f"{folder}/larger-{number}")
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
        edges = materialize(smaller.filter("a != b").distinct(), f"{folder}/smaller-{number}")
        now = edges.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        number, before = number + 1, now
