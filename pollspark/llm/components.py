"""Connected components of a link table, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollspark.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b) that isn't the smallest
    of its component; the label is the smallest.

    Each round points all neighbours of a node at the smallest of them, first
    the larger neighbours, then the smaller ones, until every node points at a
    root. Stars and chains take a few rounds whatever their size, and each
    round is written out, so lineage stays short.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("m"))

    pairs = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct(), "links")
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(least(both), "u").where("v > u")
                  .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        smaller = larger.join(least(larger), "u")
        after = stored(smaller.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(smaller.select("u", F.col("m").alias("v"))).distinct(), "links")
        roots = after.select(F.col("v").alias("u")).distinct()
        pairs = after
        if (after.join(roots, "u", "left_semi").isEmpty()
                and after.groupBy("u").count().where("count > 1").isEmpty()):
            return after.select(F.col("u").alias("node"), F.col("v").alias("label"))
