"""Dealing rows into shards by their key alone.

Jump consistent hashing walks a key from shard to shard: from each one, a
random number drawn from the key tells the next higher shard it would move to,
and the walk ends before the number of shards. So a key's place depends on
nothing but the key and that number, and a further shard takes rows from the
others without moving any row between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollspark.llm.storage import stored

SHARDS = 16


def jump(key: Column, shards: int) -> Column:
    """struct<shard, next>: the key's shard, and the first shard number beyond
    ``shards - 1`` that it would move to."""
    hashed = F.xxhash64(key)

    def step(walk: Column, _: Column) -> Column:
        at = walk["next"]
        share = (F.shiftrightunsigned(F.xxhash64(hashed, at), 33) + 1) / F.lit(2.0 ** 31)
        further = F.struct(at.alias("shard"), F.floor((at + 1) / share).cast("long").alias("next"))
        return F.when(at < shards, further).otherwise(walk)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)


def shard_rows(rows: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``rows`` with a struct column ``place``: shard (from 0), slot (the row's
    number in its shard, gapless from 0) and grown_shard (its shard if there
    were one more).

    Rows with equal keys share a shard; so do all rows without a key. Shards
    are near equal in size where keys are many. A column named ``place`` is
    replaced; an empty table stays empty.

    No row is shuffled: rows are numbered where they were read, and each
    task's share of a shard starts where the tasks before it end. So a key
    that holds much of the table is numbered by as many tasks as read it. The
    rows are written once, so pass only the columns that are wanted.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    columns = [c for c in rows.columns if c != "place"]
    walked = rows.select(*columns, jump(F.col(key), shards).alias("place")).sortWithinPartitions("place.shard", key)
    numbered = stored(walked.select(*columns, F.struct(
        "place.shard", "place.next", F.monotonically_increasing_id().alias("row")).alias("place")), "shard-rows")
    task = F.shiftright("place.row", 33)
    shares = (numbered.groupBy(F.col("place.shard").alias("_shard"), task.alias("_task"))
              .agg(F.min("place.row").alias("_first"), F.count("*").alias("_rows")))
    before = Window.partitionBy("_shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    shard, row, further = (numbered["place"][c] for c in ("shard", "row", "next"))
    joined = numbered.join(shares, (shard == shares["_shard"]) & (F.shiftright(row, 33) == shares["_task"]))
    return joined.select(*[numbered[c] for c in columns], F.struct(
        shard.cast("int").alias("shard"), (row - shares["_first"] + shares["_before"]).alias("slot"),
        F.when(further == shards, F.lit(shards)).otherwise(shard).cast("int").alias("grown_shard")).alias("place"))


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write the result of :func:`shard_rows` as Parquet, a folder for each shard."""
    placed.select("*", F.col("place.shard").alias("shard")).write.partitionBy("shard").parquet(folder)
