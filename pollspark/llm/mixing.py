"""Mixing sources to target weights with a curriculum that changes over time.

Each source has a share of the training words and a schedule saying how its
weight is spread over the run. Integrating the schedule gives the source's
cumulative demand; inverting that demand gives each document the position at
which the run reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollspark.llm.expressions import word_count
from pollspark.llm.storage import stored

# Relative weight of a source in equal phases of the run, by weight class:
# light sources come early, heavy sources late.
SCHEDULES = ((3.0, 2.0, 1.0), (1.0, 1.0, 1.0), (1.0, 2.0, 3.0))
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
RANGES = 4096      # ranges of the shuffled order of a source that are summed on their own


def source_targets(sources: DataFrame, weights: Sequence[float], cap: int) -> DataFrame:
    """Target words per source: all words shared by weight, a source giving at
    most ``cap`` times its size and the excess shared again by weight.

    In order of size per weight, the full sources come first; a running sum
    tells for every source what level the rest would reach if it and all
    before it were full.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sources.withColumn("_class", (F.row_number().over(order) - 1) % len(weights))
              .withColumn("_weight", F.get(cycle, F.col("_class")))
              .withColumn("_need", cap * F.col("source_size") / F.col("_weight")))
    everything = Window.partitionBy()
    by_need = Window.orderBy("_need", F.col("source").isNull(), "source")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum(cap * F.col("source_size")).over(before), F.lit(0))
    used = F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    total, weight = F.sum("source_size").over(everything), F.sum("_weight").over(everything)
    level = (ranked.withColumn("_level", (total - full) / (weight - used))
             .withColumn("_turn", F.row_number().over(by_need))
             .withColumn("_final", F.min(F.when(F.col("_need") >= F.col("_level"),
                                                F.struct("_turn", "_level"))).over(everything)["_level"]))
    target = F.least(cap * F.col("source_size"), F.col("_weight") * F.col("_final"))
    return level.select("source", "source_size", "_class", target.cast("double").alias("target"))


def position(share: Column, schedule: Sequence[float]) -> Column:
    """When in the run (0 to 1) a source has given ``share`` of its words."""
    total, done, phases = sum(schedule), 0.0, len(schedule)
    out = F.lit(1.0)
    steps = []
    for i, weight in enumerate(schedule):
        part = weight / total
        steps.append((done + part, (F.lit(float(i)) + (share - done) / part) / phases))
        done += part
    for upto, value in reversed(steps):
        out = F.when(share < upto, value).otherwise(out)
    return out


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                schedules: Sequence[Sequence[float]] = SCHEDULES, cap: int = MAX_REPEATS,
                seed: int = 17, text: str = "text", source: str = "source",
                key: str = "doc_id") -> DataFrame:
    """``docs`` with a struct column ``mix``: size (words), source_size, target
    (the source's), taken (words the run takes from the document, repeats
    counted) and positions (one entry per copy, ascending, 0 to 1).

    Sources take turns in the weights, by code point, null last. A source's
    documents stand in a seeded order that depends on their content alone, so
    reruns agree; the run reads them in that order, again from the start when
    the target exceeds the source, and stops inside the document where the
    target is reached. A null or blank text has size 0 and is never taken.
    Equal rows are interchangeable. A column named ``mix`` is replaced.

    The order of a source is cut into ranges: a window never sees a whole
    source, only one range, and starts from the sum of the ranges before it.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    sized = (docs.withColumn("_size", word_count(F.col(text))).withColumn("_draw", draw)
             .withColumn("_source", F.col(source))
             .withColumn("_range", F.pmod(F.shiftright("_draw", 40), F.lit(RANGES))))
    by = ["_source", "_range"]
    sums = stored(sized.groupBy(*by).agg(F.sum("_size").alias("_sum")), "mix-ranges")
    targets = source_targets(
        sums.groupBy(F.col("_source").alias("source")).agg(F.sum("_sum").alias("source_size")), weights, cap)
    earlier = (Window.partitionBy("_source").orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
               .join(targets, F.col("_source").eqNullSafe(F.col("source")))
               .select(F.col("_source").alias("_s"), F.col("_range").alias("_r"), "_offset",
                       F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), "_class"))
    within = (Window.partitionBy(*by).orderBy("_draw", "_size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("_start", F.coalesce(F.sum("_size").over(within), F.lit(0)))
              .join(offsets, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")), "left")
              .withColumn("_start", F.col("_start") + F.col("_offset")))
    goal = F.round("_target").cast("long")
    starts = [F.col("_start") + n * F.col("_source_size") for n in range(cap)]
    taken = sum((F.greatest(F.lit(0), F.least(F.col("_size"), goal - s)) for s in starts), F.lit(0))
    by_class = F.lit(None).cast("array<double>")
    for c, schedule in enumerate(schedules):
        copies = F.array(*[F.when((F.col("_size") > 0) & (s < goal),
                                  position(s / F.col("_target"), schedule)) for s in starts])
        by_class = F.when(F.col("_class") % len(schedules) == c, F.array_compact(copies)).otherwise(by_class)
    mix = F.struct(F.col("_size").alias("size"), F.col("_source_size").cast("long").alias("source_size"),
                   F.col("_target").alias("target"), taken.cast("long").alias("taken"), by_class.alias("positions"))
    return placed.withColumn("mix", mix).select(*[c for c in docs.columns if c != "mix"], "mix")


def training_order(mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """A row for each copy the run reads, range-sorted by position; copies at
    the same position stand in the order of their keys."""
    return (mixed.withColumn("_at", F.explode("mix.positions"))
            .orderBy("_at", key).drop("_at", "mix"))
