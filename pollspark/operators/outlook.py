"""Likely runoffs beside what polls of those duels measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollspark.functions.names import fold_name
from pollspark.operators.qualification import pair_probability


def duel_sides(duels: DataFrame, candidates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Runoff rows with the candidate (``who``) that their published name stands
    for: one whose name, or a listed spelling of it, has the same fold.
    ``candidates`` has the columns scrutin and candidat."""
    standing = candidates.select("scrutin", F.col("candidat").alias("who")).distinct()
    listed = standing.join(aliases, F.col("who") == F.col("candidat_normalise")).select(
        "scrutin", "who", F.col("alias").alias("name"))
    spellings = (standing.withColumn("name", F.col("who")).unionByName(listed)
                 .select("scrutin", "who", fold_name("name").alias("fold")).distinct())
    published = duels.where("candidat is not null").select("scrutin", "candidat").distinct()
    meaning = (published.withColumn("fold", fold_name("candidat")).join(spellings, ["scrutin", "fold"])
               .select("scrutin", "candidat", "who"))
    return duels.join(meaning, ["scrutin", "candidat"]).select("scrutin", "duel_id", "who", "terrain_end", "score")


def measured_duels(sides: DataFrame) -> DataFrame:
    """For every two candidates who met in a runoff question: the number of
    questions, the last day, and the first one's plain mean score that day."""
    question, pair = ["scrutin", "duel_id"], ["scrutin", "candidat_a", "candidat_b"]
    present = sides.groupBy(*question, "who").agg(F.max("terrain_end").alias("day"))
    a, b = (present.select(*question, F.col("who").alias(f"candidat_{x}"), F.col("day").alias(f"day_{x}")) for x in "ab")
    met = a.join(b, question).where("candidat_a < candidat_b")       # a question has two sides
    totals = met.groupBy(*pair).agg(F.count("*").alias("duels"), F.max(F.greatest("day_a", "day_b")).alias("dernier"))
    scores = (met.select(*question, "candidat_a", "candidat_b")
              .join(sides.withColumnRenamed("who", "candidat_a"), [*question, "candidat_a"])
              .groupBy(*pair, F.col("terrain_end").alias("dernier")).agg(F.avg("score").alias("score_a")))
    return totals.join(scores, [*pair, "dernier"], "left")


def runoff_outlook(averages: DataFrame, duels: DataFrame, aliases: DataFrame, sigma: float = 2.0) -> DataFrame:
    """Chance of every runoff pairing in each contest and scenario, and what the
    latest poll of that duel measured. Nothing measured is derived from the first
    round: pairs never polled have 0 duels and no score."""
    known = averages.where("score is not null")
    return (pair_probability(known, sigma)
            .join(measured_duels(duel_sides(duels, known, aliases)), ["scrutin", "candidat_a", "candidat_b"], "left")
            .select("scrutin", "scenario", "candidat_a", "candidat_b", "probabilite",
                    F.coalesce("duels", F.lit(0)).alias("duels"), "dernier", "score_a"))
