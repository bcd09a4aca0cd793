"""Local polls rolled up to parties and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollspark.functions.names import add_canonical_name, fold_name

UNKNOWN_PARTY = "Inconnu"


def candidate_parties(measures: DataFrame, aliases: DataFrame) -> DataFrame:
    """(scrutin, _fold, parti): the party of each candidate of a contest, the
    first one named in catalogue order. Names are canonical and folded, so
    case, outer blanks and Unicode form don't matter."""
    first = (add_canonical_name(measures.where("parti is not null"), aliases)
             .groupBy("scrutin", "candidat_normalise").agg(F.min(F.struct("fichier", "ligne", "parti")).alias("_first")))
    return (first.select("scrutin", fold_name("candidat_normalise").alias("_fold"), "_first")
            .groupBy("scrutin", "_fold").agg(F.min("_first").alias("_first"))
            .select("scrutin", "_fold", "_first.parti"))


def regional_party_support(polls: DataFrame, contests: DataFrame, measures: DataFrame, aliases: DataFrame,
                           scenario: str) -> DataFrame:
    """Each party's mean support per level of election and region.

    A party's result in one scenario of a wave is the sum of its candidates'
    scores; its support in a contest is the mean over these scenarios, weighted
    by sample; a region's figure is the mean over its contests, weighted by
    registered voters. Where a party doesn't stand it has 0. ``scrutins``
    counts the contests where it stands.
    """
    located = contests.where("region is not null and inscrits > 0").distinct()
    rows = (polls.where((F.col("scenario") == scenario) & F.col("institut").isNotNull()
                        & F.col("candidat_normalise").isNotNull() & F.col("score").isNotNull())
            .join(located.select("scrutin"), "scrutin", "left_semi"))
    scores = rows.groupBy("scrutin", "scenario_id", "candidat_normalise").agg(
        F.sum("score").alias("_score"), F.max("poids").alias("_weight"))
    folded = (scores.select("scrutin", "candidat_normalise").distinct()
              .withColumn("_fold", fold_name("candidat_normalise"))
              .join(candidate_parties(measures, aliases), ["scrutin", "_fold"], "left")
              .select("scrutin", "candidat_normalise", F.coalesce("parti", F.lit(UNKNOWN_PARTY)).alias("parti")))
    waves = scores.groupBy("scrutin", "scenario_id").agg(F.max("_weight").alias("_weight"))
    support = (scores.drop("_weight").join(folded, ["scrutin", "candidat_normalise"])
               .groupBy("scrutin", "scenario_id", "parti").agg(F.sum("_score").alias("_score"))
               .join(waves, ["scrutin", "scenario_id"])
               .groupBy("scrutin", "parti").agg(F.sum(F.col("_score") * F.col("_weight")).alias("_points")))
    polled = located.join(waves.groupBy("scrutin").agg(F.sum("_weight").alias("_weight")), "scrutin")
    voters = polled.groupBy("niveau", "region").agg(F.sum("inscrits").alias("_voters"))
    return (support.join(polled, "scrutin").groupBy("niveau", "region", "parti")
            .agg(F.sum(F.col("_points") / F.col("_weight") * F.col("inscrits")).alias("_sum"),
                 F.count("*").alias("scrutins"))
            .join(voters, ["niveau", "region"])
            .select("niveau", "region", "parti", (F.col("_sum") / F.col("_voters")).alias("score"), "scrutins"))
