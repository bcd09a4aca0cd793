"""Head-to-head (runoff) operators over the current typed runoff table.

Runoff scores are measured answers to separate questions; they are never
derived from first-round figures. Names stay as published.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollspark.functions.labels import column_names
from pollspark.functions.ordering import ranking_order

PAIRING = ("scrutin", "duel")


def filter_duel(duels: DataFrame, scrutin: str, duel: str) -> DataFrame:
    """Rows of one pairing of one contest (every wave), highest score first."""
    return (duels.filter((F.col("scrutin") == F.lit(scrutin)) & (F.col("duel") == F.lit(duel)))
            .orderBy(*ranking_order()))


def _top_two(rows: DataFrame, by: Sequence[str], latest_day: bool = False,
             also: Sequence[str] = ()) -> DataFrame:
    """The first two rows of each group in ranking order, folded into one row,
    with the columns ``also`` of the first. With ``latest_day`` only rows on
    the group's last fieldwork day count.

    The rank filter is applied per task before the shuffle, so each group
    contributes at most two rows per task whatever its size, and the rows are
    read once.
    """
    order = [F.col("terrain_end").desc()] if latest_day else []
    w = Window.partitionBy(*by).orderBy(*order, *ranking_order())
    top = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    first = F.col("_rn") == 1
    second = F.max(F.when(F.col("_rn") == 2, F.struct("terrain_end", "score")))
    folded = (top.groupBy(*by)
              .agg(F.max(F.when(first, F.struct("scrutin", "duel", "candidat", "score",
                                                "nsp_pct", "echantillon_exprimes",
                                                "terrain_end", *also))).alias("_first"),
                   second.alias("_second")))
    same_day = F.col("_second.terrain_end") == F.col("_first.terrain_end") if latest_day else F.lit(True)
    return folded.withColumn("_second", F.when(same_day, F.col("_second")))


def _summary_columns(top: DataFrame) -> dict:
    margin = F.col("_first.score") - F.col("_second.score")
    return {
        "winner": F.col("_first.candidat"),
        "score": F.col("_first.score"),
        "margin": margin,
        "nsp_pct": F.col("_first.nsp_pct"),
        "base": F.col("_first.echantillon_exprimes").cast("long"),
    }


def duel_summary(duels: DataFrame) -> DataFrame:
    """Per runoff question (``duel_id``): leader, score, lead over the other
    side, undecided share, integer base and last fieldwork date."""
    latest = F.max("terrain_end").over(Window.partitionBy("duel_id"))
    top = _top_two(duels.withColumn("_latest", latest), ["duel_id"], also=["_latest"])
    cols = _summary_columns(top)
    return top.select(F.col("_first.scrutin").alias("scrutin"), "duel_id", F.col("_first.duel").alias("duel"),
                      *[c.alias(n) for n, c in cols.items()], F.col("_first._latest").alias("latest_date"))


def latest_duel_summary(duels: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Per pairing of each contest, the summary of its most recent poll, with the
    columns ``also`` of its first row; waves ending that same day are pooled."""
    rows = duels.filter(F.col("duel").isNotNull() & F.col("terrain_end").isNotNull())
    top = _top_two(rows, PAIRING, latest_day=True, also=also)
    cols = _summary_columns(top)
    return top.select(*PAIRING, *[c.alias(n) for n, c in cols.items()],
                      F.col("_first.terrain_end").alias("latest_date"), *[F.col(f"_first.{c}") for c in also])


def duel_winners(duels: DataFrame) -> DataFrame:
    """Highest-scoring row of each pairing over all its waves; name and score
    come from the same row."""
    w = Window.partitionBy(*PAIRING).orderBy(*ranking_order())
    return (duels.filter(F.col("duel").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*PAIRING, "candidat", "score"))


def duel_matrix(duels: DataFrame) -> DataFrame:
    """Plain mean score per pairing and published name over all waves, in long
    form (one row per non-empty cell)."""
    rows = duels.filter(F.col("duel").isNotNull() & F.col("candidat").isNotNull()
                        & F.col("score").isNotNull())
    return rows.groupBy(*PAIRING, "candidat").agg(F.avg("score").alias("score"))


def duel_matrix_wide(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """The long duel matrix pivoted to one column per published name in
    ``names`` (given explicitly so the schema does not depend on data)."""
    wide = matrix.groupBy(*PAIRING).pivot("candidat", list(names)).agg(F.first("score"))
    return wide.toDF(*column_names([*PAIRING, *names]))


def duel_list(duels: DataFrame) -> DataFrame:
    """Pairing labels of each contest numbered in order of first appearance in
    receipt order; a NULL label is one value."""
    # first line of each delivery by hash aggregation, then the earliest
    # delivery over those reduced rows
    per_delivery = duels.groupBy(*PAIRING, "recu_le", "fichier").agg(F.min("ligne").alias("ligne"))
    firsts = per_delivery.groupBy(*PAIRING).agg(
        F.min(F.struct("recu_le", "fichier", "ligne")).alias("_first"))
    w = Window.partitionBy("scrutin").orderBy("_first")
    return firsts.select(*PAIRING, F.row_number().over(w).alias("position"))


def runoff_pair_check(duels: DataFrame) -> DataFrame:
    """Runoff questions whose sides are missing, too many, unreadable or do
    not add up to exactly 100, with the first rule broken."""
    per_contest = duels.groupBy("duel_id", "scrutin").agg(
        F.count(F.lit(1)).alias("lignes"), F.sum("score").alias("somme"),
        F.count("score").alias("_scored"))
    stats = per_contest.groupBy("duel_id").agg(
        F.max("scrutin").alias("scrutin"), F.sum("lignes").alias("lignes"),
        F.sum("somme").alias("somme"), F.sum("_scored").alias("_scored"))
    motif = (F.when(F.col("lignes") == 1, "ligne_manquante")
             .when(F.col("lignes") > 2, "lignes_en_trop")
             .when(F.col("_scored") < F.col("lignes"), "score_illisible")
             .when(F.col("somme") != F.lit(100.0), "somme_differente"))
    return (stats.withColumn("motif", motif).filter(F.col("motif").isNotNull())
            .select("scrutin", "duel_id", "lignes", "somme", "motif"))
