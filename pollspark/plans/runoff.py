"""Runoff jobs: the current head-to-head table and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollspark.operators import runoff as ro
from pollspark.plans.tables import runoff, written

NATIONAL_CONTEST = "NAT-2027-0001"
DEFAULT_DUEL = "Hélène Vautrin / Rémi Castagnac vs Édith Lormier"

# Columns the summaries read; the long source URLs stay in the files.
SUMMARY_INPUT = ["scrutin", "duel_id", "duel", "candidat", "score", "nsp_pct",
                 "echantillon_exprimes", "terrain_end"]


def prepare_runoff(spark: SparkSession, root: str) -> DataFrame:
    """Delivered runoff rows to the current typed table, which is written."""
    return written(runoff(spark, root), "runoff")


def filter_duel(spark: SparkSession, root: str, scrutin: str = NATIONAL_CONTEST,
                duel: str = DEFAULT_DUEL) -> DataFrame:
    """Rows of one pairing, highest score first."""
    columns = SUMMARY_INPUT + ["institut"]
    return ro.filter_duel(runoff(spark, root, columns), scrutin, duel).select(
        "scrutin", "duel_id", "duel", "terrain_end", "institut", "candidat", "score",
        "echantillon_exprimes", "nsp_pct", "fichier", "ligne", "recu_le")


def duel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Leader, score, margin, undecided share and base per runoff question."""
    return ro.duel_summary(runoff(spark, root, SUMMARY_INPUT))


def latest_duel_summary(spark: SparkSession, root: str) -> DataFrame:
    """The same summary for the most recent poll of every pairing."""
    return ro.latest_duel_summary(runoff(spark, root, SUMMARY_INPUT))


def duel_winners(spark: SparkSession, root: str) -> DataFrame:
    """Highest-scoring side of every pairing over all waves."""
    return ro.duel_winners(runoff(spark, root, ["scrutin", "duel", "candidat", "score"]))


def duel_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean score per pairing and published name."""
    return ro.duel_matrix(runoff(spark, root, ["scrutin", "duel", "candidat", "score"]))


def duel_list(spark: SparkSession, root: str) -> DataFrame:
    """Pairing labels per contest in order of first appearance."""
    return ro.duel_list(runoff(spark, root, ["scrutin", "duel"]))


def runoff_pair_check(spark: SparkSession, root: str) -> DataFrame:
    """Runoff questions with incomplete, unreadable or inconsistent sides."""
    return written(ro.runoff_pair_check(runoff(spark, root, ["scrutin", "duel_id", "score"])), "pair-check")
