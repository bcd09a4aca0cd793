"""Data-quality jobs: quarantined rows, spelling audits, delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollspark.operators import quality as qa
from pollspark.plans.tables import first_round, runoff, written
from pollspark.sources.tables import read_table


def quarantine_first_round(spark: SparkSession, root: str) -> DataFrame:
    """Current first-round rows failing validation, with the first rule."""
    columns = ["scrutin", "poll_id", "scenario_id", "scenario", "institut", "candidat",
               "score", "echantillon_exprimes", "terrain_end"]
    return written(qa.quarantine_first_round(first_round(spark, root, columns, keep_raw_size=True)),
                   "first-round-quarantine")


def quarantine_runoff(spark: SparkSession, root: str) -> DataFrame:
    """Current runoff rows failing validation, with the first rule."""
    columns = ["scrutin", "duel_id", "duel", "candidat", "score", "terrain_end",
               "echantillon_exprimes"]
    return written(qa.quarantine_runoff(runoff(spark, root, columns)), "runoff-quarantine")


def alias_variant_audit(spark: SparkSession, root: str) -> DataFrame:
    """Published names that are case, blank or Unicode-form variants."""
    return qa.alias_variant_audit(first_round(spark, root, ["scrutin", "candidat"]))


def alias_usage(spark: SparkSession, root: str) -> DataFrame:
    """Spellings merged into each canonical name, with counts."""
    columns = ["scrutin", "candidat", "candidat_normalise", "poll_id"]
    return qa.alias_usage(first_round(spark, root, columns))


def poll_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-scenario row, missing-score, total and repeated-name counts."""
    columns = ["scrutin", "poll_id", "scenario_id", "candidat_normalise", "score"]
    return qa.poll_quality_report(first_round(spark, root, columns))


def late_delivery_report(spark: SparkSession, root: str, max_days: int = 14) -> DataFrame:
    """Waves first delivered more than ``max_days`` after fieldwork."""
    return qa.late_delivery_report(read_table(spark, root, "first_round_polls"), max_days)


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Waves delivered more than once or loaded twice."""
    return qa.redelivery_report(read_table(spark, root, "first_round_polls"))
