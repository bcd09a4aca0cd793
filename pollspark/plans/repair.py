"""Jobs on mended deliveries, and the wide matrices of the poll pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pollspark.operators import first_round as fr
from pollspark.operators import outlook, repair
from pollspark.operators import runoff as ro
from pollspark.operators.deliveries import prepare_first_round, source_columns
from pollspark.plans.first_round import AVERAGE_INPUT, NATIONAL_CONTEST, TREND_INPUT
from pollspark.plans.tables import first_round, runoff, written
from pollspark.sources.tables import read_table


def repaired(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The mended delivery table, or only what the typed ``columns`` need of it.

    Lines are shuffled by wave and delivery, which brings copies together and
    leaves lines with the same long source URL side by side."""
    lines, aliases = read_table(spark, root, "first_round_polls"), read_table(spark, root, "candidate_aliases")
    names = written(repair.repaired_names(repair.counted_names(lines), aliases), "mended-names")
    if columns is not None:
        lines = lines.select(*dict.fromkeys([*source_columns(columns), "scrutin", "candidat", "score",
                                             "echantillon_exprimes"]))
    return repair.repair_first_round(lines.repartition("poll_id", "recu_le", "fichier"), aliases, names)


def repair_first_round(spark: SparkSession, root: str) -> DataFrame:
    """The mended delivery table, which is written."""
    return written(repaired(spark, root), "mended-first-round")


def lineup_effect(spark: SparkSession, root: str) -> DataFrame:
    """Gains and losses of candidates between two line-ups of the same waves."""
    columns = ["scrutin", "scenario", "scenario_id", "couverture", "candidat", "candidat_normalise", "score"]
    return repair.lineup_effect(prepare_first_round(repaired(spark, root, columns),
                                                    read_table(spark, root, "candidate_aliases"), columns))


def uncertainty_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Spread of new polls around the average before them."""
    polls = prepare_first_round(repaired(spark, root, TREND_INPUT), read_table(spark, root, "candidate_aliases"), TREND_INPUT)
    return repair.uncertainty_backtest(fr.poll_view(polls))


def runoff_outlook(spark: SparkSession, root: str) -> DataFrame:
    """How likely each runoff pairing is, and what its latest poll measured."""
    aliases = read_table(spark, root, "candidate_aliases")
    polls = prepare_first_round(repaired(spark, root, AVERAGE_INPUT), aliases, AVERAGE_INPUT)
    averages = written(fr.weighted_average(fr.poll_view(polls)), "mended-averages")
    duels = runoff(spark, root, ["scrutin", "duel_id", "candidat", "score", "terrain_end"])
    return outlook.runoff_outlook(averages, duels, aliases)


def scenario_matrix_wide(spark: SparkSession, root: str, scrutin: str = NATIONAL_CONTEST) -> DataFrame:
    """A contest's candidates against its scenarios, one column per scenario."""
    matrix = fr.scenario_matrix(first_round(spark, root, ["scrutin", "scenario", "institut", "candidat_normalise", "score"])
                                .where(f"scrutin = '{scrutin}'"))
    labels = sorted(r[0] for r in matrix.select("scenario").distinct().collect())      # a page's columns
    return fr.scenario_matrix_wide(matrix, labels).orderBy("candidat")


def duel_matrix_wide(spark: SparkSession, root: str, scrutin: str = NATIONAL_CONTEST) -> DataFrame:
    """A contest's runoff pairings against the published names, one column per name."""
    matrix = ro.duel_matrix(runoff(spark, root, ["scrutin", "duel", "candidat", "score"]).where(f"scrutin = '{scrutin}'"))
    names = sorted(r[0] for r in matrix.select("candidat").distinct().collect())       # a page's columns
    return ro.duel_matrix_wide(matrix, names).orderBy("duel")
