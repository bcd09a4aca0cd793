"""The three report pages, each a set of named DataFrames built from the
loaded tables for the selection made on the page."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollspark.operators import context as cx
from pollspark.operators import first_round as fr
from pollspark.operators import measures as ms
from pollspark.operators import runoff as ro
from pollspark.operators.qualification import qualification_probability
from pollspark.plans.exports import first_round_rows, measure_rows, runoff_rows
from pollspark.plans.load import PollTables, load_tables, table_summary
from pollspark.session import shared_folder
from pollspark.sources.csv_files import write_single_csv


@dataclass
class Report:
    """Named sections; ``export`` is written as the page's CSV download."""
    sections: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.sections[name]

    def write(self, folder: str) -> dict[str, str]:
        """Write each section as Parquet and the export as one CSV file;
        returns the path of each."""
        paths = {}
        for name, df in self.sections.items():
            if name == "export":
                paths[name] = write_single_csv(df, os.path.join(folder, "export.csv"))
            else:
                paths[name] = os.path.join(folder, name)
                df.write.parquet(paths[name])
        return paths


def first_round_report(tables: PollTables, scrutin: str, scenario: str,
                       institutes: Sequence[str] | None = None, *, k: int = 2,
                       sigma: float = 2.0, draws: int = 30000, trend_k: int = 4,
                       candidate: str | None = None) -> Report:
    """First-round page for one scenario of one contest and the chosen
    institutes: headline figures, averages, qualification chances, trend of
    the leading candidates, per-institute points, scenario comparison across
    the contest (institute filter only) and the full export."""
    polls = tables.first_round
    view = fr.filter_polls(polls, scrutin, scenario, institutes)
    coverage = fr.coverage_summary(view)
    leaders = fr.latest_leaders(fr.latest_snapshot(view), 2)
    firsts = leaders.groupBy("scrutin", "scenario").agg(
        F.max(F.when(F.col("position") == 1, F.col("candidat"))).alias("premier"),
        F.max(F.when(F.col("position") == 1, F.col("score"))).alias("score_premier"),
        F.max(F.when(F.col("position") == 2, F.col("candidat"))).alias("deuxieme"),
        F.max(F.when(F.col("position") == 2, F.col("score"))).alias("score_deuxieme"))
    headline = coverage.join(firsts, ["scrutin", "scenario"], "left")
    averages = fr.weighted_average(view)
    series = view if candidate is None else view.filter(F.col("candidat_normalise") == candidate)
    contest = fr.filter_polls(polls, scrutin, None, institutes)
    return Report({
        "headline": headline,
        "averages": averages,
        "qualification": qualification_probability(averages, k, sigma, draws),
        "top_candidates": fr.top_candidates(view, 8),
        "trend": fr.top_candidates_trend(view, trend_k),
        "series": series.select("candidat_normalise", "terrain_end", "score", "institut",
                                "poids", "commanditaire", "couverture"),
        "scenario_matrix": fr.scenario_matrix(contest),
        "export": first_round_rows(polls),
    })


def runoff_report(tables: PollTables, scrutin: str, duel: str) -> Report:
    """Runoff page for one pairing: headline of its most recent poll, its
    rows, the all-pairings comparison and winners of the contest, export."""
    duels = tables.runoff
    contest = duels.filter(F.col("scrutin") == scrutin)
    headline = ro.latest_duel_summary(contest).filter(F.col("duel") == duel)
    return Report({
        "headline": headline,
        "duel": ro.filter_duel(duels, scrutin, duel),
        "comparison": ro.duel_matrix(contest),
        "winners": ro.duel_winners(contest),
        "export": runoff_rows(duels),
    })


def programme_report(tables: PollTables, candidates: Sequence[str] | None = None,
                     categories: Sequence[str] | None = None) -> Report:
    """Economic-programme page for the chosen candidates and policy areas:
    comparison, detail cards, cost midpoints, budget and feasibility views,
    macro context and the catalogue export."""
    chosen = ms.filter_measures(tables.measures, candidates, categories)
    return Report({
        "comparison": chosen.select(*ms.COMPARISON_COLUMNS),
        "cards": ms.measure_cards(chosen),
        "costs": ms.cost_midpoints(chosen).select(
            "scrutin", "candidat", "mesure", "sens_budgetaire", "montant_externe_bas_mde",
            "montant_externe_haut_mde", "milieu_estimation_mde"),
        "budget": chosen.select(*ms.BUDGET_COLUMNS),
        "feasibility": chosen.select(*ms.FEASIBILITY_COLUMNS),
        "macro": cx.macro_labels(tables.macro),
        "changelog": cx.changelog_view(tables.change_log),
        "export": measure_rows(chosen),
    })


# Jobs over a table folder: each writes a whole page and lists its sections.

NATIONAL_CONTEST = "NAT-2027-0001"


def write_page(spark: SparkSession, page: Report, name: str) -> DataFrame:
    """Write every section of a page to a new folder in the session's shared
    folder; returns a row per section with its path and row count."""
    paths = page.write(f"{shared_folder(spark)}/reports/{name}-{uuid.uuid4().hex}")
    rows = [(section, path, (page[section] if section == "export" else spark.read.parquet(path)).count())
            for section, path in paths.items()]
    return spark.createDataFrame(rows, "section string, chemin string, lignes long")


def first_round_report_job(spark: SparkSession, root: str,
                           scenario: str = "Hypothèse Lormier au centre",
                           institutes: Sequence[str] | None = None) -> DataFrame:
    """First-round page for the national contest, by default of all
    institutes."""
    tables = load_tables(spark, root, shared_folder(spark), ["first_round"])
    return write_page(spark, first_round_report(tables, NATIONAL_CONTEST, scenario, institutes), "first-round")


def runoff_report_job(spark: SparkSession, root: str,
                      duel: str = "Hélène Vautrin / Rémi Castagnac vs Édith Lormier") -> DataFrame:
    """Runoff page for one pairing of the national contest."""
    tables = load_tables(spark, root, shared_folder(spark), ["runoff"])
    return write_page(spark, runoff_report(tables, NATIONAL_CONTEST, duel), "runoff")


def programme_report_job(spark: SparkSession, root: str, candidates: Sequence[str] | None = None,
                         categories: Sequence[str] | None = None) -> DataFrame:
    """Programme page, by default under the default filter."""
    tables = load_tables(spark, root, shared_folder(spark), ["measures"])
    return write_page(spark, programme_report(tables, candidates, categories), "programme")


def load_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Load and keep every table (in the session's shared folder when one is
    set, else in memory and local disk) and list them with row counts."""
    store = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return table_summary(load_tables(spark, root, store))
