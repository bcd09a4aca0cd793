"""Economic-programme jobs over the policy-measure catalogue, the
public-finance indicators and the change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pollspark.operators import context as cx
from pollspark.operators import measures as ms
from pollspark.plans.tables import measures
from pollspark.sources.tables import read_table

DEFAULT_CANDIDATES = ("Hélène Vautrin / Rémi Castagnac", "Bastien Varennes", "Édith Lormier")
DEFAULT_CATEGORIES = ("Soins", "Mobilités")


def filter_measures(spark: SparkSession, root: str,
                    candidates: Sequence[str] | None = DEFAULT_CANDIDATES,
                    categories: Sequence[str] | None = DEFAULT_CATEGORIES) -> DataFrame:
    """Measures of the chosen candidates in the chosen policy areas."""
    columns = ["scrutin", "candidat", "mesure", "categorie", "sens_budgetaire",
               "montant_externe_bas_mde", "montant_externe_haut_mde", "statut_2027"]
    rows = ms.filter_measures(measures(spark, root, columns), candidates, categories)
    return rows.select("scrutin", "candidat", "mesure", "categorie", "sens_budgetaire",
                       "montant_externe_bas_mde", "montant_externe_haut_mde",
                       "statut_2027", "fichier", "ligne")


def cost_midpoints(spark: SparkSession, root: str) -> DataFrame:
    """Midpoints of external cost ranges, smallest first."""
    columns = ["scrutin", "candidat", "mesure", "categorie", "sens_budgetaire",
               "montant_externe_bas_mde", "montant_externe_haut_mde"]
    rows = ms.cost_midpoints(ms.default_filter(measures(spark, root, columns)))
    return rows.select("scrutin", "candidat", "mesure", "sens_budgetaire",
                       "montant_externe_bas_mde", "montant_externe_haut_mde",
                       "milieu_estimation_mde", "fichier", "ligne")


def measure_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Side-by-side comparison view of the default selection."""
    return ms.default_filter(measures(spark, root, ms.COMPARISON_COLUMNS)).select(
        *ms.COMPARISON_COLUMNS, "fichier", "ligne")


def measure_budget(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and spending view of the default selection."""
    columns = ms.BUDGET_COLUMNS + ["categorie"]
    return ms.default_filter(measures(spark, root, columns)).select(
        *ms.BUDGET_COLUMNS, "fichier", "ligne")


def measure_feasibility(spark: SparkSession, root: str) -> DataFrame:
    """Feasibility view of the default selection."""
    columns = ms.FEASIBILITY_COLUMNS + ["categorie"]
    return ms.default_filter(measures(spark, root, columns)).select(
        *ms.FEASIBILITY_COLUMNS, "fichier", "ligne")


def measure_cards(spark: SparkSession, root: str) -> DataFrame:
    """One detail card per candidate and measure."""
    return ms.measure_cards(ms.default_filter(read_table(spark, root, "policy_measures")))


def category_list(spark: SparkSession, root: str) -> DataFrame:
    """Policy areas in code-point order."""
    return ms.category_list(read_table(spark, root, "policy_measures"))


def programme_candidate_list(spark: SparkSession, root: str) -> DataFrame:
    """Candidates with measures per contest in catalogue order."""
    return ms.programme_candidate_list(read_table(spark, root, "policy_measures"))


def macro_labels(spark: SparkSession, root: str) -> DataFrame:
    """Public-finance indicators with display labels."""
    return cx.macro_labels(read_table(spark, root, "macro_indicators"))


def changelog_view(spark: SparkSession, root: str) -> DataFrame:
    """The change log newest first with dd/MM/yyyy dates."""
    log = cx.with_stored_order(read_table(spark, root, "change_log"))
    return cx.changelog_view(log)
