"""First-round jobs: the current table and the figures built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pollspark.operators import first_round as fr
from pollspark.operators import qualification as q
from pollspark.plans.tables import first_round, written

# The national presidential contest and its line-ups are the default subject
# of the single-scenario views.
NATIONAL_CONTEST = "NAT-2027-0001"
CENTRE_SCENARIO = "Hypothèse Lormier au centre"
SERIES_SCENARIO = "Hypothèse Varennes au centre"
SERIES_CANDIDATE = "Candidat LPN"
DEFAULT_INSTITUTES = ("Panoptia", "Opinia")

# Columns each family of jobs reads; everything else stays in the files.
GROUPING = ["scrutin", "scenario", "institut"]
AVERAGE_INPUT = GROUPING + ["candidat_normalise", "score", "poids", "scenario_id"]
TREND_INPUT = AVERAGE_INPUT + ["terrain_end"]
FILTER_INPUT = GROUPING + ["terrain_end", "commanditaire", "poll_id", "scenario_id",
                            "candidat", "candidat_normalise", "score", "poids"]
SERIES_INPUT = GROUPING + ["terrain_end", "score", "poids", "commanditaire", "couverture",
                           "candidat_normalise"]
SNAPSHOT_INPUT = GROUPING + ["scenario_id", "poll_id", "terrain_end", "candidat",
                             "candidat_normalise", "score"]


def prepare_first_round(spark: SparkSession, root: str) -> DataFrame:
    """Delivered first-round rows to the current typed table, which is written."""
    return written(first_round(spark, root), "first-round")


def filter_polls(spark: SparkSession, root: str, scrutin: str = NATIONAL_CONTEST,
                 scenario: str = CENTRE_SCENARIO,
                 institutes: Sequence[str] | None = DEFAULT_INSTITUTES) -> DataFrame:
    """Rows of one scenario of one contest from the chosen institutes."""
    rows = fr.filter_polls(first_round(spark, root, FILTER_INPUT), scrutin, scenario, institutes)
    return rows.select("scrutin", "terrain_end", "institut", "commanditaire", "poll_id",
                       "scenario_id", "scenario", "candidat", "candidat_normalise",
                       "score", "poids", "fichier", "ligne", "recu_le")


def candidate_series(spark: SparkSession, root: str, scrutin: str = NATIONAL_CONTEST,
                     scenario: str = SERIES_SCENARIO,
                     candidate: str = SERIES_CANDIDATE) -> DataFrame:
    """One canonical candidate's poll points in one scenario."""
    rows = fr.candidate_series(first_round(spark, root, SERIES_INPUT), scrutin, scenario, candidate)
    return rows.select("terrain_end", "score", "institut", "poids", "commanditaire",
                       "couverture", "fichier", "ligne", "recu_le")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest fieldwork end date of every contest and scenario."""
    rows = fr.latest_snapshot(fr.poll_view(first_round(spark, root, SNAPSHOT_INPUT)))
    return rows.select("scrutin", "scenario", "scenario_id", "poll_id", "institut",
                       "terrain_end", "candidat", "candidat_normalise", "score",
                       "fichier", "ligne", "recu_le")


def latest_leaders(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """First ``n`` rows of every latest snapshot."""
    view = fr.poll_view(first_round(spark, root, SNAPSHOT_INPUT))
    return fr.latest_leaders(fr.latest_snapshot(view), n)


def weighted_average(spark: SparkSession, root: str) -> DataFrame:
    """Sample-weighted average per canonical candidate, contest and scenario."""
    return fr.weighted_average(fr.poll_view(first_round(spark, root, AVERAGE_INPUT)))


def weighted_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sample-weighted average per fieldwork end date."""
    return fr.weighted_trend(fr.poll_view(first_round(spark, root, TREND_INPUT)))


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Institutes, waves and last fieldwork date per contest and scenario."""
    columns = GROUPING + ["poll_id", "terrain_end"]
    return fr.coverage_summary(fr.poll_view(first_round(spark, root, columns)))


def top_candidates(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """First ``k`` canonical candidates by peak score per contest and scenario."""
    columns = GROUPING + ["candidat_normalise", "score"]
    return fr.top_candidates(fr.poll_view(first_round(spark, root, columns)), k)


def top_candidates_trend(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Dated weighted trend of the ``k`` leading candidates."""
    return fr.top_candidates_trend(fr.poll_view(first_round(spark, root, TREND_INPUT)), k)


def scenario_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean score per canonical candidate and scenario of each contest."""
    columns = GROUPING + ["candidat_normalise", "score"]
    return fr.scenario_matrix(first_round(spark, root, columns))


def qualification_probability(spark: SparkSession, root: str, k: int = 2,
                              sigma: float = 2.0, draws: int = 30000,
                              seed: int = 2027) -> DataFrame:
    """Simulated chance of a top-``k`` finish from the weighted averages."""
    averages = fr.weighted_average(fr.poll_view(first_round(spark, root, AVERAGE_INPUT)))
    return q.qualification_probability(averages, k, sigma, draws, seed)


def qualification_probability_exact(spark: SparkSession, root: str, k: int = 2,
                                    sigma: float = 2.0) -> DataFrame:
    """Exact chance of a top-``k`` finish under the same model."""
    averages = fr.weighted_average(fr.poll_view(first_round(spark, root, AVERAGE_INPUT)))
    return q.qualification_probability_exact(averages, k, sigma)


def institute_list(spark: SparkSession, root: str) -> DataFrame:
    """Known institutes in code-point order."""
    return fr.institute_list(first_round(spark, root, ["institut"]))


def candidate_list(spark: SparkSession, root: str) -> DataFrame:
    """Canonical candidates per contest and scenario in code-point order."""
    columns = GROUPING + ["candidat_normalise"]
    return fr.candidate_list(fr.poll_view(first_round(spark, root, columns)))


def candidate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average, peak, points and last date per canonical candidate."""
    return fr.candidate_profile(fr.poll_view(first_round(spark, root, TREND_INPUT)))


def contest_overview(spark: SparkSession, root: str) -> DataFrame:
    """One line of counts and dates per contest."""
    columns = GROUPING + ["poll_id", "candidat_normalise", "terrain_end"]
    return fr.contest_overview(first_round(spark, root, columns))


def institute_activity(spark: SparkSession, root: str) -> DataFrame:
    """Waves, scenarios and dates per institute and contest."""
    columns = ["scrutin", "institut", "poll_id", "scenario_id", "terrain_end"]
    return fr.institute_activity(first_round(spark, root, columns))


def approx_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct waves and institutes per contest."""
    columns = ["scrutin", "institut", "poll_id", "terrain_end"]
    return fr.approx_coverage_summary(first_round(spark, root, columns))


def institute_house_effect(spark: SparkSession, root: str) -> DataFrame:
    """Each institute's lean per candidate, contest and scenario relative to
    the all-institute weighted average."""
    return fr.house_effects(fr.poll_view(first_round(spark, root, AVERAGE_INPUT)))
