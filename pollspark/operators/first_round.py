"""First-round poll operators over the current typed table.

Every operator answers for all contests and scenarios at once: ``by`` names
the grouping columns (default: contest and scenario). Scenarios are different
candidate line-ups and are never pooled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollspark.functions.labels import column_names
from pollspark.functions.numbers import weighted_mean
from pollspark.functions.ordering import ranking_order

GROUP = ("scrutin", "scenario")


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def poll_view(polls: DataFrame) -> DataFrame:
    """Rows usable per scenario: known institute and scenario label."""
    return _not_null(polls, "institut", "scenario")


def filter_polls(polls: DataFrame, scrutin: str | None = None, scenario: str | None = None,
                 institutes: Sequence[str] | None = None) -> DataFrame:
    """Rows of one contest and scenario from the chosen institutes.

    Comparisons are exact. ``institutes=None`` keeps every known institute;
    an empty list keeps nothing but the schema. A NULL never matches.
    """
    out = polls.filter(F.col("institut").isNotNull())
    if scrutin is not None:
        out = out.filter(F.col("scrutin") == F.lit(scrutin))
    if scenario is not None:
        out = out.filter(F.col("scenario") == F.lit(scenario))
    if institutes is not None:
        out = out.filter(F.col("institut").isin(list(institutes)) if institutes
                         else F.lit(False))
    return out


def candidate_series(polls: DataFrame, scrutin: str, scenario: str,
                     candidate: str) -> DataFrame:
    """One canonical candidate's unaggregated points in one scenario, with all
    published spellings mapped to that name."""
    return (polls.filter(F.col("institut").isNotNull()
                         & (F.col("scrutin") == F.lit(scrutin))
                         & (F.col("scenario") == F.lit(scenario))
                         & (F.col("candidat_normalise") == F.lit(candidate))))


def latest_snapshot(view: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Rows on the greatest fieldwork end date of each group; several waves
    ending that day all stay.

    The rows are read once: the rank filter lets Spark drop older ones in every
    task before the shuffle.
    """
    newest = Window.partitionBy(*by).orderBy(F.col("terrain_end").desc())
    return (_not_null(view, *by, "terrain_end").withColumn("_rank", F.rank().over(newest))
            .filter("_rank = 1").drop("_rank"))


def latest_leaders(snapshot: DataFrame, n: int = 2, by: Sequence[str] = GROUP,
                   also: Sequence[str] = ()) -> DataFrame:
    """First ``n`` rows of each group's snapshot, raw names and raw scores, with
    the columns ``also``.

    The rank filter lets Spark keep only ``n`` rows per group in every task
    before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*ranking_order())
    return (snapshot.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .select(*by, "position", "candidat", "score", *also))


def weighted_average(view: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Per canonical candidate: sample-weighted mean score (NULL if any score
    is missing) and the number of distinct scenarios behind it."""
    rows = _not_null(view, *by, "candidat_normalise")
    return (rows.groupBy(*by, F.col("candidat_normalise").alias("candidat"))
            .agg(weighted_mean().alias("score"),
                 F.count_distinct("scenario_id").alias("mesures")))


def weighted_trend(view: DataFrame, by: Sequence[str] = GROUP,
                   candidates: DataFrame | None = None) -> DataFrame:
    """Weighted mean per fieldwork end date and canonical candidate; dates
    without polls give no row. ``candidates`` (columns ``by`` + candidat)
    restricts the candidates before aggregating."""
    rows = _not_null(view, *by, "terrain_end", "candidat_normalise")
    rows = rows.withColumnRenamed("candidat_normalise", "_cand")
    if candidates is not None:
        keep = candidates.select(*by, F.col("candidat").alias("_cand"))
        rows = rows.join(keep, [*by, "_cand"], "left_semi")
    return (rows.groupBy(*by, F.col("terrain_end").alias("date"),
                         F.col("_cand").alias("candidat"))
            .agg(weighted_mean().alias("score")))


def coverage_summary(view: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Distinct institutes and waves per group and the last fieldwork date."""
    return (view.groupBy(*by)
            .agg(F.count_distinct("institut").alias("instituts"),
                 F.count_distinct("poll_id").alias("vagues"),
                 F.max("terrain_end").alias("latest_date")))


def candidate_peaks(view: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Highest single non-NULL score per canonical candidate and group."""
    rows = _not_null(view, *by, "candidat_normalise")
    return (rows.groupBy(*by, F.col("candidat_normalise").alias("candidat"))
            .agg(F.max("score").alias("peak"))
            .filter(F.col("peak").isNotNull()))


def top_candidates(view: DataFrame, k: int = 8, by: Sequence[str] = GROUP) -> DataFrame:
    """Canonical candidates ranked by their peak score, first ``k`` per group."""
    w = Window.partitionBy(*by).orderBy(F.col("peak").desc(), F.col("candidat").asc())
    return (candidate_peaks(view, by)
            .withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select(*by, "position", "candidat", "peak"))


def top_candidates_trend(view: DataFrame, k: int = 4, by: Sequence[str] = GROUP) -> DataFrame:
    """Weighted trend of the ``k`` leading candidates (by peak) of each group.

    One pass over the rows: a per-day aggregate carries both the day's
    weighted mean and its highest score; a candidate's peak and rank are then
    windows over that reduced table (dates x candidates per group), so the
    table is read and de-duplicated once.
    """
    rows = _not_null(view, *by, "candidat_normalise")
    per_day = (rows.groupBy(*by, F.col("terrain_end").alias("date"),
                            F.col("candidat_normalise").alias("candidat"))
               .agg(weighted_mean().alias("score"), F.max("score").alias("_day_peak")))
    peaks = per_day.withColumn(
        "_peak", F.max("_day_peak").over(Window.partitionBy(*by, "candidat")))
    rank = Window.partitionBy(*by).orderBy(F.col("_peak").desc(), F.col("candidat").asc())
    ranked = (peaks.filter(F.col("_peak").isNotNull())
              .withColumn("_position", F.dense_rank().over(rank)))
    return (ranked.filter((F.col("_position") <= k) & F.col("date").isNotNull())
            .select(*by, "date", "candidat", "score"))


def scenario_matrix(polls: DataFrame) -> DataFrame:
    """Canonical candidate x scenario plain mean score per contest, in long
    form (one row per non-empty cell). Sample sizes are ignored."""
    rows = _not_null(polls, "institut", "scenario", "candidat_normalise", "score")
    return (rows.groupBy("scrutin", F.col("candidat_normalise").alias("candidat"), "scenario")
            .agg(F.avg("score").alias("score")))


def scenario_matrix_wide(matrix: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    """The long matrix pivoted to one column per scenario label in
    ``scenarios`` (given explicitly so the schema does not depend on data)."""
    wide = matrix.groupBy("scrutin", "candidat").pivot("scenario", list(scenarios)).agg(F.first("score"))
    return wide.toDF(*column_names(["scrutin", "candidat", *scenarios]))


def institute_list(polls: DataFrame) -> DataFrame:
    """Distinct known institutes in code-point order, numbered from 1.

    The numbering window runs over the distinct values only."""
    names = polls.select("institut").filter(F.col("institut").isNotNull()).distinct()
    return names.withColumn("position", F.row_number().over(Window.orderBy("institut")))


def candidate_list(view: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Distinct canonical candidates of each group in code-point order."""
    names = (_not_null(view, "candidat_normalise")
             .select(*by, F.col("candidat_normalise").alias("candidat")).distinct())
    w = Window.partitionBy(*by).orderBy("candidat")
    return names.withColumn("position", F.row_number().over(w))


def candidate_profile(view: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Weighted average, distinct scenarios, peak, points and last date per
    canonical candidate and group."""
    rows = _not_null(view, *by, "candidat_normalise")
    return (rows.groupBy(*by, F.col("candidat_normalise").alias("candidat"))
            .agg(weighted_mean().alias("score"),
                 F.count_distinct("scenario_id").alias("mesures"),
                 F.max("score").alias("peak"),
                 F.count(F.lit(1)).alias("points"),
                 F.max("terrain_end").alias("latest_date")))


def contest_overview(polls: DataFrame) -> DataFrame:
    """One line per contest: waves, scenarios, institutes, candidates, rows
    and fieldwork date range."""
    return (polls.groupBy("scrutin")
            .agg(F.count_distinct("poll_id").alias("vagues"),
                 F.count_distinct("scenario").alias("scenarios"),
                 F.count_distinct("institut").alias("instituts"),
                 F.count_distinct("candidat_normalise").alias("candidats"),
                 F.count(F.lit(1)).alias("lignes"),
                 F.min("terrain_end").alias("first_date"),
                 F.max("terrain_end").alias("latest_date")))


def institute_activity(polls: DataFrame) -> DataFrame:
    """Waves, scenarios and first and last fieldwork dates per institute and
    contest."""
    return (polls.filter(F.col("institut").isNotNull())
            .groupBy("scrutin", "institut")
            .agg(F.count_distinct("poll_id").alias("vagues"),
                 F.count_distinct("scenario_id").alias("scenarios"),
                 F.min("terrain_end").alias("first_date"),
                 F.max("terrain_end").alias("latest_date")))


def approx_coverage_summary(polls: DataFrame, error: float = 0.015) -> DataFrame:
    """Per contest, estimates of the distinct waves and institutes, with a
    relative standard error of ``error``.

    The estimates combine map-side in fixed memory and depend on the values
    alone, not on the order in which rows arrive."""
    return (polls.groupBy("scrutin")
            .agg(F.approx_count_distinct("poll_id", error).alias("vagues"),
                 F.approx_count_distinct("institut", error).alias("instituts"),
                 F.max("terrain_end").alias("latest_date")))


def house_effects(view: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Each institute's lean per canonical candidate and group: its own
    sample-weighted average minus the weighted average over all institutes.

    Rows with a missing score are left out of both means, so one unreadable
    score does not hide an institute. Both means come from one
    map-side-combined aggregate per (group, candidate, institute); the
    all-institute mean is then summed from those partial sums over the
    reduced table, so the rows are read once.
    """
    rows = _not_null(view, *by, "candidat_normalise", "score")
    per_institute = (rows.groupBy(*by, F.col("candidat_normalise").alias("candidat"), "institut")
                     .agg(F.sum(F.col("score") * F.col("poids")).alias("_sw"),
                          F.sum("poids").alias("_w"),
                          F.count(F.lit(1)).alias("points")))
    everyone = Window.partitionBy(*by, "candidat")
    own = F.col("_sw") / F.col("_w")
    overall = F.sum("_sw").over(everyone) / F.sum("_w").over(everyone)
    return (per_institute
            .withColumn("score_institut", own)
            .withColumn("score_ensemble", overall)
            .withColumn("ecart", own - overall)
            .select(*by, "candidat", "institut", "points", "score_institut",
                    "score_ensemble", "ecart"))
