"""Mending delivered first-round lines, and what becomes measurable once they
are mended: the effect of a line-up and the spread of new polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollspark.functions.names import fold_name
from pollspark.operators.deliveries import LINE
from pollspark.operators.first_round import GROUP

# White space and all Unicode spaces, no-break ones included.
BLANK = r"[\s\p{Z}]"
DECIMAL_COMMA = rf"^({BLANK}*[+-]?[0-9]+),([0-9]+{BLANK}*)$"
SPACED_THOUSANDS = rf"^{BLANK}*[0-9]{{1,3}}({BLANK}[0-9]{{3}})+{BLANK}*$"
INNER_SPACE = rf"(?<=[0-9]){BLANK}(?=[0-9])"


def repaired_names(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """(_contest, _name, _repaired) for every name that a contest's lines spell
    otherwise than they should. Names of the alias table are right; any other
    becomes the listed name with the same fold, or else the most frequent
    spelling of that fold in the contest. Ties go to the first by code point."""
    listed = (aliases.select(F.explode(F.array("alias", "candidat_normalise")).alias("name")).distinct()
              .select("name", fold_name("name").alias("fold")))
    known = listed.groupBy("fold").agg(F.min("name").alias("listed"))
    names = (lines.where("candidat is not null").groupBy("scrutin", F.col("candidat").alias("name"))
             .agg(F.count("*").alias("n")).join(listed.select("name"), "name", "left_anti")
             .withColumn("fold", fold_name("name")))
    usual = names.groupBy("scrutin", "fold").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("usual"))
    return (names.join(usual, ["scrutin", "fold"]).join(known, "fold", "left")
            .select(F.col("scrutin").alias("_contest"), F.col("name").alias("_name"),
                    F.coalesce("listed", "usual").alias("_repaired")).where("_name != _repaired"))


def counted_names(lines: DataFrame) -> DataFrame:
    """What :func:`repaired_names` reads of delivered lines, each line once."""
    return lines.select(*[c for c in lines.columns if c in (*LINE, "scrutin", "candidat")]).distinct()


def repair_first_round(lines: DataFrame, aliases: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Delivered first-round lines, each once, with decimal commas and spaced
    thousands made readable and stray spellings of a candidate's name joined.

    Only score, echantillon_exprimes and candidat change. Whatever could be
    read before stays as it is, and so do marks such as ``n.d.``; mending the
    result again changes nothing. ``names`` may supply the stored result of
    :func:`repaired_names`: Spark then knows how small it is and needn't
    shuffle the lines for it.
    """
    right = repaired_names(counted_names(lines), aliases) if names is None else names
    lines = lines.distinct()
    size = F.col("echantillon_exprimes")
    return (lines.join(right, (F.col("scrutin") == F.col("_contest")) & (F.col("candidat") == F.col("_name")), "left")
            .withColumn("candidat", F.coalesce("_repaired", "candidat"))
            .withColumn("score", F.regexp_replace("score", DECIMAL_COMMA, "$1.$2"))
            .withColumn("echantillon_exprimes", F.when(size.rlike(SPACED_THOUSANDS), F.regexp_replace(
                size, INNER_SPACE, "")).otherwise(size))
            .select(*lines.columns))


def lineup_effect(polls: DataFrame) -> DataFrame:
    """How much candidates gain or lose when a contest's line-up changes, from
    waves that asked the same people about both.

    Only complete line-ups count. Every two of a wave with different labels
    are compared, ``scenario_a`` being the first by code point; who doesn't
    stand has 0. ``ecart`` is the mean of the score in b less that in a."""
    wave = ["scrutin", "poll_id"]
    whole = (F.every(F.coalesce(F.col("couverture") == "complet", F.lit(False)))
             & (F.count("scenario") == F.count("*")) & (F.min("scenario") == F.max("scenario"))
             & (F.count("candidat") == F.count("*")))
    lineups = (polls.groupBy(*wave, "scenario_id").agg(F.min("scenario").alias("label"), whole.alias("whole"))
               .where("whole").drop("whole"))
    scores = (polls.join(lineups, [*wave, "scenario_id"]).groupBy(*wave, "scenario_id", "candidat_normalise")
              .agg(F.when(F.count("score") == F.count("*"), F.avg("score")).alias("score"))
              .groupBy(*wave, "scenario_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("candidat_normalise", "score"))).alias("scores")))
    # A wave has a handful of line-ups, and a line-up a few dozen names.
    sides = lineups.join(scores, [*wave, "scenario_id"])
    a, b = (sides.select(*wave, F.col("label").alias(f"scenario_{x}"), F.col("scores").alias(f"in_{x}")) for x in "ab")
    names = F.explode(F.array_union(F.map_keys("in_a"), F.map_keys("in_b"))).alias("candidat")
    pairs = a.join(b, wave).where("scenario_a < scenario_b").select("scrutin", "scenario_a", "scenario_b", "in_a", "in_b",
                                                                   names)
    score = lambda side: F.when(F.map_contains_key(side, F.col("candidat")), F.try_element_at(side, F.col("candidat"))
                                ).otherwise(0.0)
    return (pairs.withColumn("change", score(F.col("in_b")) - score(F.col("in_a"))).where("change is not null")
            .groupBy("scrutin", "scenario_a", "scenario_b", "candidat")
            .agg(F.avg("change").alias("ecart"), F.count("*").alias("comparaisons")))


def uncertainty_backtest(view: DataFrame) -> DataFrame:
    """How far new polls landed from the weighted average of all earlier ones,
    in points, per contest and scenario.

    A day's polls share one forecast, from the days before it, so running sums
    over days suffice, and a day's squared errors follow from its sums."""
    usable = view.where("terrain_end is not null and candidat_normalise is not null and score is not null")
    daily = usable.groupBy(*GROUP, "candidat_normalise", "terrain_end").agg(
        F.sum(F.col("score") * F.col("poids")).alias("points"), F.sum("poids").alias("weight"),
        F.count("*").alias("n"), F.avg("score").alias("mean"), F.var_pop("score").alias("spread"))
    before = (Window.partitionBy(*GROUP, "candidat_normalise").orderBy("terrain_end")
              .rowsBetween(Window.unboundedPreceding, -1))
    forecast = F.sum("points").over(before) / F.sum("weight").over(before)
    error = F.col("n") * (F.col("spread") + (F.col("mean") - F.col("forecast")) ** 2)
    return (daily.withColumn("forecast", forecast).where("forecast is not null").groupBy(*GROUP)
            .agg(F.sqrt(F.sum(error) / F.sum("n")).alias("ecart_type"), F.sum("n").alias("comparaisons")))
