"""All pages of every contest in one run.

Each section holds all contests and is written once, in a folder per contest,
so the number of Spark jobs doesn't grow with the contests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollspark.functions.labels import rounded_text
from pollspark.operators import context as cx
from pollspark.operators import first_round as fr
from pollspark.operators import measures as ms
from pollspark.operators import runoff as ro
from pollspark.operators.deliveries import line_tasks, prepare_first_round, prepare_runoff
from pollspark.operators.qualification import qualification_probability
from pollspark.plans.first_round import SNAPSHOT_INPUT
from pollspark.plans.load import PollTables, load_tables
from pollspark.plans.runoff import SUMMARY_INPUT
from pollspark.plans.tables import written
from pollspark.session import shared_folder
from pollspark.sources.tables import read_table

FIRST_ROUND_PAGE, RUNOFF_PAGE = "Premier tour", "Second tour"


def _tiles(rows: DataFrame, page: str, choice: str, tiles: dict[str, tuple[Column, Column]]) -> DataFrame:
    """A row for each tile (text, detail) of each row."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("tuile"), text.cast("string").alias("valeur"),
                                        detail.cast("string").alias("detail"))
                               for name, (text, detail) in tiles.items()]))
    return rows.select("scrutin", F.lit(page).alias("page"), F.col(choice).alias("choix"), each.alias("_tile")).select(
        "scrutin", "page", "choix", "_tile.*")


def headline_tiles(polls: DataFrame, duels: DataFrame) -> DataFrame:
    """The headline figures of both poll pages as readers see them, for every
    scenario and pairing of every contest."""
    view, none = fr.poll_view(polls), F.lit(None)
    counts = _tiles(fr.coverage_summary(view), FIRST_ROUND_PAGE, "scenario",
                    {"Instituts": (F.col("instituts"), none), "Vagues": (F.col("vagues"), none)})
    leaders = fr.latest_leaders(fr.latest_snapshot(view)).select(
        "scrutin", F.lit(FIRST_ROUND_PAGE).alias("page"), F.col("scenario").alias("choix"),
        F.when(F.col("position") == 1, "Premier").otherwise("Deuxième").alias("tuile"),
        F.col("candidat").alias("valeur"), F.concat(rounded_text("score", 1), F.lit(" %")).alias("detail"))
    duel = _tiles(ro.latest_duel_summary(duels), RUNOFF_PAGE, "duel", {
        "Vainqueur du duel": (F.col("winner"), none),
        "Score": (F.concat(rounded_text("score", 0), F.lit(" %")), none),
        "Écart": (F.concat(rounded_text("margin", 0), F.lit(" pts")), none),
        "Sans opinion": (F.concat(rounded_text("nsp_pct", 1), F.lit(" %")), none)})
    return counts.unionByName(leaders).unionByName(duel)


def poll_sections(polls: DataFrame, duels: DataFrame) -> dict[str, DataFrame]:
    """The sections of both poll pages below the headlines, for all contests at once."""
    view = fr.poll_view(polls)
    averages = fr.weighted_average(view)
    return {
        "first_round/averages": averages,
        "first_round/qualification": qualification_probability(averages),
        "first_round/trend": fr.top_candidates_trend(view),
        "first_round/series": view.select("scrutin", "scenario", "candidat_normalise", "terrain_end", "score",
                                          "institut", "poids", "commanditaire", "couverture"),
        "first_round/scenarios": fr.scenario_matrix(polls),
        "first_round/data": polls,
        "runoff/sides": duels.select("scrutin", "duel", "duel_id", "terrain_end", "institut", "candidat", "score",
                                     "echantillon_exprimes", "nsp_pct"),
        "runoff/comparison": ro.duel_matrix(duels),
        "runoff/winners": ro.duel_winners(duels),
        "runoff/data": duels,
    }


def page_sections(tables: PollTables) -> dict[str, DataFrame]:
    """Every section below the headlines, for all contests at once."""
    chosen = ms.default_filter(tables.measures)
    return {
        **poll_sections(tables.first_round, tables.runoff),
        "programme/comparison": chosen.select(*ms.COMPARISON_COLUMNS),
        "programme/cards": ms.measure_cards(tables.measures),
        "programme/costs": ms.cost_midpoints(chosen),
        "programme/feasibility": chosen.select(*ms.FEASIBILITY_COLUMNS),
        "programme/macro": cx.macro_labels(tables.macro),
        "programme/data": tables.measures,
        "changelog": cx.changelog_view(tables.change_log),
    }


def write_section(rows: DataFrame, path: str) -> None:
    """One folder per contest where the rows belong to contests. Rows of a
    contest go to few files, and a very large contest is split."""
    if "scrutin" in rows.columns:
        rows.hint("rebalance", "scrutin").write.partitionBy("scrutin").parquet(path)
    else:
        rows.write.parquet(path)


def publish_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every section of all pages to a new folder in the session's shared
    folder and return the headline tiles, which are written there as well."""
    folder = f"{shared_folder(spark)}/pages-{uuid.uuid4().hex}"
    tables = load_tables(spark, root, shared_folder(spark), ["first_round", "runoff", "measures"])
    for name, rows in page_sections(tables).items():
        write_section(rows, f"{folder}/{name}")
    tiles = headline_tiles(tables.first_round, tables.runoff)
    tiles.write.parquet(f"{folder}/headlines")
    return spark.read.schema(tiles.schema).parquet(f"{folder}/headlines")


def waves_of_touched_contests(lines: DataFrame, wave: str, touched: DataFrame) -> DataFrame:
    """All delivered lines of every wave that has lines in a touched contest,
    wherever its other deliveries put it."""
    waves = lines.select(wave, "scrutin").join(touched, "scrutin", "left_semi").select(wave).distinct()
    return lines.join(waves, wave, "left_semi")


def changed_tiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Headline tiles that were added, withdrawn or read otherwise than before."""
    tile = ["scrutin", "page", "choix", "tuile"]
    old, new = (tiles.select(*tile, F.struct("valeur", "detail").alias(side))
                for tiles, side in ((before, "avant"), (after, "apres")))
    nature = (F.when(F.col("avant").isNull(), "ajouté").when(F.col("apres").isNull(), "retiré")
              .when(~F.col("avant").eqNullSafe(F.col("apres")), "modifié"))
    return (old.join(new, tile, "full").withColumn("nature", nature).where("nature is not null")
            .select(*tile, "nature", F.col("avant.valeur").alias("valeur_avant"), F.col("avant.detail").alias("detail_avant"),
                    F.col("apres.valeur").alias("valeur_apres"), F.col("apres.detail").alias("detail_apres")))


def publish_changes(spark: SparkSession, root: str, since: str = "2027-03-01 00:00:00") -> DataFrame:
    """Write the poll pages of the contests that deliveries received from
    ``since`` on touch, and return the headline tiles that they changed.

    The pages go to a new folder in the session's shared folder, which holds these
    contests only; the pages of all others stay as and where they are. Only the
    waves of the touched contests are prepared. A delivery that moves a wave to
    another contest touches both.
    """
    new = F.col("recu_le") >= F.lit(since).cast("timestamp_ntz")
    aliases = read_table(spark, root, "candidate_aliases")
    kinds = [("first_round_polls", "poll_id"), ("runoff_polls", "duel_id")]
    delivered = [(read_table(spark, root, table), wave) for table, wave in kinds]
    moved = [lines.join(lines.where(new).select(wave).distinct(), wave, "left_semi").select("scrutin")
             for lines, wave in delivered]
    touched = written(moved[0].union(moved[1]).distinct(), "touched-contests")
    polls, duels = (waves_of_touched_contests(lines, wave, touched) for lines, wave in delivered)
    here = lambda current: current.join(touched, "scrutin", "left_semi")
    tasks = [line_tasks(lines) for lines, _ in delivered]
    now = [written(here(prepare_first_round(polls, aliases, tasks=tasks[0])), "touched-first-round"),
           written(here(prepare_runoff(duels, tasks=tasks[1])), "touched-runoff")]
    past = [here(prepare_first_round(polls.where(~new), aliases, SNAPSHOT_INPUT)),
            here(prepare_runoff(duels.where(~new), SUMMARY_INPUT))]

    folder = f"{shared_folder(spark)}/pages-{uuid.uuid4().hex}"
    for name, rows in poll_sections(*now).items():
        write_section(rows, f"{folder}/{name}")
    tiles = headline_tiles(*now)
    tiles.write.parquet(f"{folder}/headlines")
    return changed_tiles(headline_tiles(*past), spark.read.schema(tiles.schema).parquet(f"{folder}/headlines"))
