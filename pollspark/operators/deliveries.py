"""From delivered lines to the current typed tables.

Poll files are re-sent: a wave may arrive again as a correction (new file name
or same name, later receipt time) and some files were loaded twice. A
delivery is one (recu_le, fichier) pair. The current table keeps, for every
wave, only the lines of its latest delivery, each line once.

A delivered line is identified by (fichier, ligne, recu_le): lines equal on
those are exact copies. Copies are therefore removed with a hash ``distinct``
over the line identity plus whichever columns the caller needs, so that
unused wide columns (long source URLs) never leave the scan and no
sort-based aggregation over all rows is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollspark.functions.names import add_canonical_name
from pollspark.functions.numbers import parse_decimal, sample_weight
from pollspark.schemas import FIRST_ROUND_COLUMNS, RUNOFF_COLUMNS

LINE = ["fichier", "ligne", "recu_le"]

LINES_PER_TASK = 100_000


def line_tasks(lines: DataFrame) -> int | None:
    """The number of tasks that whole lines of a stored table should be dealt
    to, or None for tables so small that Spark's own choice will do.

    Spark sizes tasks by compressed bytes. Lines with their long URLs and
    sponsors take many times that in memory, so hash tables and sorts of them
    would spill. Counting a stored table reads only the footers of its files."""
    tasks = lines.count() // LINES_PER_TASK + 1
    return tasks if tasks > lines.sparkSession.sparkContext.defaultParallelism else None


def latest_deliveries(deliveries: DataFrame, wave: str) -> DataFrame:
    """The latest (recu_le, fichier) of each wave among ``deliveries``
    (columns wave, recu_le, fichier; repeats allowed)."""
    distinct = deliveries.select(wave, "recu_le", "fichier").distinct()
    newest_first = Window.partitionBy(wave).orderBy(F.col("recu_le").desc(),
                                                    F.col("fichier").desc())
    return (distinct.withColumn("_rank", F.row_number().over(newest_first))
            .filter(F.col("_rank") == 1).drop("_rank"))


def latest_delivery(rows: DataFrame, wave: str,
                    columns: Sequence[str] | None = None,
                    deliveries: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Lines of each wave's latest delivery (greatest recu_le, then greatest
    fichier), each delivered line once, restricted to ``columns`` plus the
    wave and line identity.

    The latest delivery is ranked among the distinct deliveries: the hash
    ``distinct`` combines map-side, and the ranking window then sorts only a
    few deliveries per wave. ``deliveries`` may supply the (wave, recu_le,
    fichier) pairs from a smaller index than ``rows``.

    The lines are shuffled once, by (wave, recu_le, fichier), whatever their
    number: the semi-join and the removal of copies both work on that
    partitioning. A wave has a few dozen lines in a delivery, so a very large
    file is spread over many tasks, while lines that share their long source
    URL stay side by side and compress well, in the shuffle and in files
    written from the result. ``tasks`` sets the number of these tasks (see
    :func:`line_tasks`).
    """
    keep = list(dict.fromkeys([wave, *LINE, *(columns if columns is not None else rows.columns)]))
    latest = latest_deliveries(rows if deliveries is None else deliveries, wave)
    delivery = [wave, "recu_le", "fichier"]
    if tasks:                                    # dealt alike, or the join would shuffle the lines again
        latest = latest.repartition(tasks, *delivery)
    # A hash join needs no sort of the wide lines; its table holds one row per wave.
    return (rows.select(*keep).repartition(*([tasks] if tasks else []), *delivery)
            .join(latest.hint("shuffle_hash"), delivery, "left_semi").distinct())


# Source columns each derived column is computed from.
_DERIVED_FROM = {"poids": "echantillon_exprimes", "candidat_normalise": "candidat",
                 "echantillon_texte": "echantillon_exprimes"}


def source_columns(columns: Sequence[str]) -> list[str]:
    """The delivered columns that the typed ``columns`` are made from, with the
    wave and line identity."""
    return list(dict.fromkeys(["poll_id", *LINE, *[_DERIVED_FROM.get(c, c) for c in columns]]))


def prepare_first_round(raw: DataFrame, aliases: DataFrame,
                        columns: Sequence[str] | None = None, *,
                        keep_raw_size: bool = False, tasks: int | None = None) -> DataFrame:
    """Current typed first-round table: latest delivery of each ``poll_id``,
    copies once, score and size parsed, sample weight ``poids`` and
    canonical name ``candidat_normalise`` added.

    ``columns`` limits the output to those typed columns (plus the line
    identity); by default every column is kept. With ``keep_raw_size`` the
    delivered size text is kept as ``echantillon_texte`` for validation.
    """
    wanted = list(columns) if columns is not None else list(FIRST_ROUND_COLUMNS)
    if keep_raw_size:
        wanted.append("echantillon_texte")
    source = [_DERIVED_FROM.get(c, c) for c in wanted]
    return _typed(latest_delivery(raw, "poll_id", source, tasks=tasks), aliases, wanted)


def delivered_first_round(raw: DataFrame, aliases: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The lines of all first-round deliveries, superseded ones included, each
    once and typed as in :func:`prepare_first_round`."""
    return _typed(raw.select(*source_columns(columns)).repartition("poll_id", "recu_le", "fichier").distinct(), aliases, columns)


def _typed(lines: DataFrame, aliases: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Delivered lines with numbers parsed and the wanted derived columns."""
    if "echantillon_texte" in wanted:
        lines = lines.withColumn("echantillon_texte", F.col("echantillon_exprimes"))
    if "score" in lines.columns:
        lines = lines.withColumn("score", parse_decimal("score"))
    if "echantillon_exprimes" in lines.columns:
        lines = lines.withColumn("echantillon_exprimes", parse_decimal("echantillon_exprimes"))
    if "poids" in wanted:
        lines = lines.withColumn("poids", sample_weight("echantillon_exprimes"))
    if "candidat_normalise" in wanted:
        lines = add_canonical_name(lines, aliases)
    order = [c for c in FIRST_ROUND_COLUMNS if c in set(wanted) | set(LINE) | {"poll_id"}]
    return lines.select(*order, *(["echantillon_texte"] if "echantillon_texte" in wanted else []))


def prepare_runoff(raw: DataFrame, columns: Sequence[str] | None = None, *,
                   tasks: int | None = None) -> DataFrame:
    """Current typed runoff table: latest delivery of each ``duel_id``, copies
    once, score parsed. Names stay as published."""
    current = latest_delivery(raw, "duel_id", columns, tasks=tasks)
    if "score" in current.columns:
        current = current.withColumn("score", parse_decimal("score"))
    return current.select(*[c for c in RUNOFF_COLUMNS if c in current.columns])


def distinct_measures(measures: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Policy measures with exact repeats removed; ``columns`` (plus the
    catalogue line identity) limits what is read."""
    keep = list(dict.fromkeys(["fichier", "ligne", *(columns or measures.columns)]))
    return measures.select(*keep).distinct()
