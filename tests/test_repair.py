"""Mended deliveries, line-up effects and the backtest on hand-made rows."""

import datetime as dt

import pytest

from pollspark.operators.repair import lineup_effect, repair_first_round, uncertainty_backtest

RAW = "scrutin string, candidat string, score string, echantillon_exprimes string, ligne long"


def test_repair_changes_only_what_could_not_be_read(spark):
    numbers = [("33,5", "33.5"), (" 33,5 ", " 33.5 "), ("33.5", "33.5"), ("1,2,3", "1,2,3"), ("<0,5", "<0,5"),
               ("n.d.", "n.d."), (None, None), ("-1,0", "-1.0")]
    sizes = [("1 050", "1050"), ("1 050", "1050"), (" 12 345 678 ", " 12345678 "), ("10 50", "10 50"),
             ("1050", "1050"), ("n.d.", "n.d."), (None, None), ("0", "0")]
    lines = spark.createDataFrame([("C", "Ada", score, size, i) for i, ((score, _), (size, _)) in
                                   enumerate(zip(numbers, sizes))] * 2, RAW)
    aliases = spark.createDataFrame([], "alias string, candidat_normalise string")
    mended = repair_first_round(lines, aliases)
    got = sorted(mended.collect(), key=lambda r: r.ligne)
    assert [(r.score, r.echantillon_exprimes) for r in got] == [(n[1], s[1]) for n, s in zip(numbers, sizes)]
    assert sorted(map(str, repair_first_round(mended, aliases).collect())) == sorted(map(str, got))


def test_repair_joins_stray_spellings(spark):
    names = [("C", "ADA L.", "Ada L."), ("C", "Ada L.", "Ada L."), ("C", "Ada", "Ada"), ("C", " ada", "Ada"),
             ("C", "Émile", "Émile"), ("C", "Émile", "Émile"), ("C", "émile", "Émile"), ("D", "émile", "émile"),
             ("C", "BO", "BO"), ("C", "Bo", "BO"), ("C", None, None)]
    lines = spark.createDataFrame([(c, name, "1", "9", i) for i, (c, name, _) in enumerate(names)], RAW)
    aliases = spark.createDataFrame([("Ada L.", "Ada")], "alias string, candidat_normalise string")
    got = sorted(repair_first_round(lines, aliases).collect(), key=lambda r: r.ligne)
    assert [r.candidat for r in got] == [right for *_, right in names]


def test_lineups_are_compared_within_a_wave(spark):
    row = lambda wave, label, name, score, cover="complet": ("C", wave, f"{wave}-{label}", label, cover, name, name, score)
    polls = spark.createDataFrame(
        [row("P", "A", "Ada", 30.0), row("P", "A", "Bo", 20.0), row("P", "B", "Ada", 34.0), row("P", "B", "Cy", None),
         row("Q", "A", "Ada", 30.0), row("Q", "B", "Ada", 32.0), row("R", "A", "Ada", 99.0),
         row("S", "A", "Ada", 1.0), row("S", "B", "Ada", 50.0, "partiel")],
        "scrutin string, poll_id string, scenario_id string, scenario string, couverture string, candidat string, "
        "candidat_normalise string, score double")
    got = {r.candidat: (r.scenario_a, r.scenario_b, r.ecart, r.comparaisons) for r in lineup_effect(polls).collect()}
    assert got == {"Ada": ("A", "B", 3.0, 2), "Bo": ("A", "B", -20.0, 1)}


def test_backtest_uses_earlier_days_only(spark):
    day = lambda d: dt.date(2026, 3, d)
    rows = [(day(1), 10.0, 1.0), (day(1), 20.0, 1.0), (day(2), 18.0, 2.0), (day(2), 12.0, 2.0), (day(5), 20.0, 1.0)]
    view = spark.createDataFrame([("C", "S", "Ada", *r) for r in rows],
                                 "scrutin string, scenario string, candidat_normalise string, terrain_end date, "
                                 "score double, poids double")
    got = uncertainty_backtest(view).first()
    assert (got.ecart_type, got.comparaisons) == (pytest.approx(((9 + 9 + 25) / 3) ** 0.5), 3)


def test_wide_matrices_hold_the_cells_of_the_long_ones(spark, data_dir):
    from pollspark.plans import first_round, repair, runoff

    root = str(data_dir / "sf0.001")
    for wide, long, row, column in [(repair.scenario_matrix_wide, first_round.scenario_matrix, "candidat", "scenario"),
                                    (repair.duel_matrix_wide, runoff.duel_matrix, "duel", "candidat")]:
        cells = {(r[row], r[column]): r.score for r in long(spark, root).where("scrutin = 'NAT-2027-0001'").collect()}
        got = {(r[row], name): value for r in wide(spark, root).collect() for name, value in r.asDict().items()
               if name not in ("scrutin", "duel" if row == "duel" else "candidat") and value is not None}
        assert got == pytest.approx(cells) and got


def test_figures_on_mended_polls_leave_unused_columns_in_the_files(spark, tmp_path):
    from pollspark.plans import repair
    from pollspark.plans.first_round import TREND_INPUT
    from pollspark.schemas import SOURCE_SCHEMAS
    for table in ("first_round_polls", "candidate_aliases"):
        spark.createDataFrame([], SOURCE_SCHEMAS[table]).write.parquet(str(tmp_path / f"{table}.parquet"))
    columns = repair.repaired(spark, str(tmp_path), TREND_INPUT).columns
    assert "score" in columns and "source_url" not in columns
