"""Runoff pairings and changed headline tiles. All figures are made up for the test."""

import datetime as dt

import numpy as np
import pytest

from pollspark.operators.outlook import duel_sides, measured_duels
from pollspark.plans import repair
from tests.helpers import collect

SINCE = "2027-03-01 00:00:00"


def test_measured_duels_follow_spellings_and_the_last_day(spark):
    day = lambda d: dt.date(2027, 1, d)
    rows = [("C", "1", "ADA", day(1), 51.0), ("C", "1", "Bo", day(1), 49.0), ("C", "2", "Lovelace ", day(5), 55.0),
            ("C", "2", "Bo", day(5), 45.0), ("C", "3", "Ada", day(5), None), ("C", "3", "Bo", day(5), 45.0),
            ("C", "4", "Ada", day(9), 60.0), ("C", "4", "Cy", day(9), 40.0), ("D", "5", "Ada", day(9), 1.0),
            ("C", "6", "Ada", day(9), 70.0), ("C", "6", None, day(9), 30.0)]
    duels = spark.createDataFrame(rows, "scrutin string, duel_id string, candidat string, terrain_end date, score double")
    candidates = spark.createDataFrame([("C", "Ada"), ("C", "Bo"), ("C", "Dee")], "scrutin string, candidat string")
    aliases = spark.createDataFrame([("Lovelace", "Ada")], "alias string, candidat_normalise string")
    got = [tuple(r) for r in measured_duels(duel_sides(duels, candidates, aliases)).select(
        "scrutin", "candidat_a", "candidat_b", "duels", "dernier", "score_a").collect()]
    assert got == [("C", "Ada", "Bo", 3, day(5), 55.0)]


def test_outlook_covers_every_pair(spark, data_dir):
    rows = repair.runoff_outlook(spark, str(data_dir / "sf0.001")).collect()
    total = {}
    for r in rows:
        assert r.candidat_a < r.candidat_b and (r.duels > 0) == (r.dernier is not None)
        total[r.scrutin, r.scenario] = total.get((r.scrutin, r.scenario), 0) + r.probabilite
    assert all(t == pytest.approx(100, abs=0.1) for t in total.values())
    assert any(r.duels for r in rows)
