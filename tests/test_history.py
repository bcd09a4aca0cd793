"""Past averages, corrections, steadied and adjusted trends and the regional
roll-up on small hand-made rows."""

import datetime as dt

import numpy as np
import pytest
from pollspark.operators.regions import regional_party_support

LINE = ("scrutin string, scenario string, institut string, candidat string, candidat_normalise string, score double, "
        "poids double, scenario_id string, poll_id string, recu_le timestamp_ntz, fichier string, ligne long")


def at(day, hour=9):
    return dt.datetime(2026, 3, day, hour)


def line(poll, day, name, score, hour=9, canonical=None, weight=1.0, contest="C", number=2):
    return (contest, "S", "I", name, canonical or name, score, weight, f"{poll}-S1", poll, at(day, hour),
            f"{poll}-{day}-{hour}.csv", number)


@pytest.fixture(scope="module")
def lines(spark):
    """One wave corrected twice on later days and once within a day, another
    that stays, and a contest of its own."""
    return spark.createDataFrame([
        line("P", 1, "Ada", 30.0), line("P", 1, "Bo", 20.0), line("P", 1, "Cy", None),
        line("Q", 3, "Ada", 50.0, weight=3.0),
        line("P", 5, "Ada", 99.0, hour=8),
        line("P", 5, "ada", 34.0, canonical="Ada"), line("P", 5, "Cy", 5.0), line("P", 5, "Cy", 7.0, number=9),
        line("P", 7, "Ada", 34.0), line("P", 7, "Cy", 5.0), line("P", 7, "Di", 1.0),
        line("R", 4, "Ada", 10.0, contest="D")], LINE)


def view(spark, rows):
    return spark.createDataFrame([("C", "S", *r) for r in rows],
                                 "scrutin string, scenario string, terrain_end date, institut string, "
                                 "candidat_normalise string, score double, poids double")


def least_squares(rows):
    """Levels per week from one dense system over weeks and institutes."""
    weeks = sorted({d - dt.timedelta(d.weekday()) for d, *_ in rows})
    houses = sorted({i for _, i, *_ in rows})
    a, b = [], []
    for d, house, _, score, weight in rows:
        row = np.zeros(len(weeks) + len(houses))
        row[weeks.index(d - dt.timedelta(d.weekday()))] = row[len(weeks) + houses.index(house)] = weight ** 0.5
        a.append(row)
        b.append(score * weight ** 0.5)
    for i in range(len(houses)):
        a.append(30 ** 0.5 * np.eye(len(weeks) + len(houses))[len(weeks) + i])
        b.append(0.0)
    return dict(zip(weeks, np.linalg.lstsq(np.array(a), np.array(b), rcond=None)[0]))


def test_regional_support_by_hand(spark):
    """Party X stands in one of two contests of a region."""
    poll = lambda contest, wave, name, score, weight: (contest, "L", "I", name, score, weight, wave)
    polls = spark.createDataFrame(
        [poll("A", "a1", "Ada", 30.0, 1.0), poll("A", "a1", "Al", 10.0, 1.0), poll("A", "a2", "Ada", 20.0, 3.0),
         poll("B", "b1", "Bo", 50.0, 2.0), poll("B", "b1", "Ada", 8.0, 2.0), poll("N", "n1", "Ada", 9.0, 1.0)],
        "scrutin string, scenario string, institut string, candidat_normalise string, score double, poids double, "
        "scenario_id string")
    contests = spark.createDataFrame([("A", "municipal", "R", 100), ("A", "municipal", "R", 100),
                                      ("B", "municipal", "R", 300), ("N", "national", None, 900),
                                      ("Z", "municipal", "R", 999)], "scrutin string, niveau string, region string, inscrits long")
    measures = spark.createDataFrame([("A", "  ADA ", None, "f", 1), ("A", "Ada L.", "X", "f", 2), ("A", "al", "X", "f", 3),
                                      ("A", "Ada", "W", "f", 4), ("B", "Bo", "Y", "f", 5)],
                                     "scrutin string, candidat string, parti string, fichier string, ligne long")
    aliases = spark.createDataFrame([("Ada L.", "Ada")], "alias string, candidat_normalise string")
    got = {r.parti: (r.score, r.scrutins)
           for r in regional_party_support(polls, contests, measures, aliases, "L").collect()}
    # A: X has 40 and 20, weighted 1 and 3; B: Y 50, and Ada without a party there 8
    assert got == {"X": (25.0 * 100 / 400, 1), "Y": (50.0 * 300 / 400, 1), "Inconnu": (8.0 * 300 / 400, 1)}
