"""First-round operators on small hand-built tables (names and figures are
made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pollspark.operators import first_round as fr
from pollspark.operators.deliveries import prepare_first_round
from pollspark.schemas import CANDIDATE_ALIASES, FIRST_ROUND_RAW

D1, D2, D3 = dt.date(2026, 5, 1), dt.date(2026, 6, 1), dt.date(2026, 7, 1)
T1, T2 = dt.datetime(2026, 7, 2, 9, 0), dt.datetime(2026, 7, 9, 9, 0)


def raw_row(poll, scen, cand, score, size, end=D3, inst="Inst A", fichier="f1.csv",
            ligne=2, recu=T1, scenario="Scénario A", scrutin="C-1"):
    return (scrutin, end, end, end, inst, "Sponsor", poll, f"{poll}-S{scen}", scenario,
            cand, score, size, "complet", "https://example.org/n", fichier, ligne, recu)


def build(spark, rows, aliases=(("B. Bloc", "Bloc"), ("BLOC", "Bloc"))):
    raw = spark.createDataFrame(rows, FIRST_ROUND_RAW)
    return prepare_first_round(raw, spark.createDataFrame(list(aliases), CANDIDATE_ALIASES))


def test_weighted_mean_and_null_rule(spark):
    rows = [raw_row("P1", 1, "Alpha", "10", "100", ligne=2),
            raw_row("P2", 1, "Alpha", "20", "400", ligne=3, fichier="f2.csv"),
            raw_row("P1", 1, "Beta", "10", "100", ligne=4),
            raw_row("P2", 1, "Beta", "n.d.", "400", ligne=5, fichier="f2.csv")]
    out = {r.candidat: r for r in fr.weighted_average(fr.poll_view(build(spark, rows))).collect()}
    assert out["Alpha"].score == pytest.approx((10 * 10 + 20 * 20) / 30)
    assert out["Alpha"].mesures == 2
    assert out["Beta"].score is None
    matrix = {(r.candidat): r.score for r in fr.scenario_matrix(build(spark, rows)).collect()}
    assert matrix == {"Alpha": 15.0, "Beta": 10.0}


def test_latest_delivery_replaces_wave_and_copies_count_once(spark):
    first = raw_row("P1", 1, "Alpha", "30", "900", ligne=2, recu=T1)
    copy = first
    corrected = raw_row("P1", 1, "Alpha", "31", "900", ligne=2, recu=T2,
                        fichier="f1_rectificatif.csv")
    other = raw_row("P9", 1, "Gamma", "5", "900", ligne=3)
    cur = build(spark, [first, copy, corrected, other, other])
    got = sorted((r.poll_id, r.score, r.fichier) for r in cur.collect())
    assert got == [("P1", 31.0, "f1_rectificatif.csv"), ("P9", 5.0, "f1.csv")]


def test_aliases_are_exact_and_null_stays_null(spark):
    rows = [raw_row("P1", 1, "B. Bloc", "30", "900", ligne=2),
            raw_row("P1", 1, "b. bloc", "30", "900", ligne=3),
            raw_row("P1", 1, None, "30", "900", ligne=4)]
    got = sorted((r.candidat, r.candidat_normalise) for r in build(spark, rows).collect()
                 if r.candidat)
    assert got == [("B. Bloc", "Bloc"), ("b. bloc", "b. bloc")]
    assert [r.candidat_normalise for r in build(spark, rows).collect() if r.candidat is None] == [None]


def test_snapshot_keeps_all_waves_of_latest_day_and_leaders_rank_rows(spark):
    rows = [raw_row("P1", 1, "Alpha", "30", "900", end=D3, ligne=2),
            raw_row("P1", 1, "Beta", "15", "900", end=D3, ligne=3),
            raw_row("P2", 1, "Alpha", "33", "900", end=D3, ligne=2, fichier="f2.csv"),
            raw_row("P3", 1, "Beta", "40", "900", end=D1, ligne=2, fichier="f3.csv"),
            raw_row("P4", 1, "Zeta", "50", "900", end=None, ligne=2, fichier="f4.csv")]
    view = fr.poll_view(build(spark, rows))
    snap = fr.latest_snapshot(view)
    assert sorted(r.poll_id for r in snap.collect()) == ["P1", "P1", "P2"]
    leaders = sorted((r.position, r.candidat, r.score) for r in fr.latest_leaders(snap).collect())
    assert leaders == [(1, "Alpha", 33.0), (2, "Alpha", 30.0)]


def test_leader_ties_go_to_code_point_order(spark):
    rows = [raw_row("P1", 1, "Édith", "15", "900", ligne=2),
            raw_row("P1", 1, "Zoé", "15", "900", ligne=3),
            raw_row("P1", 1, "Alpha", "36", "900", ligne=4)]
    leaders = sorted((r.position, r.candidat) for r in
                     fr.latest_leaders(fr.latest_snapshot(fr.poll_view(build(spark, rows)))).collect())
    assert leaders == [(1, "Alpha"), (2, "Zoé")]


def test_top_candidates_skip_all_null_and_trend_follows_leaders(spark):
    rows = [raw_row("P1", 1, c, s, "900", ligne=i + 2, end=D1)
            for i, (c, s) in enumerate([("A", "30"), ("B", "20"), ("C", "10"), ("D", "n.d.")])]
    rows += [raw_row("P2", 1, c, s, "900", ligne=i + 2, end=D2, fichier="f2.csv")
             for i, (c, s) in enumerate([("A", "28"), ("B", "25"), ("C", "5")])]
    view = fr.poll_view(build(spark, rows))
    top = sorted((r.position, r.candidat, r.peak) for r in fr.top_candidates(view, k=8).collect())
    assert top == [(1, "A", 30.0), (2, "B", 25.0), (3, "C", 10.0)]
    trend = sorted((r.date, r.candidat) for r in fr.top_candidates_trend(view, k=2).collect())
    assert trend == [(D1, "A"), (D1, "B"), (D2, "A"), (D2, "B")]


def test_filter_polls_empty_list_keeps_schema(spark):
    cur = build(spark, [raw_row("P1", 1, "A", "30", "900")])
    empty = fr.filter_polls(cur, "C-1", "Scénario A", [])
    assert empty.count() == 0 and empty.columns == cur.columns
    assert fr.filter_polls(cur, "C-1", "Scénario A", None).count() == 1
    assert fr.filter_polls(cur, "C-1", "scénario a", ["Inst A"]).count() == 0


def test_grouped_result_equals_separate_results(spark):
    rows = [raw_row("P1", 1, "A", "30", "900", ligne=2),
            raw_row("P1", 1, "B", "20", "400", ligne=3),
            raw_row("P2", 1, "A", "10", "100", ligne=2, fichier="f2.csv", scenario="Scénario B"),
            raw_row("P3", 1, "A", "12", "100", ligne=2, fichier="f3.csv", scrutin="C-2")]
    cur = fr.poll_view(build(spark, rows))
    together = sorted(tuple(r) for r in fr.weighted_average(cur).collect())
    apart = []
    for key in [("C-1", "Scénario A"), ("C-1", "Scénario B"), ("C-2", "Scénario A")]:
        part = cur.filter((F.col("scrutin") == key[0]) & (F.col("scenario") == key[1]))
        apart += [tuple(r) for r in fr.weighted_average(part).collect()]
    assert together == sorted(apart)
    again = sorted(tuple(r) for r in fr.weighted_average(cur.repartition(7)).collect())
    assert again == together


def test_house_effects_against_hand_computation(spark):
    rows = [raw_row("P1", 1, "A", "30", "100", inst="I1", ligne=2),
            raw_row("P2", 1, "A", "20", "400", inst="I2", ligne=2, fichier="f2.csv"),
            raw_row("P3", 1, "A", "n.d.", "400", inst="I2", ligne=2, fichier="f3.csv")]
    got = {r.institut: r for r in fr.house_effects(fr.poll_view(build(spark, rows))).collect()}
    overall = (30 * 10 + 20 * 20) / 30
    assert got["I1"].ecart == pytest.approx(30 - overall)
    assert got["I2"].ecart == pytest.approx(20 - overall)
    assert got["I2"].points == 1 and got["I1"].score_ensemble == pytest.approx(overall)


def test_lines_of_a_delivery_stay_together(spark):
    """Side by side, lines that share a long URL take little space."""
    from pyspark.sql import functions as F

    from pollspark.operators.deliveries import latest_delivery
    lines = spark.range(400).selectExpr(
        "concat('P', id div 40) AS poll_id", "'f.csv' AS fichier", "id AS ligne",
        "timestamp_ntz'2027-01-01 10:00:00' AS recu_le", "concat('https://a.example/', id div 40) AS source_url")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = (latest_delivery(lines.union(lines), "poll_id").withColumn("place", F.spark_partition_id())
                  .groupBy("poll_id").agg(F.count("*").alias("n"), F.count_distinct("place").alias("places")).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.n, r.places) for r in places] == [(40, 1)] * 10
