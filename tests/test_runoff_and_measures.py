"""Runoff, programme and context operators on small hand-built tables
(names and figures are made up for the tests)."""

import datetime as dt
from pollspark.operators import runoff as ro
from pollspark.operators.deliveries import prepare_runoff
from pollspark.schemas import  POLICY_MEASURES, RUNOFF_RAW

D1, D2 = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
T1 = dt.datetime(2026, 7, 2, 9, 0)


def duel_row(duel_id, cand, score, end, base=600.0, nsp=30.0, ligne=2, fichier="d.csv",
             duel="Alpha vs Beta"):
    return ("C-1", end, end, end, "Inst", "Sponsor", duel_id, duel, cand, score, base, nsp,
            "https://example.org", fichier, ligne, T1)


def test_summaries_per_wave_per_pairing_and_latest(spark):
    rows = [duel_row("W1-D1", "Alpha", "54", D1, ligne=2), duel_row("W1-D1", "Beta", "46", D1, ligne=3),
            duel_row("W2-D1", "Alpha", "52", D2, ligne=4), duel_row("W2-D1", "Beta", " 48 ", D2, ligne=5),
            duel_row("W3-D1", "Alpha", "51.5", D2, base=None, ligne=6)]
    duels = prepare_runoff(spark.createDataFrame(rows, RUNOFF_RAW))
    per_wave = {r.duel_id: (r.winner, r.margin, r.base) for r in ro.duel_summary(duels).collect()}
    assert per_wave == {"W1-D1": ("Alpha", 8.0, 600), "W2-D1": ("Alpha", 4.0, 600),
                        "W3-D1": ("Alpha", None, None)}
    latest = ro.latest_duel_summary(duels).collect()
    assert [(r.winner, r.score, r.margin, r.latest_date) for r in latest] == [("Alpha", 52.0, 0.5, D2)]
    winners = ro.duel_winners(duels).collect()
    assert [(r.candidat, r.score) for r in winners] == [("Alpha", 54.0)]
    checks = {r.duel_id: r.motif for r in ro.runoff_pair_check(duels).collect()}
    assert checks == {"W3-D1": "ligne_manquante"}


def test_pair_check_rules_in_order(spark):
    rows = [duel_row("A", "x", "50", D1, ligne=2), duel_row("A", "y", "49", D1, ligne=3),
            duel_row("B", "x", "n.d.", D1, ligne=4), duel_row("B", "y", "49", D1, ligne=5),
            duel_row("C", "x", "50", D1, ligne=6), duel_row("C", "y", "30", D1, ligne=7),
            duel_row("C", "z", "20", D1, ligne=8),
            duel_row("E", "x", "60", D1, ligne=9), duel_row("E", "y", "40", D1, ligne=10)]
    duels = prepare_runoff(spark.createDataFrame(rows, RUNOFF_RAW))
    got = {r.duel_id: (r.motif, r.somme) for r in ro.runoff_pair_check(duels).collect()}
    assert got == {"A": ("somme_differente", 99.0), "B": ("score_illisible", 49.0),
                   "C": ("lignes_en_trop", 100.0)}


def measure(cand, mesure, cat, low, high, fichier="m.csv", ligne=2, sens="Dépense nouvelle"):
    row = dict.fromkeys(f.name for f in POLICY_MEASURES.fields)
    row.update(scrutin="C-1", candidat=cand, mesure=mesure, categorie=cat,
               sens_budgetaire=sens, montant_externe_bas_mde=low,
               montant_externe_haut_mde=high, fichier=fichier, ligne=ligne,
               realite_economique='Texte "cité", avec virgules; et plus')
    return tuple(row[f.name] for f in POLICY_MEASURES.fields)


def test_wide_matrices_have_the_requested_columns(spark):
    from pollspark.operators.first_round import scenario_matrix_wide
    long = spark.createDataFrame([("C", "x", "S1", 10.0), ("C", "x", "S2", 12.0), ("C", "y", "S1", 5.0)],
                                 "scrutin string, candidat string, scenario string, score double")
    wide = scenario_matrix_wide(long, ["S1", "S2", "S3"])
    assert wide.columns == ["scrutin", "candidat", "S1", "S2", "S3"]
    assert sorted(map(tuple, wide.collect())) == [("C", "x", 10.0, 12.0, None), ("C", "y", 5.0, None, None)]
    duels = spark.createDataFrame([("C", "a vs b", "a", 54.0), ("C", "a vs b", "b", 46.0)],
                                  "scrutin string, duel string, candidat string, score double")
    assert ro.duel_matrix_wide(duels, ["a", "b"]).collect()[0][2:] == (54.0, 46.0)


def test_names_that_differ_by_case_keep_their_own_columns(spark, tmp_path):
    from pollspark.operators.first_round import scenario_matrix_wide
    names = ["ADA", "Ada", "Ada (2)", "ada", "duel"]
    duels = spark.createDataFrame([("C", "D", name, float(i)) for i, name in enumerate(names)],
                                  "scrutin string, duel string, candidat string, score double")
    ro.duel_matrix_wide(duels, names).write.parquet(str(tmp_path / "duels"))
    wide = spark.read.parquet(str(tmp_path / "duels"))
    assert wide.columns == ["scrutin", "duel", "ADA", "Ada (3)", "Ada (2)", "ada (4)", "duel (2)"]
    assert wide.collect()[0][2:] == (0.0, 1.0, 2.0, 3.0, 4.0)
    lineups = duels.select("scrutin", "candidat", "score", duels.candidat.alias("scenario"))
    scenario_matrix_wide(lineups, names).write.parquet(str(tmp_path / "scenarios"))
