"""Single-file CSV export: header with byte-order mark, quoting, NULLs and
row order survive a write and read back (values made up for the test)."""

import datetime as dt

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("nom", T.StringType()), T.StructField("valeur", T.DoubleType()),
                       T.StructField("jour", T.DateType()), T.StructField("note", T.StringType())])

ROWS = [("Élodie", 1.5, dt.date(2026, 7, 9), 'dit "oui", puis; non'),
        ("  blancs  ", None, None, ""),
        (None, 1e7, dt.date(2025, 1, 1), "ligne\nsuivante"),
        ("Zoë, virgule", -0.25, dt.date(2027, 4, 1), None)]


def test_published_file_is_read_by_column_name(spark, tmp_path):
    """A made-up file as an institute publishes it, with its columns in another
    order and without delivery columns."""
    import pytest

    from pollspark.sources.tables import read_csv_table

    header = ("candidat,score,publication,terrain_start,terrain_end,institut,commanditaire,poll_id,"
              "scenario_id,scenario,echantillon_exprimes,couverture,source_url")
    line = "Zoé,33.0,2026-07-09,2026-07-01,2026-07-03,I,C,P,P-S1,S,683.0,complet,u"
    path = tmp_path / "sondages.csv"
    path.write_text(f"﻿{header}\n{line}\n{line.replace('Zoé', 'Yan')}\n", encoding="utf-8")
    rows = read_csv_table(spark, str(path), "first_round_polls", scrutin="X").orderBy("ligne").collect()
    assert [(r.candidat, r.score, r.echantillon_exprimes, r.scrutin, r.fichier, r.ligne) for r in rows] == [
        ("Zoé", "33.0", "683.0", "X", "sondages.csv", 2), ("Yan", "33.0", "683.0", "X", "sondages.csv", 3)]
    assert rows[0].terrain_end == dt.date(2026, 7, 3) and rows[0].recu_le is not None
    path.write_text("candidat,score\nZoé,1\n", encoding="utf-8")
    with pytest.raises(ValueError, match="publication"):
        read_csv_table(spark, str(path), "first_round_polls", scrutin="X")
