"""Column expressions: lenient numbers, weights, labels, name folds."""

import datetime
import unicodedata

import pytest
from pyspark.sql import functions as F
from pollspark.functions.names import _fold_text
from pollspark.functions.numbers import parse_decimal, sample_weight


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_decimal_accepts_only_plain_numbers(spark):
    text = [" 12 ", "33.0", "33", "1e3", "-5", "+.5", "7.", "2.5E-1",
            "12,5", "1 050", "n.d.", "NA", "NaN", "nan", "inf", "-Infinity", "1d", "1f",
            "", "   ", "<0.5", "-", "nc", None, "1e999", "0x10"]
    got = [r[0] for r in _one_column(spark, text).select(parse_decimal("v")).collect()]
    assert got[:8] == [12.0, 33.0, 33.0, 1000.0, -5.0, 0.5, 7.0, 0.25]
    assert got[8:] == [None] * (len(text) - 8)


def test_sample_weight_defaults_and_floor(spark):
    sizes = [None, 0.0, -5.0, 625.0, 1000.0, 0.25]
    got = [r[0] for r in _one_column(spark, sizes, "double").select(sample_weight("v")).collect()]
    assert got == pytest.approx([31.6227766, 1.0, 1.0, 25.0, 31.6227766, 1.0])


def test_fold_ignores_case_outer_blanks_and_unicode_form():
    nfd = unicodedata.normalize("NFD", "\u00c9lise Martin")  # made-up name, decomposed accent
    assert len(nfd) == len("\u00c9lise Martin") + 1
    assert _fold_text(nfd) == _fold_text(" élise MARTIN ") == "élise martin"
    assert _fold_text("Martin Élise") != _fold_text("Élise Martin")
    assert _fold_text(None) is None


def test_fold_udf_runs_on_executors(spark):
    from pollspark.functions.names import fold_name
    df = _one_column(spark, ["ÉLISE ", None])
    assert [r[0] for r in df.select(fold_name(F.col("v"))).collect()] == ["élise", None]
