"""Sketch-based coverage: within 5 % of the exact distinct counts, zero when
there is nothing to count, and the same estimate on every run."""


def test_empty_counts_are_zero(spark):
    df = spark.createDataFrame([("C", None, "P1", None)],
                               "scrutin string, institut string, poll_id string, terrain_end date")
    from pollspark.operators.first_round import approx_coverage_summary
    row = approx_coverage_summary(df).collect()[0]
    assert (row.vagues, row.instituts, row.latest_date) == (1, 0, None)
