"""Physical plans: filters and column pruning reach the scan, rank filters
are applied per task before the shuffle, and SQL-only jobs never call
Python."""

import pytest

from pollspark.plans import audits, first_round, programme, runoff


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df, table):
    return [line for line in plan(df).split("\n") if "FileScan" in line and f"{table}.parquet" in line]


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def test_filters_and_pruning_reach_the_scan(spark, root):
    rows = scans(first_round.filter_polls(spark, root), "first_round_polls")
    assert any("EqualTo(scrutin,NAT-2027-0001)" in r for r in rows)
    averages = scans(first_round.weighted_average(spark, root), "first_round_polls")
    assert averages and not any("source_url" in r for r in averages)
    duels = scans(runoff.duel_summary(spark, root), "runoff_polls")
    assert duels and not any("source_url" in r for r in duels)
    measures = scans(programme.cost_midpoints(spark, root), "policy_measures")
    assert measures and not any("realite_economique" in r for r in measures)


def test_rank_filters_run_before_the_shuffle(spark, root):
    assert "WindowGroupLimit" in plan(first_round.latest_leaders(spark, root))
    assert "WindowGroupLimit" in plan(runoff.duel_summary(spark, root))


@pytest.mark.parametrize("job", [runoff.duel_summary, runoff.latest_duel_summary])
def test_duel_summaries_read_the_lines_once(spark, root, job):
    assert len([line for line in scans(job(spark, root), "runoff_polls") if "score" in line]) == 1


@pytest.mark.parametrize("job", [first_round.weighted_average, first_round.latest_leaders,
                                 first_round.top_candidates_trend, runoff.latest_duel_summary,
                                 programme.measure_cards, audits.poll_quality_report])
def test_sql_only_jobs_stay_in_the_jvm(spark, root, job):
    text = plan(job(spark, root))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_cleaning_never_sorts_all_rows_for_deduplication(spark, root):
    text = plan(first_round.weighted_average(spark, root))
    assert "SortAggregate" not in text


@pytest.mark.parametrize("job", [audits.poll_quality_report, audits.late_delivery_report,
                                 audits.redelivery_report, runoff.runoff_pair_check,
                                 runoff.duel_list, programme.measure_cards,
                                 programme.programme_candidate_list])
def test_audits_aggregate_by_hash(spark, root, job):
    """A string maximum may be sort-based, but only over rows a hash
    aggregate has already reduced: below every SortAggregate the next
    aggregate or scan is a HashAggregate."""
    lines = plan(job(spark, root)).split("\n")
    for i, line in enumerate(lines):
        if "SortAggregate" in line and "partial_" in line:
            below = next(x for x in lines[i + 1:] if "HashAggregate" in x or "FileScan" in x)
            assert "HashAggregate" in below
