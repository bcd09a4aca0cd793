"""Large tables are dealt to tasks by lines, with the same rows and order. All
rows are made up for the test."""

import datetime as dt

import pytest

from pollspark.operators import deliveries
from pollspark.operators.deliveries import line_tasks, prepare_runoff
from pollspark.schemas import RUNOFF_RAW


@pytest.fixture
def lines(spark):
    def line(i, name, at):
        return ("C-1", None, None, None, "Inst", None, f"P{i}-D1", "A vs B", "A", "54", 900.0, None, None, name, i, at)

    first, later = dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2)
    rows = [line(i, "a.csv", first) for i in range(40)] * 2 + [line(i, "b.csv", later) for i in range(0, 40, 3)]
    return spark.createDataFrame(rows, RUNOFF_RAW)


def test_current_lines_are_dealt_by_their_number(spark, lines, monkeypatch):
    assert line_tasks(lines) is None             # small tables are left to Spark
    monkeypatch.setattr(deliveries, "LINES_PER_TASK", 4)
    tasks = line_tasks(lines)
    assert tasks == 94 // 4 + 1
    dealt = prepare_runoff(lines, tasks=tasks)
    assert dealt.rdd.getNumPartitions() == tasks
    assert sorted(dealt.collect()) == sorted(prepare_runoff(lines).collect()) and dealt.count() == 40
