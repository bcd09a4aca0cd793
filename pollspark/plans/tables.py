"""Current typed tables built straight from the source folder.

Jobs name the columns they use so that only those are read and carried
through the de-duplication; ``None`` keeps every column.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pollspark.session import shared_folder
from pollspark.operators.deliveries import (distinct_measures, line_tasks, prepare_first_round,
                                            prepare_runoff)
from pollspark.sources.tables import read_table


def first_round(spark: SparkSession, root: str, columns: Sequence[str] | None = None, *,
                keep_raw_size: bool = False) -> DataFrame:
    """The current typed first-round table of the folder ``root``."""
    raw = read_table(spark, root, "first_round_polls")
    return prepare_first_round(raw, read_table(spark, root, "candidate_aliases"), columns,
                               keep_raw_size=keep_raw_size, tasks=line_tasks(raw) if columns is None else None)


def runoff(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current typed runoff table of the folder ``root``."""
    raw = read_table(spark, root, "runoff_polls")
    return prepare_runoff(raw, columns, tasks=line_tasks(raw) if columns is None else None)


def measures(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The policy-measure catalogue with exact repeats removed."""
    return distinct_measures(read_table(spark, root, "policy_measures"), columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back from there."""
    path = f"{shared_folder(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
