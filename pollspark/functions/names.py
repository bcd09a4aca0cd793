"""Candidate names: canonical names from the alias table and spelling folds."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Task-side code is shipped with the job itself, so executors need only
# NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def add_canonical_name(df: DataFrame, aliases: DataFrame, name: str = "candidat",
                       out: str = "candidat_normalise") -> DataFrame:
    """Add ``out``: the canonical name when ``name`` equals an alias exactly
    (case, blanks and Unicode form matter), else ``name``; NULL stays NULL.

    The alias table is a small dimension (one row per published spelling).
    No broadcast hint is given: Spark broadcasts it when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise falls back to
    a shuffled join, so a large alias table still works.
    """
    lookup = aliases.select(F.col("alias").alias("_alias"),
                            F.col("candidat_normalise").alias("_canonical"))
    joined = df.join(lookup, df[name] == lookup["_alias"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_canonical"), F.col(name)))
            .drop("_alias", "_canonical"))


def _fold_text(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Spelling fold: NFC normalisation, outer white space removed, lower case.

    Spark has no Unicode normalisation function, so this runs as a vectorised
    pandas UDF; callers apply it to distinct names only.
    """
    return names.map(_fold_text)
