"""Column expressions on the words and lines of a text, all evaluated by Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body
    uses it (also inside lambdas)."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's runs of characters other than ASCII white space; null: none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words, without building them: white-space runs between words."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(body == "", F.lit(0)).otherwise(F.size(F.split(body, SPACES))).cast("long")


def repeated_run_words(items: Column, size: int) -> Column:
    """How many words lie in a run of ``size`` words that occurs more than once
    in the same text. Sorting the hashed runs keeps this n log n for any text."""
    def covered(hashes: Column) -> Column:
        def in_pairs(ordered: Column) -> Column:
            return F.sort_array(F.transform(F.filter(ordered, lambda x, i: (
                F.coalesce(F.get(ordered, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False)))), lambda x: x["i"]))

        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(let(ordered, in_pairs), lambda starts: F.aggregate(
            F.transform(starts, lambda s, i: F.least(
                F.lit(size), F.coalesce(F.get(starts, i + 1), s + size) - s)),
            F.lit(0), lambda total, x: total + x))

    def of_hashes(hs: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(hs) - size),
                           lambda i: F.xxhash64(*[F.get(hs, i + k) for k in range(size)]))
        return F.when(F.size(hs) <= size, F.lit(0)).otherwise(let(runs, lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))))

    return let(F.transform(items, lambda w: F.xxhash64(w)), of_hashes).cast("long")
