"""Quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollspark.llm.expressions import SPACE, let, repeated_run_words, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of the languages a corpus is expected to hold.
STOP_WORDS = {
    "en": "the be to of and that have with is are was for on at by from this it in a an as not or",
    "fr": "le la les de des du et en un une que qui dans pour pas sur au avec est par ce il",
    "de": "der die das und ist in den von zu mit sich des auf für nicht ein eine als auch dem im",
    "es": "el la los las de del y en un una que por con para no se es su al lo como",
}


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; a missing bound is open.
    Texts of under ``from_words`` words, too short to judge by it, pass too."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


# Bounds in the range that published corpus filters use for web text.
RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeats_itself", "repeat_ratio", high=0.20),
    Rule("word_length", "mean_word_chars", low=2, high=14),
    Rule("symbols", "symbol_ratio", high=0.5),
    Rule("no_function_words", "stop_ratio", low=0.02, from_words=40),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
)


def ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measures(text: Column, stop_words: Sequence[str]) -> Column:
    """Counts of one text as a struct; each is taken over the whole text."""
    text = F.coalesce(text, F.lit(""))
    stop = sorted(set(stop_words))

    def of_words(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            F.size(F.filter(ws, lambda w: F.lower(w).isin(stop))).cast("long").alias("n_stop_words"),
            repeated_run_words(ws, 5).alias("n_repeat_words"))

    def of_lines(ls: Column) -> Column:
        return F.struct(F.size(ls).cast("long").alias("n_lines"),
                        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"))

    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return F.struct(
        F.octet_length(text).alias("n_bytes"), F.length(text).alias("n_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(words(text), of_words).alias("w"), let(lines, of_lines).alias("l"))


def quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES,
                  stop_words: dict[str, str] = STOP_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts of each text, the
    ratios the rules use, ``failed`` (names of the broken rules) and ``kept``.

    The rules become one array expression of a single projection: no shuffle,
    no user function, each text read once. A null or blank text has zero words
    and fails the length rule. A text in a script that no language of
    ``stop_words`` uses has no ``stop_ratio`` and isn't judged by it. A column already named ``quality`` is replaced.
    """
    listed = [w for line in stop_words.values() for w in line.split()]

    def judge(m: Column) -> Column:
        w, lines = m["w"], m["l"]
        values = {
            "n_words": w["n_words"],
            "repeat_ratio": ratio(w["n_repeat_words"], w["n_words"]),
            "mean_word_chars": ratio(w["word_chars"], w["n_words"]),
            "symbol_ratio": ratio(m["n_symbols"], w["n_words"]),
            # The listed languages are written in Latin letters, of about one byte each.
            "stop_ratio": F.when(m["n_bytes"] < 1.5 * m["n_chars"], ratio(w["n_stop_words"], w["n_words"])),
            "dup_line_ratio": ratio(lines["n_dup_lines"], lines["n_lines"]),
        }

        def broken(rule: Rule) -> Column:
            tests = [values[rule.measure] < rule.low] if rule.low is not None else []
            tests += [values[rule.measure] > rule.high] if rule.high is not None else []
            return F.when((w["n_words"] >= rule.from_words)
                          & reduce(lambda a, b: a | b, tests, F.lit(False)), F.lit(rule.name))

        failed = F.array_compact(F.array(*[broken(r) for r in rules]))
        return F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"), lines["n_dup_lines"].alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            *[v.cast("double").alias(k) for k, v in values.items() if k != "n_words"],
            failed.alias("failed"), (F.size(failed) == 0).alias("kept"))

    return docs.withColumn("quality", let(measures(F.col(text), listed), judge))
