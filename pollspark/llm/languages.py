"""Language identification of whole texts, with spans of mixed languages.

The script of a word narrows the languages it may be in; letter groups score
it in each; and the best path through a text's words, with a penalty for each
change of language, labels its spans.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollspark.llm.hashing import mix, pieces, split_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURE_BITS = 16        # size of the table of letter groups
SAMPLE = 1000            # labelled documents per language that a model learns from
SWITCH = 12.0            # cost of a change of language, in nats
BARRED = -50.0           # score of a word in a language that doesn't use its script

# First UTF-8 byte of the letters of each script (from, to).
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCB)],
    "greek": [(0xCE, 0xCF)],
    "cyrillic": [(0xD0, 0xD4)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDC)],
    "indic": [(0xE0, 0xE0)],
    "other": [(0xD5, 0xD5), (0xDD, 0xDF), (0xE1, 0xE2), (0xEF, 0xF4)],
    "east_asian": [(0xE3, 0xED)],
}


@dataclass
class Model:
    """Log-probabilities of letter groups per language, and which languages use
    which script."""

    names: list[str]
    scores: np.ndarray       # feature x language
    scripts: np.ndarray      # script x language, bool


def script_of_bytes() -> np.ndarray:
    """Script number of a first byte; the last number means no letter."""
    table = np.full(256, len(SCRIPTS), np.int8)
    for number, ranges in enumerate(SCRIPTS.values()):
        for low, high in ranges:
            table[low:high + 1] = number
    return table


def letter_groups(texts: pa.Array):
    """Words of the texts, and for each byte of a word the feature of the three
    bytes that end there (word starts and ends count as a byte)."""
    words = split_words(texts, lower=True)
    n = len(words.hashes)
    length = words.end - words.start + 1                        # and the end mark
    word = np.repeat(np.arange(n), length)
    first = np.cumsum(length) - length
    inside = np.arange(len(word)) - first[word]
    at = words.start[word] + inside
    data = np.append(words.data, 0).astype(np.uint64)
    byte = np.where(inside == length[word] - 1, 32, data[np.minimum(at, len(words.data))])
    back1 = np.where(inside >= 1, data[at - 1], 32)
    back2 = np.where(inside >= 2, data[at - 2], 32 * (inside == 1))
    group = (byte | (back1 << np.uint64(8)) | (back2.astype(np.uint64) << np.uint64(16))).astype(np.uint64)
    feature = (mix(group) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    kind = script_of_bytes()[words.data] if len(words.data) else np.zeros(0, np.int8)
    letters = np.minimum.reduceat(kind, words.start) if n else np.zeros(0, np.int8)
    if n:                     # a reduction runs on to the next word over white space, which has no letter
        foreign = np.where((kind > 0) & (kind < len(SCRIPTS)), kind, 0)
        letters = np.maximum(letters, np.maximum.reduceat(foreign, words.start))
    return words, feature, first, letters


def learn(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
          sample: int = SAMPLE) -> Model:
    """A model from at most ``sample`` documents of each language, chosen by a
    hash of their key. Rows without text or language are left out; without any
    left, the model knows no language."""
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    keyed = usable.select(F.col(language).alias("lang"), F.col(key).alias("key"), F.xxhash64(key).alias("hash"))
    # Only hashes low enough to be chosen are ranked: about twice the sample, however many texts a language has.
    low = F.col("hash") / 2.0 ** 64 + 0.5 <= (2 * sample + 100) / F.col("texts")
    texts = keyed.groupBy("lang").agg(F.count("*").alias("texts"))      # a row per language
    pick = Window.partitionBy("lang").orderBy("hash", "key")
    keys = [r[0] for r in keyed.join(F.broadcast(texts), "lang").where(low)
            .withColumn("n", F.row_number().over(pick)).where(F.col("n") <= sample).select("key").distinct().collect()]
    features, scripts = 1 << FEATURE_BITS, len(SCRIPTS)

    def count(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                words, feature, _, letters = letter_groups(part.column("text"))
                names, number = np.unique(np.array(part.column("lang").to_pylist(), object), return_inverse=True)
                of_word = np.repeat(number, words.count())
                cell = np.concatenate([of_word[np.repeat(np.arange(len(of_word)), words.end - words.start + 1)]
                                       * (features + scripts + 1) + feature,
                                       of_word * (features + scripts + 1) + features + letters])
                cell, times = np.unique(cell, return_counts=True)
                yield pa.record_batch(
                    [pa.array(names[cell // (features + scripts + 1)], pa.string()),
                     pa.array(cell % (features + scripts + 1)), pa.array(times)], ["lang", "feature", "n"])

    # The table has one row per language and feature, however many texts there are.
    counted = (usable.where(F.col(key).isin(keys)).select(F.col(text).alias("text"), F.col(language).alias("lang"))
               .mapInArrow(count, "lang string, feature long, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    if counted.empty:
        return Model([], np.zeros((features, 0), np.float32), np.zeros((scripts, 0), bool))
    names = sorted(counted["lang"].unique())
    table = np.zeros((features + scripts + 1, len(names)))
    table[counted["feature"], np.searchsorted(names, counted["lang"])] = counted["n"]
    letters, used = table[:features], table[features:features + scripts]
    scores = np.log((letters + 0.5) / (letters.sum(0) + 0.5 * features))
    scores -= scores.mean(1, keepdims=True)
    return Model(names, scores.astype(np.float32), used >= 0.01 * np.maximum(used.sum(0), 1))


def word_scores(model: Model, feature, first, letters) -> np.ndarray:
    scores = np.add.reduceat(model.scores[feature], first, axis=0)
    allowed = np.vstack([model.scripts, np.ones(len(model.names), bool)])
    allowed[~allowed.any(1)] = True                  # a script no language uses tells nothing
    scores[letters == len(SCRIPTS)] = 0              # neither does a word without letters
    return np.where(allowed[letters], scores, BARRED)


def best_paths(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word on the best path through its text. All texts
    advance together, a word at a time, the longest ones last."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    start, count = first[:-1][order], count[order]
    labels = np.zeros(len(scores), np.int16)
    came = np.zeros(len(scores), np.int16)           # the best language before each word
    moved = np.zeros(scores.shape, bool)             # whether changing from it was better
    value = np.zeros((len(order), scores.shape[1]), np.float64)
    active = len(count) - np.searchsorted(count[::-1], np.arange(count[0] + 1 if len(count) else 1), side="right")
    for step in range(count[0] if len(count) else 0):
        n = active[step]
        at, now = start[:n] + step, value[:n]
        if step:
            best = now.argmax(1)
            floor = now[np.arange(n), best][:, None] - switch
            came[at], moved[at] = best, now < floor
            np.maximum(now, floor, out=now)
        now += scores[at]
    last = value.argmax(1)
    for step in range((count[0] if len(count) else 0) - 1, -1, -1):
        n = active[step]
        at = start[:n] + step
        labels[at] = last[:n]
        last[:n] = np.where(moved[at, last[:n]], came[at], last[:n])
    return labels


def identify(docs: DataFrame, model: Model, text: str = "text", switch: float = SWITCH) -> DataFrame:
    """``docs`` with a struct column ``language``: name, score (share of the
    letters' words that the name's spans hold, 0 to 1) and spans (first word,
    word after the last, language).

    The language with most words wins, ties by name. A text that is null or
    has no letter is ``und`` with score 0, and so is every text if the model
    learned no language. A text with a letter always gets a learned language,
    whatever its script. A column named ``language`` is
    replaced.
    """
    columns = [c for c in docs.columns if c != "language"]
    names = np.array(model.names, object)
    added = StructType.fromDDL("language struct<name: string, score: double, "
                               "spans: array<struct<start: int, end: int, language: string>>>").fields

    if not model.names:
        none = F.struct(F.lit("und").alias("name"), F.lit(0.0).alias("score"), F.array().alias("spans"))
        return docs.select(*columns, none.cast(added[0].dataType).alias("language"))

    def run(batches):
        for batch in batches:
            for part in pieces(batch, text):
                words, feature, first, letters = letter_groups(part.column(text))
                count, n = words.count(), len(words.hashes)
                doc = np.repeat(np.arange(len(count)), count)
                labels = (best_paths(word_scores(model, feature, first, letters), words.first, switch)
                          if n else np.zeros(0, np.int16))
                weight = (letters < len(SCRIPTS)).astype(float)
                lettered = np.bincount(doc, weights=weight, minlength=len(count)) > 0
                weight[~lettered[doc]] = 1           # only letters of no listed script: all words count
                votes = np.bincount(doc * len(names) + labels, weights=weight,
                                    minlength=len(count) * len(names)).reshape(len(count), -1)
                total, best = votes.sum(1), votes.argmax(1)
                known = np.array([any(map(str.isalpha, t or "")) for t in part.column(text).to_pylist()], bool)
                known &= total > 0
                score = np.where(known, votes.max(1) / np.maximum(total, 1), 0.0)
                new = np.ones(n, bool)
                new[1:] = (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1])
                begin = np.flatnonzero(new)
                end = np.append(begin[1:], n)
                spans = pa.StructArray.from_arrays(
                    [pa.array((x - words.first[doc[begin]]).astype(np.int32)) for x in (begin, end)]
                    + [pa.array(names[labels[begin]], pa.string())], ["start", "end", "language"])
                offsets = np.searchsorted(doc[begin], np.arange(len(count) + 1)).astype(np.int32)
                result = pa.StructArray.from_arrays(
                    [pa.array(np.where(known, names[best], "und"), pa.string()), pa.array(score),
                     pa.ListArray.from_arrays(offsets, spans)], ["name", "score", "spans"])
                yield pa.record_batch([part.column(c) for c in columns] + [result], columns + ["language"])

    return docs.select(*columns).mapInArrow(run, StructType([docs.schema[c] for c in columns] + added))
