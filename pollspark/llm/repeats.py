"""Removing long passages that occur more than once in a corpus.

A passage of ``length`` words is hashed only where its position modulo a
period lies in a difference cover: for any two positions there is a common
shift that brings both onto the cover. So two equal passages always share an
aligned anchor, and a quarter of the positions is enough to find them all.
Around anchors that repeat, the full passages are hashed and compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pollspark.llm.hashing import mix, pieces, runs, split_words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Differences of these residues give every residue modulo the period.
PERIOD = 21
COVER = (0, 1, 6, 8, 18)

KEY, LIST = "_text_key", "_repeated"
ROWS = f"{KEY} long, hash long, route long, known boolean"


def positions(words) -> np.ndarray:
    """Each word's position in its own text."""
    return np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.count())


def anchors(words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hashes by position, and which positions have one."""
    hashes, whole = runs(words, length - PERIOD + 1)
    on_cover = np.isin(np.arange(PERIOD), COVER)[positions(words) % PERIOD]
    return hashes, whole & on_cover


def near_anchor(repeated: np.ndarray) -> np.ndarray:
    """Positions where a passage starts that holds a repeated anchor."""
    n = len(repeated)
    total = np.concatenate([[0], np.cumsum(repeated)])
    here = np.arange(n)
    return total[np.minimum(here + PERIOD, n)] > total[here]


def hash_rows(keys: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows to be compared across tasks. A hash found twice here is known to
    repeat: one of its rows goes where all of that hash meet, and the others
    need no company and are spread out, so a very common passage doesn't send
    a row per document to one task."""
    order = np.argsort(hashes, kind="stable")
    keys, hashes = keys[order], hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    group = np.cumsum(fresh) - 1
    known = np.bincount(group, minlength=1)[group] > 1 if len(group) else np.zeros(0, bool)
    again = np.zeros(len(hashes), bool)            # same text and hash: one row says it all
    again[1:] = ~fresh[1:] & (keys[1:] == keys[:-1])
    route = np.where(fresh, hashes, mix(keys.view(np.uint64)).view(np.int64))
    keep = fresh | ~again
    return pa.record_batch([keys[keep], hashes[keep], route[keep], known[keep]],
                           [KEY, "hash", "route", "known"])


def repeated_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, those whose hash is known to repeat or has a
    neighbour; the last row of a batch waits for the next."""
    names = [KEY, "hash"]
    held = None
    before = None
    for batch in batches:
        keys, hashes, known = (batch.column(c).to_numpy(zero_copy_only=False)
                               for c in (KEY, "hash", "known"))
        if held is not None:
            keys, hashes, known = (np.concatenate(x) for x in zip(held, (keys, hashes, known)))
        if not len(hashes):
            continue
        hit = known.copy()
        same = hashes[1:] == hashes[:-1]
        hit[1:] |= same
        hit[:-1] |= same
        if before is not None and before == hashes[0]:
            hit[0] = True
        last = len(hashes) - 1
        yield pa.record_batch([keys[:last][hit[:last]], hashes[:last][hit[:last]]], names)
        before = hashes[last - 1] if last else before
        held = keys[last:], hashes[last:], known[last:] | hit[last:]
    if held is not None and held[2][0]:
        yield pa.record_batch([held[0], held[1]], names)


def repeated(rows: DataFrame) -> DataFrame:
    """For each text, the array of its hashes that occur again anywhere."""
    return (rows.repartition("route").sortWithinPartitions("hash")
            .mapInArrow(repeated_rows, f"{KEY} long, hash long")
            .groupBy(KEY).agg(F.collect_set("hash").alias(LIST)))


def flags(words, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which positions have a hash in their own text's list."""
    out = np.zeros(len(hashes), bool)
    offsets = np.asarray(lists.offsets)
    values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    for i in np.flatnonzero(np.diff(offsets)):
        a, b = words.first[i], words.first[i + 1]
        out[a:b] = np.isin(hashes[a:b], values[offsets[i]:offsets[i + 1]])
    return out


def kept_words(texts: pa.Array, words, gone: np.ndarray) -> pa.Array:
    """Each text's words that stay, joined by one space."""
    out = []
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        found = (text or b"").split()              # for bytes: ASCII white space only
        lost = gone[words.first[i]:words.first[i + 1]]
        out.append(b" ".join(compress(found, ~lost) if lost.any() else found))
    return pa.array(out, pa.binary()).cast(pa.string())


def remove_repeats(docs: DataFrame, length: int = 35, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``repeats``: n_words, n_removed and kept
    (the words left, joined by one space).

    A word goes when it lies in a run of ``length`` words that also starts
    anywhere else in the table, the same text included; all occurrences go.
    Words are runs of characters other than ASCII white space, compared as
    they are. A null, empty or short text keeps all its words; rows with the
    same text get the same result. A column named ``repeats`` is replaced.

    The text itself is shuffled once, by its hash, and meets both lists of
    repeated hashes there.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be over {PERIOD}")
    columns = [c for c in docs.columns if c != "repeats"]

    def hashed(column: str, choose):
        """Rows for the positions that ``choose(words, batch)`` names."""
        def run(batches):
            for batch in batches:
                for part in pieces(batch, column):
                    words = split_words(part.column(column))
                    hashes, there = choose(words, part)
                    keys = np.repeat(part.column(KEY).to_numpy(), words.count())
                    yield hash_rows(keys[there], hashes[there].view(np.int64))
        return run

    def passages(words, part):
        found, there = anchors(words, length)
        near = near_anchor(there & flags(words, found, part.column(LIST)))
        hashes, whole = runs(words, length)
        return hashes, whole & near

    def cut(batches):
        for batch in batches:
            for part in pieces(batch, text):
                words = split_words(part.column(text))
                hashes, whole = runs(words, length)
                starts = np.flatnonzero(whole & flags(words, hashes, part.column(LIST)))
                change = np.zeros(len(hashes) + 1, np.int64)
                change[starts] += 1
                change[starts + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                result = pa.StructArray.from_arrays(
                    [pa.array(words.count()), pa.array(removed.astype(np.int64)),
                     kept_words(part.column(text), words, gone)], ["n_words", "n_removed", "kept"])
                yield pa.record_batch([part.column(c) for c in columns] + [result], columns + ["repeats"])

    keyed = docs.select(*columns, F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias(KEY))
    first = repeated(keyed.select(KEY, text).mapInArrow(hashed(text, lambda w, _: anchors(w, length)), ROWS))
    second = repeated(keyed.join(first, KEY, "left").mapInArrow(hashed(text, passages), ROWS))
    added = StructType.fromDDL("repeats struct<n_words: long, n_removed: long, kept: string>")
    schema = StructType([docs.schema[c] for c in columns] + added.fields)
    return keyed.join(second, KEY, "left").mapInArrow(cut, schema)
