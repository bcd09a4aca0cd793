"""Sharding, spelling variants and hard negatives against plain Python on
small made-up rows."""

import math
import os
import random
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollspark.llm.negatives import hard_negatives
from pollspark.llm.sharding import shard_rows, write_shards


@pytest.fixture(scope="module")
def rows(spark):
    """Many keys, one key that holds a third of the rows, and rows without one."""
    keys = list(range(900)) + [7] * 450 + [None] * 5
    return spark.createDataFrame([(k, "clash", i) for i, k in enumerate(keys)],
                                 "doc_id long, shard string, _first long").repartition(5)


def test_slots_are_gapless_and_keys_stay_together(rows, tmp_path):
    placed = shard_rows(rows, 6)
    got, of_key = placed.collect(), defaultdict(set)
    slots = defaultdict(list)
    for r in got:
        slots[r.place.shard].append(r.place.slot)
        of_key[r.doc_id].add(r.place.shard)
    assert len(got) == 1355 and {r.shard for r in got} == {"clash"}
    assert sorted(slots) == list(range(6)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_key.values())
    assert max(Counter(next(iter(s)) for s in of_key.values()).values()) < 1.4 * len(of_key) / 6
    write_shards(placed.drop("shard"), str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 6


def test_a_further_shard_takes_rows_only_into_itself(spark, rows):
    at = {n: {r.doc_id: r.place for r in shard_rows(rows, n).collect()} for n in (1, 2, 7, 8)}
    for n in (1, 7):
        for key, place in at[n].items():
            assert place.grown_shard == at[n + 1][key].shard in (place.shard, n)
    moved = sum(at[7][k].shard != at[8][k].shard for k in at[7])
    assert 0.5 / 8 < moved / len(at[7]) < 1.5 / 8
    assert shard_rows(rows.where("false")).count() == 0
    with pytest.raises(ValueError):
        shard_rows(rows, 0)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force_negatives(rows):
    """(anchor, positive, rank, negative, scores) of rows (id, label, vector)."""
    score = lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for top, positive in [(-s, i) for s, i, other in ranked if other == label][:5]:
            found = [(i, -s) for s, i, other in ranked if other != label and 30 * top <= -100 * s <= 90 * top]
            for rank, (i, s) in enumerate(found[:10], 1):
                yield anchor, positive, rank, i, top, s


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_negatives_equal_brute_force(spark, size):
    """Vectors around a few centres, one label on a third of them and more,
    with ties, repeated rows, and rows that take no part."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(4, 12))
    rows = [(i, "common" if i % 3 else f"l{i % 5}", (size * (centres[i % 4] + 0.7 * draw.normal(size=12))).tolist())
            for i in range(700)]
    rows[41:44] = [(i, "common", rows[40][2]) for i in (41, 42, 43)]
    rows += [(700, "common", [1.0, 2.0]), (701, "other", [1.0, 1.0]), (710, "other", [0.0] * 12)]
    odd = [(None, "common", [1.0] * 12), (720, None, [1.0] * 12), (730, "common", None), (740, "common", []),
           (750, "common", [math.nan] * 12), (760, "common", [math.inf] * 12), (770, "common", [None] + [1.0] * 11)]
    vectors = spark.createDataFrame([r + ("clash",) for r in rows + odd + rows[:30]],
                                    "vec_id long, label string, embedding array<double>, score string")
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force_negatives(rows))
    assert hard_negatives(vectors.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0
