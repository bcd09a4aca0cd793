"""Hard negatives: near misses of other labels, for contrastive training.

Anchors that point the same way share one list of candidates, sorted by the
highest score that any of them can reach: a candidate's length times the
cosine of its angle to the cluster's centre, less the widest angle of a
member. Each anchor walks that list until nothing further on can enter its
result, so the result is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollspark.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 19          # vector components of the candidates that one task holds, about
ANCHORS = 4096           # anchors that meet such a block in one task, about
MEMBERS = 64             # anchors that share a list, about
STEP = 256               # candidates that an anchor walks at first; each step doubles the walk


def clusters(unit: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each cluster: the rows nearest to each of some of them."""
    leaders = unit[::MEMBERS]
    nearest = (unit @ leaders.T).argmax(1)
    rows = [np.flatnonzero(nearest == i) for i in range(len(leaders))]
    return [part for own in rows if len(own) for part in np.array_split(own, -(-len(own) // (2 * MEMBERS)))]


def walk(anchors: np.ndarray, vectors: np.ndarray, enough: Callable, take: Callable) -> None:
    """Call ``take(anchor, candidates, scores)`` for each anchor with the
    candidates that it walked before ``enough(anchor, candidates, scores,
    limit)`` held; ``limit`` is above all scores further on."""
    length, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(anchors, axis=1)
    unit = anchors / np.maximum(reach, 1e-300)[:, None]
    whole = max(length.max(), reach.max()) >= 1 << 26        # beyond, products need integer arithmetic
    exact = (lambda x: x.astype(np.int64)) if whole else (lambda x: x)
    for members in clusters(unit):
        centre = unit[members].mean(0)
        centre /= max(np.linalg.norm(centre), 1e-300)
        angle = lambda cosine: np.arccos(np.clip(cosine, -1, 1))
        width = angle(unit[members] @ centre).max() + 1e-6
        bound = length * np.cos(np.maximum(0, angle(vectors @ centre / np.maximum(length, 1e-300)) - width))
        order = np.argsort(-bound, kind="stable")
        bound = bound[order]
        scores = np.empty((len(members), len(order)), np.int64)
        active, done, upto = np.arange(len(members)), 0, STEP
        while len(active):
            upto = min(upto, len(order))
            scores[active, done:upto] = exact(anchors[members[active]]) @ exact(vectors[order[done:upto]]).T
            going = []
            for i in active:
                anchor, seen = members[i], scores[i, :upto]
                further = bound[upto] * reach[anchor] if upto < len(order) else 0.0
                limit = further + abs(further) * 1e-6 + 1
                if upto == len(order) or enough(anchor, order[:upto], seen, limit):
                    take(anchor, order[:upto], seen)
                else:
                    going.append(i)
            active, done, upto = np.array(going, np.int64), upto, 2 * upto


def matrix(lists: pa.ChunkedArray, scale: float) -> np.ndarray:
    lists = lists.combine_chunks()
    return np.floor(np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1) * scale)


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, ties to the smaller id."""
    if len(scores) > count:
        few = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
        return few[np.lexsort((ids[few], -scores[few]))[:count]]
    return np.lexsort((ids, -scores))


def search(scale: float, choose: Callable):
    """For a group of anchors and candidates: ``choose`` gives what to ask of
    an anchor's walk and how to write its result."""
    def run(group: pa.Table) -> pa.Table:
        asks = group["is_anchor"].to_numpy()
        label = group["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        ids, vectors = group["id"].to_numpy(), matrix(group["vector"], scale)
        out = []
        if asks.any() and not asks.all():
            anchors, others = group.filter(pa.array(asks)), np.flatnonzero(~asks)
            enough, take = choose(anchors, label[asks], ids[others], label[others], out)
            walk(vectors[asks], vectors[others], enough, take)
        rows = np.array(out, np.int64).reshape(-1, 5)
        return pa.table([pa.array(rows[:, i]) for i in range(5)], FOUND)
    return run


FOUND = ["anchor_id", "positive_id", "positive_score", "id", "score"]


def positives(count: int):
    """The best candidates of the anchor's own label."""
    def choose(anchors, own, ids, labels, out):
        anchor_ids = anchors["id"].to_numpy()

        def same(anchor, seen):
            return (labels[seen] == own[anchor]) & (ids[seen] != anchor_ids[anchor])

        def enough(anchor, seen, scores, limit):
            return np.count_nonzero(same(anchor, seen) & (scores >= limit)) >= count

        def take(anchor, seen, scores):
            fits = same(anchor, seen)
            who, score = ids[seen[fits]], scores[fits]
            out.extend((anchor_ids[anchor], 0, 0, who[i], score[i]) for i in best(who, score, count))
        return enough, take
    return choose


def negatives(count: int, low: int, high: int):
    """For each of the anchor's positives, the best candidates of other labels
    whose score lies between two percentages of the positive's."""
    def choose(anchors, own, ids, labels, out):
        anchor_ids, pairs = anchors["id"].to_numpy(), anchors["positives"].to_pylist()

        def fitting(anchor, seen, scores):
            other = labels[seen] != own[anchor]
            for p in pairs[anchor]:
                yield p, other & (100 * scores >= low * p["score"]) & (100 * scores <= high * p["score"])

        def enough(anchor, seen, scores, limit):
            return all(100 * limit < low * p["score"] or np.count_nonzero(fits & (scores >= limit)) >= count
                       for p, fits in fitting(anchor, seen, scores))

        def take(anchor, seen, scores):
            for p, fits in fitting(anchor, seen, scores):
                who, score = ids[seen[fits]], scores[fits]
                out.extend((anchor_ids[anchor], p["id"], p["score"], who[i], score[i])
                           for i in best(who, score, count))
        return enough, take
    return choose


def usable(vector: Column, scale: float) -> Column:
    """Every component a finite number, and short enough for whole scores."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    square = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False)) & (square * scale ** 2 < 2.0 ** 56)


def hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10, low: int = 30,
                   high: int = 90, scale: float = 256, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for the rows that the condition ``anchors`` holds for.

    A score is the inner product of two vectors whose components x were made
    whole as floor(scale * x); the highest come first, ties by smaller id. An
    anchor's positives are its ``n_positives`` best rows with its label. For
    each of them, its negatives are the ``n_negatives`` best rows of other
    labels that score from ``low`` to ``high`` percent of the positive.

    Rows take no part if the id, label or vector is null, if the vector is
    empty or holds a null or non-finite component, or if it is so long that
    percentages of its scores could exceed a long (2**28 / scale). Vectors meet only others of their length. Of rows that
    repeat an id, the one with the smallest label and vector counts.

    Each block of candidates meets all anchors, in groups of bounded size
    dealt by id, so neither a common label nor a dense region fills a task.
    """
    chosen = (vectors.where(anchors.isNotNull() & F.col(key).isNotNull() & F.col(label).isNotNull()
                            & usable(F.col(vector), scale))
              .groupBy(F.col(key).cast("long").alias("id"))
              .agg(F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"),
                                  anchors.alias("is_anchor"))).alias("row")))
    rows = stored(chosen.select("id", F.col("row.label").cast("string").alias("label"), "row.vector",
                                F.size("row.vector").alias("size"), "row.is_anchor"), "labelled-vectors")
    components, asked = rows.agg(F.sum("size"), F.count_if("is_anchor")).first()
    blocks, batches = -(-(components or 1) // BLOCK), -(-max(1, asked) // ANCHORS)

    def met(asking: DataFrame, run) -> DataFrame:
        """What the anchors find in each block."""
        none = F.lit(None).cast("array<struct<id: long, score: long>>")
        place = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        columns = ["size", "id", "label", "vector"]
        index = (rows.select(*columns, F.lit(False).alias("is_anchor"), none.alias("positives"),
                             place(blocks, 1).alias("block")).withColumn("batch", every(batches)))
        ask = (asking.select(*columns, F.lit(True).alias("is_anchor"), F.col("positives"),
                             place(batches, 2).alias("batch")).withColumn("block", every(blocks)))
        return (index.unionByName(ask).groupBy("size", "block", "batch")
                .applyInArrow(run, ", ".join(f"{c} long" for c in FOUND)))

    asking = rows.where("is_anchor").withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>"))
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    own = (met(asking, search(scale, positives(n_positives))).withColumn("_rank", F.row_number().over(first))
           .where(F.col("_rank") <= n_positives).groupBy("anchor_id")
           .agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    asking = stored(rows.where("is_anchor").join(own.withColumnRenamed("anchor_id", "id"), "id"), "anchors")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (met(asking, search(scale, negatives(n_negatives, low, high)))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
