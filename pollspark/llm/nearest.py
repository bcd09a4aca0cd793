"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of sign flips and a fast Hadamard
transform) turns a unit vector; the signed axis nearest to it hashes it. The
axes of two rotations together name a cell. Queries look into the cells that fit
them best, a share of all cells that falls with the cube root of the number of
rows: the more rows, the nearer the neighbours and the likelier they share a
good cell. Candidates are ranked by their exact distance. The few queries whose
cells hold too few candidates are compared with all vectors.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollspark.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLES = 8
SHARE = 1 / 16            # of a table's cells that a query looks into among SHARE_ROWS rows
SHARE_ROWS = 2_000
CELLS = 1 << 14           # cells of a table, about
PLACES = 1 << 30          # cells are numbered by their place on this scale
GROUP_VALUES = 2_000_000  # vector components that one group compares, about


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Rows turned by the pseudo-rotation of a table, padded to a power of two."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), size))
    x[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        x = x * flip
        step = 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            step *= 2
        x /= np.sqrt(size)
    return x


def fits(vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """How well each row fits the signed axes of a table's two rotations. Long
    vectors use only some axes of the second."""
    turned = [rotate(vectors, 2 * table), rotate(vectors, 2 * table + 1)]
    size = turned[0].shape[1]
    turned[1] = turned[1][:, :max(1, min(size, CELLS // (4 * size)))]
    return tuple(np.concatenate([x, -x], 1) for x in turned)


def units(batch: pa.RecordBatch):
    """(row numbers, unit vectors) for each length of vector in a batch."""
    lists = batch.column("vector")
    first, flat = np.asarray(lists.offsets), np.asarray(lists.values)
    sizes = np.diff(first)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        vectors = flat[first[rows][:, None] + np.arange(size)].astype(np.float64)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def placed(tables: int):
    """Rows (table, place, vec_id, vector): every vector's cell in each table."""
    def run(batches):
        for batch in batches:
            for rows, vectors in units(batch):
                taken = batch.take(pa.array(rows))
                for table in range(tables):
                    one, two = fits(vectors, table)
                    cell = one.argmax(1) * two.shape[1] + two.argmax(1)
                    place = cell * (PLACES // (one.shape[1] * two.shape[1]))
                    yield pa.record_batch([pa.array(np.full(len(rows), table, np.int32)), pa.array(place.astype(np.int32)),
                                           taken.column("vec_id"), taken.column("vector")],
                                          ["table", "place", "vec_id", "vector"])
    return run


def probed(tables: int, share: float, chunk: int = 256):
    """Rows (table, block, places, vec_id, vector): the cells that each query
    looks into, a row for each block of cells."""
    def run(batches):
        for batch in batches:
            for every, vectors in units(batch):
                known, blocks = (batch.column(c)[int(every[0])].as_py() for c in ("known", "blocks"))
                part = share * (SHARE_ROWS / known) ** (1 / 3)
                for start in range(0, len(every), chunk):
                    rows = every[start:start + chunk]
                    for table in range(tables):
                        one, two = fits(vectors[start:start + chunk], table)
                        fit = (one[:, :, None] + two[:, None, :]).reshape(len(rows), -1)
                        count = min(fit.shape[1], int(np.ceil(part * fit.shape[1])))
                        best = np.sort(np.argpartition(-fit, count - 1, 1)[:, :count], 1) * (PLACES // fit.shape[1])
                        block = best * blocks // PLACES
                        new = np.ones(best.shape, bool)
                        new[:, 1:] = block[:, 1:] != block[:, :-1]
                        starts = np.flatnonzero(new)
                        places = pa.ListArray.from_arrays(pa.array(np.append(starts, best.size).astype(np.int32)),
                                                          pa.array(best.ravel().astype(np.int32)))
                        taken = batch.take(pa.array(rows[starts // count]))
                        yield pa.record_batch([pa.array(np.full(len(starts), table, np.int32)),
                                               pa.array(block.ravel()[starts].astype(np.int64)), places,
                                               taken.column("vec_id"), taken.column("vector")],
                                              ["table", "block", "places", "vec_id", "vector"])
    return run


def rows_at(sorted_places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Numbers of the rows whose place is wanted."""
    first, end = (np.searchsorted(sorted_places, wanted, side) for side in ("left", "right"))
    count = end - first
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def best_in_group(k: int):
    """The k index rows nearest to each query of a group, ties by id, among those
    in the query's places, or among all if it names none."""
    def run(group: pa.Table) -> pa.Table:
        asks = np.asarray(group["is_query"])
        ids = group["vec_id"].to_numpy()
        lists = group["vector"].combine_chunks()
        vectors = np.asarray(lists.flatten(), np.float64).reshape(-1, len(lists[0]))
        order = np.flatnonzero(~asks)
        place = group["place"].take(pa.array(order)).to_numpy()
        by_place = np.argsort(place, kind="stable")
        order, place = order[by_place], place[by_place]
        index, members = vectors[order], ids[order]
        repeated = len(np.unique(members)) < len(members)
        out = [[], [], []]
        for query, vector, places in zip(ids[asks], vectors[asks], group["places"].filter(group["is_query"])):
            rows = rows_at(place, places.values.to_numpy()) if places.is_valid else np.arange(len(place))
            rows = rows[members[rows] != query]
            near, who = np.sqrt(((index[rows] - vector) ** 2).sum(1)), members[rows]
            if repeated:                             # an id counts once, with its nearest vector
                order = np.lexsort((near, who))
                first = order[np.unique(who[order], return_index=True)[1]]
                near, who = near[first], who[first]
            if len(near) > k:
                few = near <= np.partition(near, k - 1)[k - 1]
                near, who = near[few], who[few]
            order = np.lexsort((who, near))[:k]
            for store, values in zip(out, (np.full(len(order), query), who[order], near[order])):
                store.append(values)
        values = [np.concatenate(x) if x else np.zeros(0) for x in out]
        return pa.table([pa.array(values[0].astype(np.int64)), pa.array(values[1].astype(np.int64)),
                         pa.array(values[2].astype(np.float64))], ["query_id", "vec_id", "score"])
    return run


def usable(vector: Column) -> Column:
    """Not null or zero, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``asked`` the ``k`` nearest of
    the ``rows`` in its places. A block with many rows or many queries is split
    into groups in which each part of the rows meets each part of the queries."""
    key = ["table", "size", "block"]
    rows, asked = (df.withColumn("size", F.size("vector")) for df in (rows, asked))
    parts = F.ceil(F.count("*") * F.first("size") / GROUP_VALUES)
    # Written, so that Spark knows how small it is and needn't shuffle the rows for it.
    groups = stored(rows.groupBy(*key).agg(parts.alias("row_parts"))
                    .join(asked.groupBy(*key).agg(parts.alias("query_parts")), key), "vector-groups")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = [*key, "row_part", "query_part", "vec_id", "vector", "place", "places", "is_query"]
    members = (rows.join(groups, key).withColumn("row_part", own("row_parts"))
               .withColumn("query_part", every("query_parts"))
               .withColumn("places", F.lit(None).cast("array<int>")).withColumn("is_query", F.lit(False)))
    sent = (asked.join(groups, key).withColumn("query_part", own("query_parts"))
            .withColumn("row_part", every("row_parts"))
            .withColumn("place", F.lit(None).cast("int")).withColumn("is_query", F.lit(True)))
    found = (members.select(columns).union(sent.select(columns)).groupBy(*key, "row_part", "query_part")
             .applyInArrow(best_in_group(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES,
                       share: float = SHARE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each
    query, by Euclidean distance on the given vectors, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no
    part; nor does a row with the query's own id. Vectors meet only others of
    their length. A repeated id counts once, with its nearest vector. More
    ``tables`` and a larger ``share`` of cells find more of the true neighbours
    and cost more. A query that finds fewer than ``k`` rows this way is compared
    with every row, so it gets fewer only where there are no more.
    """
    chosen = lambda df: df.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    kind = index.schema[vector].dataType.simpleString()
    rows = stored(chosen(index).mapInArrow(placed(tables), f"table int, place int, vec_id long, vector {kind}"),
                  "vector-cells")
    lengths = stored(rows.where("table = 0").groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("known"))
                     .withColumn("blocks", F.ceil(F.col("known") * F.col("length") / GROUP_VALUES)), "vector-lengths")
    sized = lambda df: df.join(lengths, F.size("vector") == F.col("length"))
    asked = sized(chosen(queries)).select("vec_id", "vector", "known", "blocks").mapInArrow(
        probed(tables, share), f"table int, block long, places array<int>, vec_id long, vector {kind}")
    in_blocks = sized(rows).withColumn("block", F.floor(F.col("place") * F.col("blocks") / PLACES)).select(
        *rows.columns, "block")
    found = stored(search(in_blocks, stored(asked, "vector-queries"), k), "neighbours")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = stored(chosen(queries).join(full, "vec_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    # The first table holds every row once.
    one_block = lambda df: df.withColumn("block", F.lit(0).cast("long"))
    every = one_block(rows.where("table = 0"))
    asked = one_block(short.withColumn("table", F.lit(0)).withColumn("places", F.lit(None).cast("array<int>")))
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(
        search(every, asked, k))
