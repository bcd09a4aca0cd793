"""Exact similarity join of documents on their sets of word shingles.

Prefix filtering: put the shingles of all documents in one order; two sets
similar enough must share one among the first fifth of each. Rare shingles
come first in that order, so shared boilerplate brings few documents together.
The same must hold in any other order, so pairs must also share one in the
prefixes of further orders before their texts are fetched and compared.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollspark.llm.components import components
from pollspark.llm.hashing import mix, pieces, runs, split_words
from pollspark.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = 5            # words of a shingle
PERCENT = 80         # least intersection, in percent of the union
ORDERS = (1, 2)      # seeds of the further token orders
CELLS = 1 << 25      # bytes of the table that tells how frequent a shingle is
RANGES = 4096        # tasks can count so many parts of it apart
MARKS = 1 << 26      # bits that mark the texts to compare


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and where each
    text's begin. Texts under five words have one shingle, the whole text."""
    words = split_words(texts, lower=True)
    count = words.count()
    text = np.repeat(np.arange(len(count)), count)
    hashes, whole = runs(words, WORDS)
    found, owner = [hashes[whole]], [text[whole]]
    for size in range(1, WORDS):
        short = np.flatnonzero(count == size)
        found.append(mix(runs(words, size)[0][words.first[short]], seed=size))
        owner.append(short)
    hashes, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(count) + 1))


def set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit number per set, the same for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles, 5), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def least_overlap(size):
    """Shingles that any similar set must share with one of this size."""
    return -(-PERCENT * size // 100)


def profile(shingles: np.ndarray) -> bytes:
    """One bit per hash range, whether the set has an odd number of shingles
    there. Two sets differ in at least as many shingles as bits."""
    bits = max(6, (2 * len(shingles)).bit_length())
    count = np.bincount((mix(shingles, 7) >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits((count & 1).astype(np.uint8)).tobytes()


def may_be_similar(a: bytes, b: bytes, sizes: int) -> bool:
    x, y = (np.frombuffer(v, np.uint8) for v in (a, b))
    if len(x) != len(y):
        bins = 8 * min(len(x), len(y))
        x, y = (np.packbits(np.unpackbits(v).reshape(bins, -1).sum(1).astype(np.uint8) & 1) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum()) * (100 + PERCENT) <= (100 - PERCENT) * sizes


def addresses(batches):
    """Where the shingles of all texts fall in the frequency table, cut into its
    ranges. An address has 32 bits; the range tells the first 12, and the next 4
    are apart from the rest, since in sorted order they compress well."""
    def rows(held):
        found = np.sort(np.concatenate(held))
        ends = np.searchsorted(found, np.arange(RANGES + 1, dtype=np.uint64) << np.uint64(20))
        ranges = np.flatnonzero(np.diff(ends))
        high, low = (found >> 16 & 15).astype(np.uint8), found.astype(np.uint16)
        cut = lambda x: pa.array([x[ends[i]:ends[i + 1]].tobytes() for i in ranges], pa.binary())
        return pa.record_batch([pa.array(ranges), cut(high), cut(low)], ["range", "high", "low"])

    held, size = [], 0
    for batch in batches:
        for part in pieces(batch, "text"):
            held.append((mix(shingle_sets(part.column("text"))[0], 9) >> np.uint64(32)).astype(np.uint32))
            size += len(held[-1])
            if size >= 1 << 22:
                yield rows(held)
                held, size = [], 0
    if size:
        yield rows(held)


def levels(batches):
    """For each range, how often its most frequent address occurs in each cell,
    as a power of two. Rows come sorted by range."""
    def summary(number, counts):
        most = counts.reshape(CELLS // RANGES, -1).max(1)
        return pa.record_batch([pa.array([number]), pa.array(
            [zlib.compress(np.frexp(most)[1].astype(np.uint8).tobytes(), 1)], pa.binary())], ["range", "levels"])

    current, counts = None, None
    for batch in batches:
        for number, high, low in zip(*(batch.column(c).to_pylist() for c in ("range", "high", "low"))):
            if number != current:
                if current is not None:
                    yield summary(current, counts)
                current, counts = number, np.zeros(1 << 20, np.uint16)
            at, times = np.unique(np.frombuffer(high, np.uint8).astype(np.uint32) << 16 | np.frombuffer(low, np.uint16),
                                  return_counts=True)
            counts[at] = np.minimum(counts[at] + times, 65535)
    if current is not None:
        yield summary(current, counts)


def frequencies(keyed: DataFrame) -> np.ndarray:
    """The frequency table: CELLS bytes, however many texts are counted. All
    shingles of all texts count; where several share a cell, the most frequent
    decides. The table only settles an order, so that costs time, not links."""
    counted = (keyed.select("text").mapInArrow(addresses, "range long, high binary, low binary")
               .repartition("range").sortWithinPartitions("range").mapInArrow(levels, "range long, levels binary"))
    table = np.zeros(CELLS, np.uint8)
    for number, packed in counted.collect():
        own = np.frombuffer(zlib.decompress(packed), np.uint8)
        table[number * len(own):(number + 1) * len(own)] = own
    return table


def in_order(table: np.ndarray, shingles: np.ndarray, owner: np.ndarray, order: int = 0) -> np.ndarray:
    """Positions of all shingles, each text's in an order of all shingles: rare
    ones first, equally frequent ones by hash."""
    level = table[(mix(shingles, 9) >> np.uint64(39)).astype(np.int64)]
    return np.lexsort((mix(shingles, order * 1000) if order else shingles, level, owner))


def describe(table):
    """A row per text: identity of its set, size, profile, and the tokens in its
    prefix under each further order, cut to 16 bits."""
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                shingles, first = shingle_sets(part.column("text"))
                size = np.diff(first)
                owner = np.repeat(np.arange(len(size)), size)
                keep = np.arange(len(shingles)) - first[owner] <= (size - least_overlap(size))[owner]
                upto = np.concatenate([[0], np.cumsum(keep)])[first]
                short = (mix(shingles, 11) >> np.uint64(48)).astype(np.uint16)
                tokens = [short[in_order(table.value, shingles, owner, o)[keep]] for o in ORDERS]
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("text_key"), pa.array(set_ids(shingles, first)), pa.array(size),
                     pa.array([profile(shingles[a:b]) for a, b in zip(first[:-1], first[1:])], pa.binary()),
                     pa.array([b"".join(t[a:b].tobytes() for t in tokens) for a, b in zip(upto[:-1], upto[1:])],
                              pa.binary())],
                    ["doc_id", "text_key", "set", "size", "profile", "tokens"])
    return run


def prefixes(table):
    """Rows (shingle, set, size, rank) for the start of each set in the main
    order. Equal sets of a slice give one."""
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "text"):
                shingles, first = shingle_sets(part.column("text"))
                size = np.diff(first)
                owner = np.repeat(np.arange(len(size)), size)
                order = in_order(table.value, shingles, owner)
                rank = np.arange(len(shingles)) - first[owner]
                ids = set_ids(shingles, first)
                chosen = np.zeros(len(ids), bool)
                chosen[np.unique(ids, return_index=True)[1]] = True
                keep = (rank <= (size - least_overlap(size))[owner]) & chosen[owner]
                yield pa.record_batch(
                    [shingles[order][keep].view(np.int64), ids[owner[keep]], size[owner[keep]].astype(np.int32),
                     rank[keep].astype(np.int32)], ["shingle", "set", "size", "rank"])
    return run


def with_leader(batches):
    """Of rows sorted by shingle, each set that isn't the first with its
    shingle, beside the first. Copies of a text from several slices repeat
    their rows; one of each stays."""
    lead = last = None
    for batch in batches:
        columns = [batch.column(c).to_numpy() for c in ("shingle", "set", "size", "rank")]
        if not len(columns[0]):
            continue
        shingle, member = columns[:2]
        again = np.zeros(len(shingle), bool)
        again[0] = last == (shingle[0], member[0])
        again[1:] = (shingle[1:] == shingle[:-1]) & (member[1:] == member[:-1])
        last = shingle[-1], member[-1]
        columns = [c[~again] for c in columns]
        if lead is not None:
            columns = [np.concatenate([[x], c]) for x, c in zip(lead, columns)]
        fresh = np.ones(len(columns[0]), bool)
        fresh[1:] = columns[0][1:] != columns[0][:-1]
        start = np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))
        leads = [c[start] for c in columns]
        keep = columns[1] != leads[1]
        lead = [x[-1] for x in leads]
        yield pa.record_batch([c[keep] for c in columns + leads[1:]],
                              ["shingle", "set", "size", "rank", "lead", "lead_size", "lead_rank"])


def fits(size: str, other_size: str, rank: str, other_rank: str) -> Column:
    """Whether two sets can be similar enough if they share nothing before a
    common shingle at these ranks."""
    left = F.least(F.col(size) - F.col(rank), F.col(other_size) - F.col(other_rank))
    return left * (100 + PERCENT) >= (F.col(size) + F.col(other_size)) * PERCENT


def share_tokens(a: bytes, b: bytes) -> bool:
    """Whether two sets share a prefix token under every further order."""
    x, y = (np.frombuffer(v, np.uint16).reshape(len(ORDERS), -1) for v in (a, b))
    return all(np.isin(own, other).any() for own, other in zip(x, y))


def close(batches):
    for batch in batches:
        a, b, x, y = (batch.column(c).to_pylist() for c in ("profile_a", "profile_b", "tokens_a", "tokens_b"))
        sizes = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()).tolist()
        keep = pa.array([may_be_similar(*p[:3]) and share_tokens(*p[3:]) for p in zip(a, b, sizes, x, y)], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("a", "b", "doc_a", "doc_b")],
                                         ["a", "b", "doc_a", "doc_b"]).filter(keep)


def full_sets(batches):
    for batch in batches:
        for part in pieces(batch, "text"):
            shingles, first = shingle_sets(part.column("text"))
            yield pa.record_batch(
                [part.column("set"), pa.array([shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])],
                                              pa.binary())], ["set", "shingles"])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share enough shingles."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def compare(batches):
    for batch in batches:
        x, y = (batch.column(c).to_pylist() for c in ("shingles_a", "shingles_b"))
        keep = pa.array([similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                         for a, b in zip(x, y)], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(keep)


def only_marked(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``keyed`` without most of the texts that aren't wanted, so that a join
    needn't move them. The marks are one bit per hash, at most 8 MB however
    many texts are wanted; a full map lets all texts through."""
    place = lambda key: F.pmod(key, F.lit(MARKS)) + 1
    marks = (wanted.select(place(F.xxhash64("k", "id")).alias("at"))
             .groupBy(F.bitmap_bucket_number("at").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")))
    return (keyed.withColumn("at", place(F.xxhash64("text_key", "doc_id")))
            .join(F.broadcast(marks), (F.bitmap_bucket_number("at") == F.col("bucket")) & F.expr(
                "conv(hex(substring(bits, cast(bitmap_bit_position(at) div 8 + 1 as int), 1)), 16, 10)"
                " & shiftleft(1, cast(bitmap_bit_position(at) % 8 as int)) != 0"))
            .drop("at", "bucket", "bits"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, text_key, first) for every row of
    ``docs``; ``text_key`` is a hash of the text, and ``first`` marks the
    document that stands for its group.

    A text's set holds its distinct runs of five words, A-Z lower-cased; with
    fewer words, the whole text as one. Two documents are linked when their
    sets share at least 80% of their union; component_id is the smallest id
    reachable by links, its own included. A null or blank text has no shingles
    and is linked with nothing. Repeated rows and ids are allowed.

    Equal sets count as one from the start. A first round compares the sets
    with a shingle in common to one of them only, the one with fewest rare
    shingles: among edited copies that is the original, and the group is
    joined at once. A second round compares what shares a shingle
    but is still apart. So no pair of a group of copies is listed twice, and
    no link between different texts is lost.
    """
    source = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keyed = source.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    table = docs.sparkSession.sparkContext.broadcast(frequencies(keyed))
    scanned = stored(keyed.mapInArrow(describe(table), "doc_id long, text_key long, set long, size long, "
                                                       "profile binary, tokens binary"), "sets")
    ranked = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    sets = stored(scanned.where("size > 0").groupBy("set").agg(
        F.min(ranked).alias("doc"), F.min("size").alias("size"),
        F.first("profile").alias("profile"), F.first("tokens").alias("tokens")), "distinct-sets")
    rows = keyed.mapInArrow(prefixes(table), "shingle long, set long, size int, rank int")
    shared = stored(rows.repartition("shingle").sortWithinPartitions("shingle", "rank", "set")
                    .mapInArrow(with_leader, "shingle long, set long, size int, rank int, "
                                             "lead long, lead_size int, lead_rank int"), "shared-shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        """The similar ones of pairs (a, b)."""
        side = lambda x: sets.select(F.col("set").alias(x), F.struct("doc.doc_id", "doc.text_key").alias(f"doc_{x}"),
                                     *[F.col(c).alias(f"{c}_{x}") for c in ("size", "profile", "tokens")])
        likely = stored(pairs.distinct().join(side("a"), "a").join(side("b"), "b").mapInArrow(
            close, "a long, b long, doc_a struct<doc_id: long, text_key: long>, "
                   "doc_b struct<doc_id: long, text_key: long>"), "likely-pairs")
        wanted = (likely.select(F.col("a").alias("set"), "doc_a.*")
                  .union(likely.select("b", "doc_b.*")).distinct()
                  .withColumnRenamed("doc_id", "id").withColumnRenamed("text_key", "k"))
        texts = (only_marked(keyed, wanted)
                 .join(wanted, (F.col("text_key") == F.col("k")) & F.col("doc_id").eqNullSafe(F.col("id"))))
        whole = stored(texts.select("set", "text").mapInArrow(full_sets, "set long, shingles binary")
                       .dropDuplicates(["set"]), "full-sets")
        side = lambda x: whole.select(F.col("set").alias(x), F.col("shingles").alias(f"shingles_{x}"))
        return stored(likely.select("a", "b").join(side("a"), "a").join(side("b"), "b")
                      .mapInArrow(compare, "a long, b long"), "similar-pairs")

    first = linked(shared.where(fits("size", "lead_size", "rank", "lead_rank"))
                   .select(F.col("lead").alias("a"), F.col("set").alias("b")))
    second = linked(still_apart(shared, components(first)))
    label = components(first.union(second))
    grouped = (sets.select("set", "doc").join(label, sets["set"] == label["node"], "left")
               .select("set", "doc", F.coalesce("label", "set").alias("group")))
    firsts = grouped.groupBy("group").agg(F.min("doc").alias("first"))
    first_of = stored(grouped.join(firsts, "group").select(F.col("set").alias("_set"), "first"), "first-documents")
    # Texts without words belong to no set; a key of their own spreads them.
    own = F.when(F.col("size") > 0, F.col("set")).otherwise(F.xxhash64("doc_id", "text_key"))
    named = scanned.select("doc_id", "text_key", "size", own.alias("set"))
    alone = F.col("size") == 0
    return (named.join(first_of, (named["set"] == first_of["_set"]) & ~alone, "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"), "text_key",
                    (alone | (F.col("first") == ranked)).alias("first")))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with
    the smallest id. Texts without shingles all stay; of rows that repeat both
    id and text, one does."""
    kept = (near_duplicates(docs, key, text).where("first")
            .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    row = Window.partitionBy("_id", "_key").orderBy(F.lit(0))
    keyed = docs.withColumn("_text_key", F.xxhash64(F.coalesce(text, F.lit(""))))
    return (keyed.join(kept, (F.col("_text_key") == F.col("_key")) & F.col(key).eqNullSafe(F.col("_id")))
            .withColumn("_row", F.row_number().over(row)).where("_row = 1").select(*docs.columns))


def still_apart(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs with a shingle in common whose sets aren't in one component yet.

    One side leaves out the largest component of each shingle, so a group of
    copies meets only the strangers among it. Of shingles found in the same
    sets, as those of a shared passage are, the first in the main order is
    enough: it allows every pair that a later one does."""
    members = shared.select("shingle", "set", "size", "rank").union(
        shared.select("shingle", "lead", "lead_size", "lead_rank").distinct())
    members = (members.join(labels, members["set"] == labels["node"], "left")
               .select("shingle", "set", "size", "rank", F.coalesce("label", "set").alias("label")))
    both = [F.xxhash64("set"), F.xxhash64("set", F.lit(1))]
    largest = (members.groupBy("shingle", "label")
               .agg(F.count("*").alias("count"), F.min("rank").alias("rank"),
                    *[F.bit_xor(h).alias(f"sets{i}") for i, h in enumerate(both)])
               .groupBy("shingle")
               .agg(F.max(F.struct("count", "label"))["label"].alias("largest"), F.count("*").alias("labels"),
                    F.sum("count").alias("n"), F.min("rank").alias("rank"),
                    *[F.bit_xor(f"sets{i}").alias(f"sets{i}") for i in range(2)])
               .where("labels > 1").groupBy("n", "sets0", "sets1")
               .agg(F.min(F.struct("rank", "shingle", "largest")).alias("first"))
               .select("first.shingle", "first.largest"))
    mixed = stored(members.join(largest, "shingle"), "still-apart")
    one = mixed.where("label != largest").drop("largest")
    other = mixed.select("shingle", F.col("set").alias("set_b"), F.col("size").alias("size_b"),
                         F.col("rank").alias("rank_b"), F.col("label").alias("label_b"), "largest")
    return (one.join(other, "shingle")
            .where((F.col("label") != F.col("label_b"))
                   & ((F.col("label_b") == F.col("largest")) | (F.col("set") < F.col("set_b"))))
            .where(fits("size", "size_b", "rank", "rank_b"))
            .select(F.least("set", "set_b").alias("a"), F.greatest("set", "set_b").alias("b")))
