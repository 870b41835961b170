"""Near-duplicate documents by the exact Jaccard similarity of their shingles.

Seen as a sparse matrix of documents by n-grams, the overlaps of all pairs are
the product of the matrix with its transpose. It is taken in blocks of
columns. The first block has each document's first n-grams in one order common
to all, as many as any similar document must share one of; products there give
the pairs and their overlap so far. Pairs whose sizes ask for more than the
columns left could add are discarded. The rest is multiplied out.

Large groups of near copies are joined beforehand, each document to a few
others of its columns, and only pairs between different groups are then looked
for: so a group of n near copies takes about n products and not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.components import components
from logwarden.llm.filters import with_ids
from logwarden.llm.storage import small_batches, stored
from logwarden.llm.textbytes import chunks, mix, shingles, words

SHINGLE = 5
PERCENT = 75
# N-grams that many documents share come last in the common order, as they
# would pair everything: up to so many of them (1 MB), seen so often in 1 MB of text.
COMMON, COMMON_SEEN = 1 << 17, 3
# Columns of each document, about, whose leader it is compared with in a turn.
LEADERS = 8


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of column 1's texts."""
    for chunk in chunks(batch.column(1)):
        hashes, bounds = shingles(words(chunk), SHINGLE)
        for k in range(chunk.rows):
            own = np.sort(hashes[bounds[k]:bounds[k + 1]])
            yield chunk.first + k, own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _ordered(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A set in the common order: by hash, the common n-grams last."""
    if not len(common):
        return own
    last = common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own
    return np.concatenate([own[~last], own[last]])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the n-grams that most documents share, at most COMMON."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), 1 << 20):
                hashes, _ = shingles(words(chunk), SHINGLE)
                found, n = np.unique(hashes, return_counts=True)
                often = n >= COMMON_SEEN
                yield pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["hash", "n"])

    top = (docs.select("doc_id", "text").mapInArrow(counted, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "hash").limit(COMMON).toArrow())
    return np.sort(top["hash"].to_numpy().view(np.uint64))


def _first_columns(docs: DataFrame, common) -> DataFrame:
    """(column, doc_id, n) for each document's first n-grams, enough to meet
    every similar document. Of equal sets, a task reports one."""
    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            out, of, n = [np.zeros(0, np.uint64)], [], []
            for row, own in _sets(batch):
                key = int(np.bitwise_xor.reduce(mix(own))) ^ len(own) if len(own) else 0
                if not len(own) or key in seen:
                    continue
                seen.add(key)
                out.append(_ordered(own, common.value)[:len(own) - -(-PERCENT * len(own) // 100) + 1])
                of.append(ids[row])
                n.append(len(own))
            each = [len(x) for x in out[1:]]
            yield pa.record_batch([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.repeat(np.array(of, np.int64), each)),
                                   pa.array(np.repeat(np.array(n, np.int32), each))], ["column", "doc_id", "n"])

    return docs.mapInArrow(columns, "column long, doc_id long, n int")


def similar(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose sets' overlap is at least PERCENT of their union."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([own.tobytes() for _, own in _sets(batch)], pa.binary())
            yield pa.record_batch([batch.column(0), sets], ["id", "set"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(with_ids(docs, "doc_id", ids).mapInArrow(packed, "id long, set binary"), "shingle-sets")

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                overlap = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * overlap >= PERCENT * (len(both) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(multiplied, "a long, b long"))


def between_groups(columns: DataFrame) -> DataFrame:
    """The columns (column, doc_id, n, component) that documents of several
    groups have. Those of one group need no products."""
    column = Window.partitionBy("column")
    return stored(columns.withColumns({"least": F.min("component").over(column), "most": F.max("component").over(column)})
                  .where("least < most").select("column", "doc_id", "n", "component"), "shared-columns")


def products(shared: DataFrame) -> float:
    """How many pairs of documents of different groups the columns hold."""
    each = (shared.groupBy("column", "component").agg(F.count("*").cast("double").alias("n"))
            .groupBy("column").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within")))
    return each.select(F.coalesce(F.sum((F.col("n") * F.col("n") - F.col("within")) / 2), F.lit(0.0))).first()[0]


def leader_pairs(shared: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of documents with the leader of some of their columns. Each
    column has a leader of its own, so that none has a large group to itself."""
    order = F.xxhash64("column", "doc_id", F.lit(turn))
    leader = shared.groupBy("column").agg(F.min(F.struct(
        order, F.col("doc_id").alias("a"), F.col("n").alias("of"), F.col("component").alias("group"))).alias("x"))
    first = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1
    some = F.pmod(F.xxhash64("doc_id", "column", F.lit(turn)), F.greatest(F.lit(1), F.floor(first / LEADERS))) == 0
    return (shared.where(some).join(leader.select("column", "x.a", "x.of", "x.group"), "column")
            .where(f"component != group and 100 * least(n, of) >= {PERCENT} * greatest(n, of)")
            .select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct())


def sizes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and a hash of the whole set (null if it is empty)."""
    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own for _, own in _sets(batch)]
            keys = [int((mix(own) * np.uint64(len(own) * 2 + 1)).sum(dtype=np.uint64).view(np.int64)) if len(own) else None
                    for own in sets]
            yield pa.record_batch([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.int64())],
                                  ["doc_id", "n_shingles", "set"])

    return docs.mapInArrow(sized, "doc_id long, n_shingles long, set long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by
    links) of every document (doc_id, text) with an id.

    Two documents link when the distinct runs of five words that both have are
    75 percent or more of those that either has. A text with fewer words has
    its whole sequence as one run; a null text or one without words has none
    and links with nothing. Repeated rows of one document are one.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    every = stored(sizes(docs).distinct(), "set-sizes")
    # Documents with equal sets: each linked to the first.
    copies = every.where("set is not null").join(
        every.groupBy("set").agg(F.min("doc_id").alias("a"), F.count("*").alias("of")).where("of > 1"), "set")
    copies = copies.select("a", F.col("doc_id").alias("b"))

    column = Window.partitionBy("column")
    met = (_first_columns(docs, common)
           .withColumns({"least": F.min("doc_id").over(column), "most": F.max("doc_id").over(column)})
           .where("least < most").select("column", "doc_id", "n"))
    copy = copies.where("a != b").select(F.col("b").alias("doc_id"), "a")
    met = met.join(copy, "doc_id", "left").select("column", F.coalesce("a", "doc_id").alias("doc_id"), "n").distinct()
    known = stored(copies, "copies")
    shared = between_groups(met.withColumn("component", F.col("doc_id")))
    # Turns go on while a quarter of the leaders' pairs are links, and all pairs
    # would be more than the columns' rows. What they leave is multiplied below.
    turn, useful = 0, True
    while useful and products(shared) > shared.count():
        pairs = stored(leader_pairs(shared, turn), "leader-pairs")
        links = stored(similar(docs, pairs), "leader-links")
        known = known.union(links)
        groups = stored(components(known), "groups").withColumnRenamed("id", "doc_id")
        shared = between_groups(shared.drop("component").join(groups, "doc_id", "left")
                                .withColumn("component", F.coalesce("component", "doc_id")))
        turn, useful = turn + 1, 4 * links.count() > pairs.count()

    x, y = (shared.select("column", *(F.col(c).alias(c + side) for c in ("doc_id", "n", "component"))) for side in "xy")
    rest = F.greatest(*(F.floor(F.col(n) - (F.col(n) - F.ceil(F.col(n) * PERCENT / 100) + 1)) for n in ("nx", "ny")))
    pairs = (x.join(y, "column")
             .where(f"doc_idx < doc_idy and componentx != componenty and 100 * least(nx, ny) >= {PERCENT} * greatest(nx, ny)")
             .groupBy(F.col("doc_idx").alias("a"), F.col("doc_idy").alias("b"), "nx", "ny").agg(F.count("*").alias("so_far"))
             .where((F.col("so_far") + rest) * (100 + PERCENT) >= PERCENT * (F.col("nx") + F.col("ny"))).select("a", "b"))
    more = stored(similar(docs, stored(pairs, "overlapping-pairs")), "more-links")
    found = components(known.union(more))
    return (every.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
