"""Exact search for the vectors with the largest inner products.

The index holds the vectors in blocks. A component is a posting, its size the
impact. Postings are taken score at a time: the segment with the largest
quantised impacts first, for all queries and vectors of a block at once. What
is still to come can't add more than the product of two lengths, so each
vector has a lower and an upper bound. As soon as few vectors can still be
among the best of a block, the others being ruled out by proof, those few are
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.storage import stored

# Vectors and queries to a block; their scores take 32 MB.
VECTORS, QUERIES = 8192, 1024
# Segments by impact, as shares of the largest; a posting is quantised to this part of it.
SEGMENTS = (0.35, 0.1, 0.0)
QUANTUM = 1 / 64
# Scored exactly without another segment, for each result asked for.
FEW = 20


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query number, vector id and score of each query's k best vectors, apart
    from the one with its own id. Scores are integers; ties go to smaller ids."""
    quantum = max(1, int(np.abs(vectors).max(initial=0) * QUANTUM))
    impact = np.abs(vectors) // quantum
    left = vectors.astype(np.float32)
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    scores = np.zeros((len(queries), len(vectors)), np.float32)
    scores[own[:, None] == ids] = -np.inf
    open_, found = np.arange(len(queries)), []
    above = np.inf
    for share in SEGMENTS:
        low = share * impact.max(initial=0)
        segment = np.where((impact >= low) & (impact < above), np.sign(vectors) * (impact * quantum + quantum // 2), 0).astype(np.float32)
        above = low
        left -= segment
        scores += queries[open_].astype(np.float32) @ segment.T
        # Rounding of single precision is far below this part of the lengths.
        slack = np.sqrt((left.astype(np.float64) ** 2).sum(1)) + 1e-4 * np.sqrt((vectors.astype(np.float64) ** 2).sum(1)) + 1e-3
        rest = (lengths[open_][:, None] * slack).astype(np.float32)
        if k < len(vectors):
            bar = np.partition(scores - rest, len(vectors) - k, axis=1)[:, len(vectors) - k]
        else:
            bar = np.full(len(open_), -np.inf, np.float32)
        possible = (scores + rest >= bar[:, None]) & np.isfinite(scores)
        done = (possible.sum(1) <= FEW * k) if share else np.ones(len(open_), bool)
        q, v = np.nonzero(possible & done[:, None])
        found.append((open_[q], v))
        open_, scores = open_[~done], scores[~done]
        if not len(open_):
            break
    q, v = (np.concatenate(x) for x in zip(*found, strict=True))
    exact = np.concatenate([(queries[q[a:a + 65536]] * vectors[v[a:a + 65536]]).sum(1) for a in range(0, len(q), 65536)] or [np.zeros(0, np.int64)])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[keep], ids[v[keep]], exact[keep]


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of (id, vector) packed into blocks of about ``size`` vectors of one length."""
    count = -(-max(1, rows.count()) // size)

    def packed(block: pa.Table) -> pa.Table:
        ids, first = np.unique(block["id"].to_numpy(), return_index=True)
        matrix = np.array(block["vector"].take(pa.array(first)).to_pylist(), np.int64)
        return pa.table({"width": block["width"][:1], "block": block["block"][:1], "ids": pa.array([ids.tobytes()], pa.binary()),
                         "matrix": pa.array([_small(matrix)], pa.binary())})

    return (rows.withColumns({"width": F.size("vector"), "block": F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")})
            .groupBy("width", "block").applyInArrow(packed, "width int, block int, ids binary, matrix binary"))


def _small(matrix: np.ndarray) -> bytes:
    most = np.abs(matrix).max(initial=0)
    return matrix.astype("<i2" if most < 1 << 15 else "<i4" if most < 1 << 31 else "<i8").tobytes()


def _matrix(packed: bytes, n: int, width: int) -> np.ndarray:
    return np.frombuffer(packed, f"<i{len(packed) // (n * width)}" if n * width else "<i8").reshape(n, width).astype(np.int64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the
    largest inner products: query_id, rank (from 1), key and score.

    Components count as floor(scale * x), and ties go to smaller ids. Rows with
    a null id or vector, or a null or infinite component, take no part, and
    vectors of different lengths aren't compared. Of rows with one id, one
    counts. Fewer than ``k`` others give fewer rows.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & whole)
            .withColumn("_query", F.coalesce(is_query, F.lit(False)))
            .select(F.col(key).cast("long").alias("id"), "_query",
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
    index = stored(_blocks(rows.select("id", "vector"), VECTORS), "vector-blocks")
    asked = stored(_blocks(rows.where("_query").select("id", "vector"), QUERIES), "query-blocks")
    # Each block of queries goes to every block of vectors of its length.
    sent = asked.drop("block").join(index.groupBy("width").agg(F.collect_set("block").alias("blocks")), "width").select(
        "width", F.explode("blocks").alias("block"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, own, queries, ids, matrix in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own, ids = np.frombuffer(own, np.int64), np.frombuffer(ids, np.int64)
                q, v, score = search_block(_matrix(queries, len(own), width), own, _matrix(matrix, len(ids), width), ids, k)
                yield pa.record_batch([pa.array(own[q]), pa.array(v), pa.array(score)], ["query_id", key, "score"])

    best = (sent.join(index, ["width", "block"]).select("width", "query_ids", "queries", "ids", "matrix")
            .repartition(F.xxhash64("ids", "query_ids")).mapInArrow(searched, f"query_id long, {key} long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
