"""Hard negatives for training embedding models.

A hard negative of an anchor has another label, yet scores nearly as high as
one of the anchor's positives. Candidates are stored in blocks along a Hilbert
curve, so that a block holds vectors that lie close together, each with a zone
map: the least and greatest value of every dimension. Interval arithmetic over
a zone map gives the lowest and highest score that an anchor can reach in the
block. Only blocks whose scores can fall in one of the anchor's windows are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.storage import stored

# Candidates to a block, anchors to a group, zone maps to a page.
BLOCK, GROUP, PAGE = 4096, 1024, 4096
# Bits of each dimension in a place on the curve.
CURVE_BITS = 4
# Blocks that a group looks at first, to learn how high its results begin.
FIRST_BLOCKS = 8
# Anchors scored at once; with a block's candidates they take 8 MB.
STEP = 256
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max

_BLOCKS = ("anchors boolean, number long, width int, low binary, high binary, ids binary, labels binary, "
           "matrix binary, homes array<long>")


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places of integer points (0 to 2**bits - 1 in each dimension) on the
    Hilbert curve through them, as bytes in curve order (Skilling, 2004)."""
    x = points.T.astype(np.uint32, copy=True)
    for bit in range(bits - 1, 0, -1):
        q, below = np.uint32(1 << bit), np.uint32((1 << bit) - 1)
        for axis in x:
            there = (axis & q) != 0
            swap = np.where(there, np.uint32(0), (x[0] ^ axis) & below)
            x[0] ^= np.where(there, below, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flips = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & np.uint32(1 << bit), np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flips
    planes = [(x >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


class Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray  # a row of integers each

    def packed(self) -> dict[str, bytes]:
        small = next(t for t in ("<i2", "<i4", "<i8") if t == "<i8" or np.abs(self.matrix).max(initial=0) < np.iinfo(t).max)
        return {"ids": self.ids.tobytes(), "labels": self.labels.tobytes(), "matrix": self.matrix.astype(small).tobytes()}

    @classmethod
    def unpacked(cls, row: dict) -> Vectors:
        ids = np.frombuffer(row["ids"], np.int64)
        cells = len(ids) * row["width"]
        matrix = np.frombuffer(row["matrix"], f"<i{len(row['matrix']) // cells}" if cells else "<i8")
        return cls(ids, np.frombuffer(row["labels"], np.int64), matrix.reshape(len(ids), row["width"]).astype(np.int64))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of every row of a with every row of b."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best_in_block(anchors: Vectors, lows: np.ndarray, highs: np.ndarray, block: Vectors, k: int,
                  same_label: bool) -> tuple[np.ndarray, ...]:
    """Anchor number, window number, candidate number, score and rank (from 0)
    of the k best candidates in each window (lows to highs, a row for each anchor)."""
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 5]
    for first in range(0, len(anchors.ids), STEP):
        part = slice(first, first + STEP)
        scores = products(anchors.matrix[part], block.matrix)
        fits = (anchors.labels[part, None] == block.labels) == same_label
        fits &= anchors.ids[part, None] != block.ids
        for window in range(lows.shape[1]):
            inside = fits & (scores >= lows[part, window, None]) & (scores <= highs[part, window, None])
            if len(block.ids) > k:
                bar = np.partition(np.where(inside, scores, LOWEST), len(block.ids) - k, axis=1)[:, -k]
                inside &= scores >= bar[:, None]
            a, c = np.nonzero(inside)
            order = np.lexsort((block.ids[c], -scores[a, c], a))
            a, c = a[order], c[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            a, c, rank = a[rank < k], c[rank < k], rank[rank < k]
            found.append((a + first, np.full(len(a), window), c, scores[a, c], rank))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def score_bounds(matrix: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of each row of ``matrix`` with any
    point between the corners in each row of ``low`` and ``high``."""
    up, down = np.maximum(matrix, 0).astype(np.float64), np.minimum(matrix, 0).astype(np.float64)
    low, high = low.T.astype(np.float64), high.T.astype(np.float64)
    # Rounding is far below this part of the largest terms.
    slack = 1e-9 * (np.abs(matrix).astype(np.float64) @ np.maximum(np.abs(low), np.abs(high)))
    return up @ low + down @ high - slack, up @ high + down @ low + slack


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows of id, label, vector and anchor in curve order, as blocks of
    candidates and groups of anchors. A group knows its anchors' blocks."""
    least, most = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    least, most = float(least or 0), float(most or 0)
    parts = max(1, -(-rows.count() // (8 * BLOCK)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("width").to_numpy()
            keys = np.full(len(lengths), b"", object)
            for width in np.unique(lengths[lengths > 0]):
                at = np.flatnonzero(lengths == width)
                points = batch.column("vector").take(pa.array(at)).flatten().to_numpy().reshape(-1, width)
                share = (points - least) / max(most - least, 1.0)
                keys[at] = [k.tobytes() for k in hilbert_keys((share * (2 ** CURVE_BITS - 1)).round(), CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        made = [0, 0]
        anchors: list[tuple[int, Vectors]] = []

        def row(is_group: bool, some: Vectors, homes: list[int]) -> pa.RecordBatch:
            corner = lambda f, start: f(some.matrix, 0, initial=start).astype(np.int64).tobytes()
            values = {"anchors": is_group, "number": part + made[is_group], "width": some.matrix.shape[1],
                      "low": corner(np.min, HIGHEST), "high": corner(np.max, LOWEST), **some.packed(), "homes": homes}
            made[is_group] += 1
            return pa.RecordBatch.from_pylist([values], schema)

        def group() -> pa.RecordBatch:
            joined = Vectors(*(np.concatenate(x) for x in zip(*(a for _, a in anchors), strict=True)))
            homes = [home for home, _ in anchors]
            anchors.clear()
            return row(True, joined, homes)

        for width, some, asks in _runs(batches):
            if anchors and (anchors[0][1].matrix.shape[1] != width or sum(len(a.ids) for _, a in anchors) + asks.sum() > GROUP):
                yield group()
            # An anchor that is alone beyond GROUP still goes with its block.
            if asks.any():
                anchors.append((part + made[0], Vectors(*(x[asks] for x in some))))
            yield row(False, some, [])
        if anchors:
            yield group()

    schema = pa.schema([("anchors", pa.bool_()), ("number", pa.int64()), ("width", pa.int32()), *(
        (c, pa.binary()) for c in ("low", "high", "ids", "labels", "matrix")), ("homes", pa.list_(pa.int64()))])
    rows = rows.withColumn("width", F.size("vector"))
    along = ["width", "place", "id"]
    return (rows.mapInArrow(placed, "id long, label long, vector array<long>, anchor boolean, width int, place binary")
            .repartitionByRange(parts, *along).sortWithinPartitions(*along).mapInArrow(cut, _BLOCKS))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Vectors, np.ndarray]]:
    """Sorted rows in runs of at most BLOCK vectors of one length."""
    def run(rows: pa.Table) -> tuple[int, Vectors, np.ndarray]:
        width = rows["width"][0].as_py()
        matrix = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), width)
        return width, Vectors(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix), rows["anchor"].to_numpy()

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held is not None else rows
        while len(held):
            widths = held["width"].to_numpy()
            n = min(BLOCK, int(np.searchsorted(widths, widths[0], "right")))
            if n == len(held) and n < BLOCK:
                break  # the run may go on
            yield run(held.slice(0, n))
            held = held.slice(n)
    if held is not None and len(held):
        yield run(held)


def _windows(row: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor's windows, with lows raised to what blocks seen before assure."""
    lows, highs = (np.frombuffer(row[c], np.int64).reshape(n, -1) if row[c] is not None else np.full((n, 1), open_)
                   for c, open_ in (("lows", LOWEST), ("highs", HIGHEST)))
    for seen in row.get("seen") or ():
        lows = np.maximum(lows, np.frombuffer(seen, np.int64).reshape(lows.shape))
    return lows, highs


def _search(groups: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """group, anchor, window (from 1), id, score and rank (from 1) of the k
    best candidates in each window of each anchor."""
    spark = blocks.sparkSession
    tasks = max(1, min(blocks.count(), 8 * spark.sparkContext.defaultParallelism))
    candidates = blocks.select(F.col("number").alias("block"), F.struct("width", "ids", "labels", "matrix").alias("of")).repartition(tasks, "block")
    asked = ["number", "width", "ids", "labels", "matrix", "lows", "highs"]

    def first_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            anchors = Vectors.unpacked(row)
            lows, highs = _windows(row, len(anchors.ids))
            a, window, _, score, rank = best_in_block(anchors, lows, highs, Vectors.unpacked(row["of"]), k, same_label)
            lows = lows.copy()
            lows[a[rank == k - 1], window[rank == k - 1]] = score[rank == k - 1]
            yield pa.RecordBatch.from_pydict({"number": [row["number"]], "seen": [lows.tobytes()]})

    seen = (groups.select(*asked, F.explode(F.slice("homes", 1, FIRST_BLOCKS)).alias("block")).repartition(tasks, "block")
            .join(candidates, "block").mapInArrow(first_seen, "number long, seen binary")
            .groupBy("number").agg(F.collect_list("seen").alias("seen")))

    # Zone maps in pages; each group meets every page of its vectors' length.
    pages = -(-max(1, blocks.count()) // PAGE)
    zones = (blocks.groupBy("width", F.pmod(F.xxhash64("number"), F.lit(pages)).alias("page"))
             .agg(F.collect_list(F.struct("number", "low", "high")).alias("zones")))
    lists = zones.groupBy("width").agg(F.collect_set("page").alias("pages"))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            anchors = Vectors.unpacked(row)
            lows, highs = _windows(row, len(anchors.ids))
            low, high = (np.frombuffer(b"".join(z[c] for z in row["zones"]), np.int64).reshape(len(row["zones"]), -1)
                         for c in ("low", "high"))
            least, most = score_bounds(anchors.matrix, low, high)
            meets = np.zeros(least.shape, bool)
            for window in range(lows.shape[1]):
                meets |= (most >= lows[:, window, None]) & (least <= highs[:, window, None]) & (lows <= highs)[:, window, None]
            for zone in np.flatnonzero(meets.any(0)):
                some = meets[:, zone]
                yield pa.RecordBatch.from_pylist([{
                    "number": row["number"], "block": row["zones"][zone]["number"], "width": row["width"],
                    **Vectors(*(x[some] for x in anchors)).packed(), "lows": lows[some].tobytes(), "highs": highs[some].tobytes()}], request)

    request = pa.schema([("number", pa.int64()), ("block", pa.int64()), ("width", pa.int32()), *(
        (c, pa.binary()) for c in ("ids", "labels", "matrix", "lows", "highs"))])
    requests = (groups.select(*asked).join(seen, "number", "left").join(lists, "width").withColumn("page", F.explode("pages")).drop("pages")
                .join(zones, ["width", "page"]).drop("page")
                .mapInArrow(chosen, "number long, block long, width int, ids binary, labels binary, matrix binary, lows binary, highs binary"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            anchors, block = Vectors.unpacked(row), Vectors.unpacked(row["of"])
            a, window, c, score, _ = best_in_block(anchors, *_windows(row, len(anchors.ids)), block, k, same_label)
            yield pa.record_batch([pa.array(np.full(len(a), row["number"])), pa.array(anchors.ids[a]), pa.array((window + 1).astype(np.int32)),
                                   pa.array(block.ids[c]), pa.array(score)], ["group", "anchor", "window", "id", "score"])

    found = requests.repartition(tasks, "block").join(candidates, "block").mapInArrow(
        searched, "group long, anchor long, window int, id long, score long")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   shares: tuple[int, int] = (50, 95), scale: int = 256, key: str = "vec_id",
                   vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each row that ``is_anchor`` selects and each of its positives, the
    best-scoring rows of other labels whose score lies between the two
    ``shares`` (in percent) of the positive's.

    A row's score is its inner product with the anchor, components counting as
    floor(scale * x); ties go to smaller ids. An anchor's positives are its
    best-scoring other rows of the same (integer) label. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or a null or infinite component, take
    no part, and vectors of different lengths aren't compared. Of rows with one
    id, one counts: that with the smallest label, then vector. Fewer rows than
    asked for give fewer results; an anchor without positives gives none.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & whole)
            .select(F.col(key).cast("long").alias("id"), F.struct(
                F.col(label).cast("long").alias("label"),
                F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    table = stored(_blocks(stored(rows, "vectors")), "curve-blocks")
    blocks, groups = table.where("not anchors").drop("anchors", "homes"), table.where("anchors").drop("anchors", "low", "high")
    open_ = groups.withColumns({c: F.lit(None).cast("binary") for c in ("lows", "highs")})
    near = stored(_search(open_, blocks, positives, True), "positives")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            ids = np.frombuffer(row["ids"], np.int64)
            at = {int(x): k for k, x in enumerate(ids)}
            lows, highs = np.full((len(ids), positives), HIGHEST), np.full((len(ids), positives), LOWEST)
            for found in row.pop("found"):
                place = at[found["anchor"]], found["rank"] - 1
                lows[place], highs[place] = -(-found["score"] * shares[0] // 100), found["score"] * shares[1] // 100
            yield pa.RecordBatch.from_pylist([row | {"lows": lows.tobytes(), "highs": highs.tobytes()}], aim)

    aim = pa.schema([("number", pa.int64()), ("width", pa.int32()), *((c, pa.binary()) for c in ("ids", "labels", "matrix")),
                     ("homes", pa.list_(pa.int64())), ("lows", pa.binary()), ("highs", pa.binary())])
    lists = near.groupBy(F.col("group").alias("number")).agg(F.collect_list(F.struct("anchor", "rank", "score")).alias("found"))
    aimed = groups.join(lists, "number").mapInArrow(
        windows, "number long, width int, ids binary, labels binary, matrix binary, homes array<long>, lows binary, highs binary")
    hard = _search(stored(aimed, "anchor-windows"), blocks, negatives, False)
    return (hard.select("anchor", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(near.select("anchor", F.col("rank").alias("window"), F.col("id").alias("positive_id"),
                              F.col("score").alias("positive_score")), ["anchor", "window"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
