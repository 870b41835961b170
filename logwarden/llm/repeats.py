"""Removal of passages that occurred earlier in the corpus, byte for byte.

A byte goes when some string of 100 bytes over it also starts earlier. The
corpus is too large for one suffix array, so it is split in such a way that
equal strings always meet: each 100-byte string belongs to its anchor, the
32-byte gram in it with the smallest hash. Neighbouring strings mostly share
their anchor and travel together as one short tile of text. Tiles whose anchor
occurs once can't repeat and stay behind. Most others are copies of one tile,
known by its hash. Only where tiles of an anchor differ, their text is brought
together by anchor, and a suffix array over each lot of tiles gives the longest previous
factors: with equal suffixes in text order, the entry before a suffix is the
previous smaller position, and its match starts earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.filters import bitmap, ids_bitmap, possible, where_possible
from logwarden.llm.storage import small_batches, stored
from logwarden.llm.textbytes import Chunk, chunks, mix, powers, window_hashes

LENGTH = 100
GRAM = 32
# An anchor that occurs so often, and in more than one of so many of all
# anchors, has its strings sent one by one, each to where its equals are.
OFTEN, SHARE = 1 << 13, 1 << 17
# Text of tiles held at once.
LOT = 2 << 20


class Tiles(NamedTuple):
    anchors: np.ndarray
    starts: np.ndarray  # of the first string, in the chunk
    strings: np.ndarray  # number of strings
    rows: np.ndarray


def tiles(chunk: Chunk) -> Tiles:
    """All strings of LENGTH bytes of each text, as tiles."""
    grams = window_hashes(chunk.data, GRAM)
    wide, n = LENGTH - GRAM + 1, len(chunk.data) - LENGTH + 1
    if n <= 0:
        return Tiles(grams[:0], *(np.zeros(0, np.int64),) * 3)
    # Half of the hash, then the place: of equal grams the first is the anchor.
    # Sliding minimum from running minima forwards and backwards in blocks.
    blocks = np.full(-(-len(grams) // wide) * wide, np.uint64(2 ** 64 - 1))
    blocks[:len(grams)] = (grams & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
    blocks = blocks.reshape(-1, wide)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(ahead[:n], np.minimum.accumulate(blocks, 1).ravel()[wide - 1:wide - 1 + n])
    # Strings that would run over a text's end, marked from LENGTH - 1 before it.
    over = np.zeros(len(chunk.data) + 1, np.int32)
    ends = chunk.ends[1:]
    np.add.at(over, np.maximum(chunk.ends[:-1], ends - LENGTH + 1), 1)
    np.add.at(over, ends, -1)
    inside = np.cumsum(over)[:n] == 0
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    stop = np.flatnonzero(np.concatenate([inside[:-1] & (new[1:] | ~inside[1:]), inside[-1:]])) + 1
    return Tiles(grams[least[first] & np.uint64(0xFFFFFFFF)], first, stop - first,
                 np.searchsorted(chunk.ends, first, "right") - 1)


def _repeated_anchors(docs: DataFrame) -> DataFrame:
    """Anchors of more than one tile: how many, and whether their texts differ."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found = tiles(chunk)
                texts = _text_hashes(chunk.data, found.starts, found.starts + found.strings + LENGTH - 1).view(np.int64)
                order = np.argsort(found.anchors)
                anchors, texts = found.anchors[order], texts[order]
                first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)])
                least, most = (f.reduceat(texts, first) if len(first) else texts for f in (np.minimum, np.maximum))
                yield pa.record_batch([pa.array(anchors[first].view(np.int64)), pa.array(np.diff(first, append=len(anchors))), pa.array(least), pa.array(most)],
                                      ["anchor", "n", "least", "most"])

    return (docs.mapInArrow(counted, "anchor long, n long, least long, most long").groupBy("anchor")
            .agg(F.sum("n").alias("n"), (F.min("least") != F.max("most")).alias("differ")).where("n > 1"))


def _text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) * powers(len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(data) + 1, True)[starts])


_TILE_SCHEMA = "meets long, same long, doc_id long, start long, strings int, tile binary"


def _tile_rows(docs: DataFrame, known, differing, often) -> DataFrame:
    """The tiles that may repeat, with their text if their anchor has differing
    ones and else an empty one. Of tiles with equal text, a chunk sends the
    first one's only; the others have null and are known to repeat."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                found = tiles(chunk)
                some = possible(known.value, found.anchors)
                meets, starts, strings, rows = (x[some] for x in found)
                needed = possible(differing.value, meets)
                common = np.isin(meets, often.value) if len(often.value) else np.zeros(len(meets), bool)
                each = np.where(common, strings, 1)
                at = np.repeat(np.cumsum(each) - each, each)
                starts = np.repeat(starts, each) + np.arange(len(at)) - at
                needed &= ~common
                strings = np.where(common, 1, strings).repeat(each)
                rows, meets, common, needed = (x.repeat(each) for x in (rows, meets, common, needed))
                ends = starts + strings + LENGTH - 1
                same = _text_hashes(chunk.data, starts, ends)
                meets = np.where(common, same, meets)
                docs_ = ids[chunk.first + rows]
                places = starts - chunk.ends[rows]
                order = np.lexsort((places, docs_, same))
                first = np.ones(len(order), bool)
                first[1:] = same[order][1:] != same[order][:-1]
                leader = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))] if len(order) else order
                later = (docs_[order] != docs_[leader]) | (places[order] != places[leader])
                meets = np.where(later, mix(same[order] + docs_[order].astype(np.uint64)), meets[order])
                offsets = np.concatenate([[0], np.cumsum(np.where(later | ~needed[order], 0, ends[order] - starts[order]))])
                take = np.repeat(starts[order] - offsets[:-1], np.diff(offsets)) + np.arange(offsets[-1])
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(order), [
                    pa.array(~later).buffers()[1] if len(order) else None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chunk.data[take])])
                yield pa.record_batch([pa.array(meets.view(np.int64)), pa.array(same[order].view(np.int64)), pa.array(docs_[order], pa.int64()),
                                       pa.array(places[order], pa.int64()), pa.array(strings[order].astype(np.int32)), texts.cast(pa.binary())],
                                      ["meets", "same", "doc_id", "start", "strings", "tile"])

    return docs.mapInArrow(sent, _TILE_SCHEMA)


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of every suffix by its first LENGTH bytes (zeros follow the end);
    equal ones share a rank. Ranks by 8 bytes are joined to ranks by 16 and so on."""
    padded = np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)])
    keys = np.zeros(len(data) + LENGTH, np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:k + len(keys)]
    length = 8
    while True:
        ranks = np.unique(keys, return_inverse=True)[1].astype(np.int64)
        if length == LENGTH:
            return ranks[:len(data)]
        step = min(length, LENGTH - length)
        ahead = np.concatenate([ranks[step:], np.zeros(step, np.int64)])
        keys = ranks * (len(ranks) + 1) + ahead
        length += step


def _previous_factors(lot: pa.Table) -> pa.RecordBatch:
    """Spans of bytes in a lot of tiles whose strings occur earlier in it."""
    tile = lot["tile"].combine_chunks()
    docs, starts, strings = (lot[c].to_numpy() for c in ("doc_id", "start", "strings"))
    meets, same, sent = lot["meets"].to_numpy(), lot["same"].to_numpy(), ~np.asarray(tile.is_null())
    # Tiles arrive by key, text and place: all but the first place of a text
    # repeat as a whole. Copies sent without their text have keys of their own.
    new = np.ones(len(same), bool)
    new[1:] = (same[1:] != same[:-1]) | (meets[1:] != meets[:-1])
    leader = np.maximum.accumulate(np.where(new, np.arange(len(same)), 0))
    whole = ~sent | (docs != docs[leader]) | (starts != starts[leader])
    out = [(docs[whole], starts[whole], starts[whole] + strings[whole] + LENGTH - 1)]
    # The first of each text may repeat in part where its key has other texts.
    key = np.cumsum(np.concatenate([[True], meets[1:] != meets[:-1]])[:len(meets)]) - 1
    left = np.flatnonzero(~whole & (np.bincount(key, new)[key] > 1))
    left = left[np.lexsort((starts[left], docs[left]))]
    if len(left) > 1:
        text = tile.take(pa.array(left)).cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[:len(left) + 1]
        n = strings[left]
        at = np.repeat(np.arange(len(left)), n)
        inner = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
        rank = suffix_ranks(np.frombuffer(text.buffers()[2], np.uint8)[:offsets[-1]])[offsets[at] + inner]
        order = np.argsort(rank, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = rank[order][1:] != rank[order][:-1]
        leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        place, doc = starts[left][at] + inner, docs[left][at]
        earlier = np.zeros(len(order), bool)
        earlier[order] = (doc[order] != doc[leader]) | (place[order] != place[leader])
        joined = np.zeros(len(order), bool)
        joined[1:] = earlier[:-1] & (at[1:] == at[:-1])
        first = np.flatnonzero(earlier & ~joined)
        last = np.flatnonzero(earlier & ~np.concatenate([earlier[1:] & joined[1:], [False]]))
        out.append((doc[first], place[first], place[last] + LENGTH))
    return pa.record_batch([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out, strict=True)], ["doc_id", "start", "end"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, start and end of byte spans, which may overlap, that together
    are all bytes of strings that start earlier in the corpus: in a document
    with a smaller id, or further ahead in the same."""
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    anchors = stored(_repeated_anchors(docs), "repeated-anchors")
    total = anchors.agg(F.sum("n")).first()[0] or 0
    sc = docs.sparkSession.sparkContext
    often = anchors.where(F.col("n") >= max(OFTEN, total // SHARE)).select("anchor").toArrow()["anchor"].to_numpy()
    rows = _tile_rows(docs, bitmap(anchors, "anchor", 27), bitmap(anchors.where("differ"), "anchor", 27), sc.broadcast(often.view(np.uint64)))

    def factored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > LOT:
                lot = pa.Table.from_batches(held)
                meets = lot["meets"].to_numpy()
                cut = int(np.searchsorted(meets, meets[-1]))  # the last key may go on
                if cut:
                    yield _previous_factors(lot.slice(0, cut))
                    held = lot.slice(cut).combine_chunks().to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield _previous_factors(pa.Table.from_batches(held))

    return (rows.repartition("meets").sortWithinPartitions("meets", "same", "doc_id", "start")
            .mapInArrow(factored, "doc_id long, start long, end long"))


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add kept (the bytes of each whole text that are left), n_bytes, n_removed
    and n_spans (maximal runs of removed bytes).

    Null counts as empty. Texts under 100 bytes and rows without an id stay as
    they are. A repeated row has the same place as the first and isn't later.
    """
    spans = repeated_spans(docs.select("doc_id", F.col(text).alias("text")))
    spans = stored(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans")), "repeated-spans")
    names = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    # Texts without spans needn't move to be joined with them.
    known, whole = ids_bitmap(spans, "doc_id"), docs.select(*names)
    both = (where_possible(whole, "doc_id", known).join(spans.withColumnRenamed("doc_id", "_id"), F.col("doc_id") == F.col("_id"), "left").drop("_id")
            .union(where_possible(whole, "doc_id", known, False).withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType))))
    at = names.index(text)
    schema = docs.select(*names).withColumns({"kept": F.lit(None).cast("binary"), **dict.fromkeys(
        ("n_bytes", "n_removed", "n_spans"), F.lit(None).cast("long"))}).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for value, spans_ in zip(batch.column(at), batch.column(len(names)), strict=True):
                data = value.as_py().encode() if value.is_valid else b""
                parts, done, removed, runs = [], 0, 0, 0
                pairs = spans_.values.flatten() if spans_.is_valid else ()
                for start, end in sorted(zip(*(p.to_pylist() for p in pairs), strict=True)) if pairs else ():
                    if start > done or not runs:
                        parts.append(data[done:start])
                        runs += 1
                        done = start
                    removed += max(0, end - done)
                    done = max(done, end)
                parts.append(data[done:])
                kept.append(b"".join(parts))
                counts.append((len(data), removed, runs))
            columns = list(zip(*counts, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in columns)],
                                             [*names, "kept", "n_bytes", "n_removed", "n_spans"])

    return both.mapInArrow(cut, schema)
