"""Packing of tokenised documents into training sequences of a fixed length.

Only lengths matter for packing, and there are no more of them than tokens in
a sequence. So the plan is made from one count per length, however many
documents there are: Martello and Toth's dominance criterion fixes the pairs
that some best packing holds anyway, and best-fit decreasing places the rest.
Spark numbers the pieces of each length and looks up each number's place.
"""

from __future__ import annotations

import json
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.storage import stored

# Pieces of one length are numbered in so many groups, as copies of one
# document may make a large share of them.
SPREAD = 64
# A worker drops its cache of encoded words beyond so many entries: about 30 MB.
CACHED = 1 << 17


class Places(NamedTuple):
    """Where ``count`` pieces of one size go, from number ``first`` on:
    ``each`` side by side per sequence, from sequence ``sequence`` and place ``offset`` on."""

    size: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Places]:
    """Place pieces, given as a count per size from 1 to ``capacity``."""
    left = {size: n for size, n in counts.items() if n}
    taken = dict.fromkeys(left, 0)
    sizes = sorted(left)
    places: list[Places] = []
    sequences = 0

    def put(size: int, n: int, sequence: int, each: int, offset: int) -> None:
        places.append(Places(size, taken[size], n, sequence, each, offset))
        taken[size] += n
        left[size] -= n
        if not left[size]:
            sizes.remove(size)

    # A partner that fills the rest exactly dominates every other filling; so
    # does the largest that fits where no two pieces fit.
    for size in sorted(left, reverse=True):
        rest = capacity - size
        while left[size]:
            others = [s for s in sizes[:3] for _ in range(min(2, left[s] - (s == size)))][:2]
            fitting = bisect_left(sizes, rest + 1) - 1
            partner = sizes[fitting] if fitting >= 0 else 0
            if partner == size and left[size] == 1:
                partner = sizes[fitting - 1] if fitting else 0
            if partner and partner != rest and sum(others) <= rest:
                break
            if partner == size:
                n = left[size] // 2
                put(size, 2 * n, sequences, 2, 0)
            else:
                n = min(left[size], left[partner]) if partner else left[size]
                put(size, n, sequences, 1, 0)
                if partner:
                    put(partner, n, sequences, 1, size)
            sequences += n

    # Best-fit decreasing: free room, first sequence and number of sequences.
    open_: list[tuple[int, int, int]] = []
    for size in sorted(left, reverse=True):
        while left[size]:
            k = bisect_left(open_, (size, -1, -1))
            if k < len(open_):
                room, sequence, n = open_.pop(k)
            else:
                room, sequence, n = capacity, sequences, -(-left[size] // (capacity // size))
                sequences += n
            each = room // size
            full = min(n, left[size] // each)
            offset = capacity - room
            if full:
                put(size, full * each, sequence, each, offset)
                if room > each * size:
                    insort(open_, (room - each * size, sequence, full))
            if full < n:
                if more := left[size]:
                    put(size, more, sequence + full, more, offset)
                    insort(open_, (room - more * size, sequence + full, 1))
                    full += 1
                if full < n:
                    insort(open_, (room, sequence + full, n - full))
    return places


def pack(pieces: DataFrame, capacity: int, length: str = "length", order: list[str] | None = None) -> DataFrame:
    """Add sequence_id and offset to rows that take ``length`` tokens each (1 to ``capacity``).

    ``order`` names columns that tell the rows apart; rows equal in all of
    them must be equal altogether, which makes a repeated task place its rows
    as before. Repeated rows are placed each. ``pieces`` is read twice, so it
    should be a stored table.
    """
    order = order or [c for c, kind in pieces.dtypes if not kind.startswith("map")]
    spread = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(SPREAD)).cast("int"))
    groups = spread.groupBy(F.col(length).alias("size"), "_group").count().orderBy("size", "_group").toArrow()
    counts: dict[int, int] = {}
    before = []
    for size, n in zip(groups["size"].to_pylist(), groups["count"].to_pylist(), strict=True):
        before.append(counts.get(size, 0))
        counts[size] = counts.get(size, 0) + n
    spark = pieces.sparkSession
    # Both have a bound in the number of lengths: SPREAD groups a length, and a few places.
    starts = spark.createDataFrame(groups.select(["size", "_group"]).append_column("_before", pa.array(before, pa.int64())))
    places = plan(counts, capacity)
    columns = [pa.array(x, pa.int64()) for x in zip(*places, strict=True)] or [pa.array([], pa.int64())] * 6
    where = spark.createDataFrame(pa.table(columns, ["size", "_first", "_count", "_sequence", "_each", "_offset"]))
    within = Window.partitionBy(length, "_group").orderBy(*order)
    numbered = (spread.withColumn("_number", F.row_number().over(within))
                .join(F.broadcast(starts.withColumnRenamed("_group", "_g")),
                      (F.col(length) == F.col("size")) & (F.col("_group") == F.col("_g"))).drop("size", "_g")
                .withColumn("_number", F.col("_number") - 1 + F.col("_before")))
    at = F.col("_number") - F.col("_first")
    return (numbered.join(F.broadcast(where), (F.col(length) == F.col("size")) & (at >= 0) & (at < F.col("_count")))
            .select(*pieces.columns, (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + at % F.col("_each") * F.col(length)).alias("offset")))


# How byte-level BPE files split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that such files write for each byte: itself
    where it is printable, and the next one from 256 on elsewhere."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder(dict):
    """Token ids of whole texts, as little-endian 32-bit integers.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file
    whose ids follow the order of its merges. A single space starts a new
    pre-token wherever no other white space is beside it, so such texts are
    put together from a cache of their words' ids.
    """

    def __init__(self, tokenizer: str):
        import tiktoken
        spec = json.loads(tokenizer)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        symbols = byte_symbols()
        ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in ids.items()}
        self.library = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = [*special]
        self.file = tokenizer

    def encode(self, text: str) -> bytes:
        try:
            return self.library.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:  # very long runs of white space
            return np.array(self.slow(False).encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def slow(self, special_is_text: bool):
        """The file's own library: slower, but takes any text."""
        import tokenizers
        library = tokenizers.Tokenizer.from_str(self.file)
        library.encode_special_tokens = special_is_text
        return library

    def plain(self, text: str) -> list[int]:
        """Token ids with the strings of special tokens taken as text."""
        try:
            return self.library.encode_ordinary(text)
        except ValueError:
            return self.slow(True).encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace() or any(x in word for x in self.special):
            raise KeyError(word)  # not a word of its own
        ids = self.library.encode_ordinary(" " + word)
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def __call__(self, text: str) -> bytes:
        if len(self) > CACHED:
            self.clear()
        first, *words = text.split(" ")
        if not first[-1:].isspace():
            try:
                return self.encode(first) + b"".join(map(self.__getitem__, words))
            except KeyError:
                pass
        return self.encode(text)


_worker: dict[str, Encoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = True) -> DataFrame:
    """Cut the token ids of each document, with ``end_id`` after them, into
    pieces of at most ``capacity``: the first piece takes what is over.

    ``tokenizer`` is the content of a byte-level BPE tokenizer's JSON file.
    Returns doc_id, piece, start, length, ids_crc32 (of little-endian 32-bit
    ids) and, with ``keep_ids``, ids. A null text counts as empty and has the
    end token only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value not in _worker:
            _worker.clear()
            _worker[shared.value] = Encoder(shared.value)
        encode = _worker[shared.value]
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                cuts = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc, k, a, b - a, zlib.crc32(part)) + (part,) * keep_ids)
                if keep_ids and len(rows) > 2000:
                    yield _batch(rows, names)
                    rows = []
            yield _batch(rows, names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise documents (doc_id, text) and pack their pieces into sequences
    of at most ``capacity`` tokens. Returns the columns of ``token_pieces``
    with sequence_id and offset. Repeated rows are packed each; an empty table
    gives an empty result."""
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "token-pieces"), capacity,
                order=["doc_id", "piece", "start", "length", "ids_crc32"])
