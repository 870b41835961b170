"""Alignment of two tokenizers' tokens over the same texts.

Two tokens are linked when their bytes overlap. Each document has a pointer
into either token sequence, and all documents of a batch advance in lockstep:
in every step one numpy operation links the tokens that the pointers stand on,
moves those on that end first, and notes a cut where both end together.
Finished documents leave the state, and long ones enter it as several lanes.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm import packing
from logwarden.llm.storage import small_batches, stored

# Tokens to a lane, and how many places are tried to end one.
LANE, TRIES = 128, 16
# Text aligned at once.
HELD_BYTES = 1 << 20
# A worker starts a new cache after so many words, keeping those of the last one that come up again, and none longer than this.
CACHED, CACHED_CHARS = 1 << 18, 64
# Link counts that every worker holds: 24 MB at most. Rarer links are joined.
FREQUENT = 1 << 20
# Links counted at once before they leave a task.
COUNTED = 1 << 22

# Either kind of tokenizer starts a token at a single space between two words.
_APART = re.compile(r"(?<=\S) (?=\S)")


class Vocabulary(NamedTuple):
    """Bytes of each token id, and their number."""

    tokens: list[bytes]
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(tokens, np.array([len(t) for t in tokens], np.int64))

    def text(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[i] for i in ids])


class Encoder:
    """Ids of a text with a space before it, under a byte-level BPE tokenizer
    (content of its JSON file) and a SentencePiece BPE model (content of its
    file), as two strings of 32-bit integers."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        self.first = packing.Encoder(byte_level)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        symbols = packing.byte_symbols()
        names = {i: t for t, i in json.loads(byte_level)["model"]["vocab"].items() if t not in self.first.special}
        self.a = Vocabulary.of([bytes(symbols[c] for c in names.get(i, "")) for i in range(max(names) + 1)])
        self.b = Vocabulary.of([
            bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode() for i in range(self.second.get_piece_size())])
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.older: dict[str, tuple[bytes, bytes]] = {}

    def _encode(self, parts: list[str]) -> Iterator[tuple[bytes, bytes] | None]:
        for part, b in zip(parts, self.second.encode(parts) if parts else (), strict=True):
            a = self.first.plain(" " + part)
            same = self.a.text(a) == self.b.text(b) == b" " + part.encode()
            yield (struct.pack(f"<{len(a)}i", *a), struct.pack(f"<{len(b)}i", *b)) if same else None

    def _new(self, parts: list[str]) -> list[str]:
        """The distinct parts that neither cache has."""
        missing = [p for p in set(parts) if p not in self.known]
        self.known.update((p, self.older[p]) for p in missing if p in self.older)
        return [p for p in missing if p not in self.older]

    def __call__(self, text: str) -> tuple[bytes, bytes] | None:
        """None where either token sequence doesn't spell the text."""
        if not text:
            return None
        if len(self.known) > CACHED:
            self.known, self.older = {}, self.known
        known, fresh = self.known, {}
        parts = text.split(" ")
        new = self._new(parts)
        if any(p.strip() != p or not p for p in new):
            parts = _APART.split(text)
            new = self._new(parts)
        for part, ids in zip(new, self._encode(new), strict=True):
            fresh[part] = ids
            if ids is None:
                return None
            if len(part) <= CACHED_CHARS and part.strip() == part:
                known[part] = ids
        ids = [known.get(p) or fresh[p] for p in parts]
        return b"".join([x[0] for x in ids]), b"".join([x[1] for x in ids])


def align(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts of two token sequences over the same bytes.

    ``a_ends`` and ``b_ends`` are the places where tokens end, ``starts`` the
    first A token of each document. Returns the A and B token of every link,
    and the last A and B token of every group between two cuts, in order.
    """
    # A long document continues in a new lane at a place where both sequences have an end.
    at = np.arange(LANE, len(a_ends), LANE)
    more = [starts]
    for _ in range(TRIES):
        place = a_ends[at - 1]
        both = b_ends[np.searchsorted(b_ends, place)] == place
        more.append(at[both])
        at = at[~both] + 1
        at = at[at < len(a_ends)]
    a = np.unique(np.concatenate(more))
    a = a[a < len(a_ends)]
    stop = np.append(a[1:], len(a_ends))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    links: list[tuple[np.ndarray, np.ndarray]] = [(a[:0], b[:0])]
    cuts: list[tuple[np.ndarray, np.ndarray]] = [(a[:0], b[:0])]
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        cuts.append((a[cut], b[cut]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) for x in zip(*links, strict=True)) + tuple(
        np.sort(np.concatenate(x)) for x in zip(*cuts, strict=True))


class Writer:
    """Groups as text: ids joined by commas, A ids before ``|``, B ids after
    it, and ``;`` between groups."""

    def __init__(self, size: int):
        ids = [str(i).encode() for i in range(size)]
        width = len(ids[-1]) + 1
        table = np.array([i + end for end in (b",", b"|", b";", b"") for i in ids], f"S{width}")
        self.size, self.table = size, table.view(np.uint8).reshape(-1, width)

    def __call__(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text of all documents, and where it ends after each token in
        written order. ``final`` numbers each document's last B token."""
        a_in, b_in = (np.diff(last, prepend=-1) for last in (a_last, b_last))
        a_at = np.arange(len(a)) + np.repeat(b_last + 1 - b_in, a_in)
        b_at = np.arange(len(b)) + np.repeat(a_last + 1, b_in)
        row = np.zeros(len(a) + len(b), np.int64)
        row[a_at], row[b_at] = a, b
        row[a_at[a_last]] += self.size
        row[b_at[b_last]] += 2 * self.size
        row[b_at[final]] += self.size
        text = self.table[row]
        held = text != 0
        return text[held], np.cumsum(held.sum(1))


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values.astype(np.int32)))


_ADDED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
          "a": "array<int>", "b": "array<int>", "times": "array<int>"}


def _aligned(texts: list[str | None], encode: Encoder, write: Writer) -> list[pa.Array]:
    """The columns of _ADDED for some texts."""
    ids = [encode(t or "") or (b"", b"") for t in texts]
    a, b = (np.frombuffer(b"".join(x), np.int32).astype(np.int64) for x in zip(*ids, strict=True))
    n_a, n_b = (np.array([len(x) // 4 for x in side]) for side in zip(*ids, strict=True))
    starts = np.cumsum(n_a) - n_a
    link_a, link_b, a_last, b_last = align(np.cumsum(encode.a.lengths[a]), np.cumsum(encode.b.lengths[b]), starts[n_a > 0])
    doc = np.repeat(np.arange(len(texts)), n_a)
    count = lambda docs: np.bincount(docs, minlength=len(texts))
    text, ends = write(a, b, a_last, b_last, np.cumsum(n_b)[n_b > 0] - 1)
    ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n_a + n_b)])]
    groups = pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text))
    # Each pair of ids once a document.
    size = len(encode.b.tokens)
    pairs, times = np.unique((doc[link_a] * len(encode.a.tokens) + a[link_a]) * size + b[link_b], return_counts=True)
    first, second = np.divmod(pairs, size)
    owner, first = np.divmod(first, len(encode.a.tokens))
    lists = [_lists(x, count(owner)) for x in (first, second, times)]
    return [*(pa.array(n.astype(np.int64)) for n in (n_a, n_b, count(doc[a_last]), count(doc[link_a]))), groups, *lists]


_worker: dict[str, tuple[Encoder, Writer]] = {}


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, text: str = "text") -> DataFrame:
    """Align the tokens of each whole text, with a space before it, under two tokenizers.

    ``byte_level`` is the content of a byte-level BPE tokenizer's JSON file
    (A), ``pieces`` that of a SentencePiece BPE model's file (B). Adds n_a and
    n_b (tokens), n_groups, n_links, groups (``a1,a2|b1;a3|b2,b3``: the ids
    between places where both end a token), and the distinct linked pairs of
    ids as lists a, b and times. A text that is null or empty, or that either
    token sequence doesn't spell byte for byte, has no tokens. Columns of the
    same names are replaced; repeated rows are aligned each.
    """
    small_batches(docs.sparkSession)
    digest = hashlib.sha256(byte_level.encode() + pieces).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    docs = docs.select(*(c for c in docs.columns if c == text or c not in _ADDED))
    at = docs.columns.index(text)
    schema = docs.select("*", *(F.lit(None).cast(kind).alias(f"_{name}") for name, kind in _ADDED.items())).schema

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if digest not in _worker:
            _worker.clear()
            encode = Encoder(*shared.value)
            _worker[digest] = encode, Writer(max(len(encode.a.tokens), len(encode.b.tokens)))
        for batch in batches:
            first, size = 0, 0
            for row in range(batch.num_rows):
                size += len(batch.column(at)[row].as_buffer() or b"") if batch.column(at)[row].is_valid else 0
                if size > HELD_BYTES or row == batch.num_rows - 1:
                    part = batch.slice(first, row + 1 - first)
                    yield pa.RecordBatch.from_arrays([*part.columns, *_aligned(part.column(at).to_pylist(), *_worker[digest])], schema.names)
                    first, size = row + 1, 0

    out = docs.mapInArrow(aligned, schema)
    return out.withColumnsRenamed({f"_{name}": name for name in _ADDED})


def _codes(batch: pa.RecordBatch, a: str = "a", b: str = "b") -> np.ndarray:
    flat = lambda name: batch.column(name).flatten().to_numpy().astype(np.int64)
    return (flat(a) << 32) | flat(b)


def link_counts(aligned: DataFrame) -> DataFrame:
    """a, b and n: how many rows hold each pair of ids linked."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.int64)], 0

        def out() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch([pa.array((codes >> 32).astype(np.int32)), pa.array((codes & 0xFFFFFFFF).astype(np.int32)), pa.array(n)], ["a", "b", "n"])

        for batch in batches:
            held.append(_codes(batch))
            size += len(held[-1])
            if size > COUNTED:
                yield out()
                held, size = [held[0]], 0
        yield out()

    return aligned.select("a", "b").mapInArrow(counted, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add n_best and count_sum to rows of ``align_tokens``, and drop a, b and times.

    A pair's count is the number of rows that hold it linked. count_sum is the
    sum over a row's links; n_best is how many of them have the highest count
    of their A id. Workers look frequent pairs up in a table of bounded size;
    the others are joined.
    """
    spark = aligned.sparkSession
    names = [c for c in aligned.columns if c not in ("n_best", "count_sum", "a", "b", "times")]
    table = stored(aligned.select(*names, "a", "b", "times", F.monotonically_increasing_id().alias("_row")), "aligned")
    counts = stored(link_counts(table), "link-counts")
    # As many A ids as the tokenizer has.
    best = counts.groupBy("a").agg(F.max("n").alias("n")).toArrow()
    highest = np.zeros(max(best["a"].to_pylist(), default=0) + 1, np.int64)
    highest[best["a"].to_numpy()] = best["n"].to_numpy()
    # Powers of two: the lowest from which on few enough pairs have such a count.
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > FREQUENT:
            break
        least = 2 ** row["power"]
    often = counts.where(F.col("n") >= least if least is not None else F.lit(False)).toArrow()
    codes = (often["a"].to_numpy().astype(np.int64) << 32) | often["b"].to_numpy()
    order = np.argsort(codes)
    shared = spark.sparkContext.broadcast((codes[order], often["n"].to_numpy()[order], highest))
    schema = table.drop("a", "b", "times").withColumns({
        "_best": F.lit(0).cast("long"), "_sum": F.lit(0).cast("long"), "_a": F.lit(None).cast("array<int>"),
        "_b": F.lit(None).cast("array<int>"), "_times": F.lit(None).cast("array<int>")}).schema

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers, top = shared.value
        for batch in batches:
            pairs, times = _codes(batch), batch.column("times").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), batch.column("a").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            n = numbers[at[found]]
            totals = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(totals[0], row[found], times[found] * (n == top[pairs[found] >> 32]))
            np.add.at(totals[1], row[found], times[found] * n)
            rare = np.bincount(row[~found], minlength=batch.num_rows)
            kept = [c for c in batch.schema.names if c not in ("a", "b", "times")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, totals),
                 *(_lists(x[~found], rare) for x in (pairs >> 32, pairs & 0xFFFFFFFF, times))], schema.names)

    looked_up = stored(table.mapInArrow(rated, schema), "rated")
    rare = (looked_up.where(F.size("_a") > 0).select("_row", F.explode(F.arrays_zip("_a", "_b", "_times")).alias("link"))
            .select("_row", F.col("link._a").alias("a"), F.col("link._b").alias("b"), F.col("link._times").alias("times"))
            .join(counts, ["a", "b"]).join(F.broadcast(spark.createDataFrame(best.rename_columns(["a", "top"]))), "a")
            .groupBy("_row").agg(F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("_more_best"),
                                 F.sum(F.col("times") * F.col("n")).alias("_more_sum")))
    return looked_up.join(rare, "_row", "left").select(
        *names, (F.col("_best") + F.coalesce("_more_best", F.lit(0))).alias("n_best"),
        (F.col("_sum") + F.coalesce("_more_sum", F.lit(0))).alias("count_sum"))
