"""Token counts of whole texts under a SentencePiece BPE model.

Pieces of such a model never hold a letter followed by a space, so the text
between spaces (a pre-token: its spaces, then its letters) is encoded alike
wherever it stands, and a text's count is the sum over its pre-tokens. Two
tiers answer for a pre-token's length: a broadcast table of the most frequent
ones, then a cache in each Python worker that encodes what it hasn't seen.
Texts stay where they were read; no pre-token is shuffled with its text.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.storage import small_batches

# Entries of the broadcast table, and how long their pre-tokens may be: 4 MB at most.
FREQUENT = 1 << 16
FREQUENT_CHARS = 24
# What one task reports of its own counts.
REPORTED = 1 << 13
# A worker drops its cache beyond so many entries.
CACHED = 1 << 19

# The first space of a pre-token is left out of its key, as encode() adds one.
_SPACED = re.compile(r" ( *[^ ]+| *$)")


def pre_tokens(text: str) -> list[str]:
    """The keys of a text's pre-tokens. U+2581 is how the model writes a space."""
    if not text:
        return []
    text = text.replace("▁", " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return _SPACED.findall(" " + text)
    return text.split(" ")


class Lengths(dict):
    """Pre-token to number of tokens; encodes what is missing."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        import sentencepiece
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.frequent = frequent
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.update(self.frequent)
        self[""] = 1  # a single space at the end of a text

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self.encode(key))
        return n

    def count(self, text: str) -> int:
        if len(self) > CACHED:
            self.reset()
        return sum(map(self.__getitem__, pre_tokens(text)))


_worker: dict[int, Lengths] = {}


def frequent_lengths(texts: DataFrame, model: bytes) -> dict[str, int]:
    """Lengths of the most frequent short pre-tokens of a one-column table.
    Each task counts its own texts and reports its commonest pre-tokens."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(pre_tokens(text or ""))
                if len(counts) > CACHED:
                    counts = Counter(dict(heapq.nlargest(CACHED // 4, counts.items(), key=lambda x: x[1])))
        top = heapq.nlargest(REPORTED, ((n, k) for k, n in counts.items() if n > 1 and len(k) <= FREQUENT_CHARS))
        yield pa.record_batch([pa.array([k for _, k in top], pa.string()), pa.array([n for n, _ in top], pa.int64())],
                              ["key", "n"])

    top = (texts.mapInArrow(counted, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow())
    lengths = Lengths(model, {})
    return {key: lengths[key] for key in top["key"].to_pylist()}


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, without begin or end tokens.

    ``model`` is the content of a SentencePiece BPE model file. Null and empty
    texts have no tokens; repeated rows are counted each; other columns pass
    unchanged, and a column already called ``into`` is replaced.
    """
    small_batches(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((model, frequent_lengths(docs.select(text), model)))
    docs = docs.drop(into) if into != text else docs
    at = docs.columns.index(text)
    schema = docs.withColumn(into, F.lit(0).cast("long")).schema

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if id(shared.value) not in _worker:
            _worker.clear()
            _worker[id(shared.value)] = Lengths(*shared.value)
        lengths = _worker[id(shared.value)]
        for batch in batches:
            n = [lengths.count(x) if x else 0 for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64())], [*batch.schema.names, into])

    return docs.mapInArrow(counted, schema)
