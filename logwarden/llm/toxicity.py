"""Toxicity scores of whole texts by a factorization machine over hashed terms.

Besides a weight per term, the machine learns a short vector per term; the
product of two terms' vectors weighs their meeting in one text, such as an
insult with the mention of a group, which no sum of single weights expresses.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.storage import small_batches
from logwarden.llm.textbytes import Chunk, chunks, words

# Labelled texts the machine is fitted on, at most; a hash of the id picks them.
FIT_ROWS = 20_000
# Terms kept are in at least so many of them and lean to one label by so many
# standard errors; the strongest so many.
TERM_ROWS, TERM_ERRORS, TERMS = 5, 3.5, 4096
FACTORS, STEPS, RATE, DECAY = 4, 200, 0.05, 1e-3

_NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def terms(chunk: Chunk, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct terms, as (row, hash) pairs, or as (row, place in
    ``known``) where sorted hashes to look for are given."""
    found = words(chunk, _NOT_ALNUM)
    rows = np.repeat(np.arange(chunk.rows), np.diff(found.rows))
    values = found.hashes
    if known is not None:
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        hit = known[at] == values if len(known) else np.zeros(len(values), bool)
        rows, values = rows[hit], at[hit]
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]


class Machine(NamedTuple):
    hashes: np.ndarray  # sorted term hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # terms x FACTORS

    def margins(self, rows: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of n rows with terms (rows, at), and their summed factors."""
        sums = np.stack([np.bincount(rows, f, n) for f in self.factors[at].T], 1)
        squares = np.bincount(rows, (self.factors[at] ** 2).sum(1), n)
        return self.bias + np.bincount(rows, self.weights[at], n) + ((sums ** 2).sum(1) - squares) / 2, sums


def fit(labelled: DataFrame) -> Machine:
    """Fit on a bounded table of text and label (0 or 1; nulls are left out).
    With one label only, or no row, every text gets that label's share."""
    small_batches(labelled.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                rows, values = terms(chunk)
                cuts = np.searchsorted(rows, np.arange(chunk.rows + 1))
                yield pa.record_batch([pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                                       batch.column(1).slice(chunk.first, chunk.rows)], ["terms", "label"])

    table = (labelled.select("text", F.col("label").cast("int")).where("label in (0, 1)")
             .mapInArrow(hashed, "terms binary, label int").toArrow())
    y = table["label"].to_numpy().astype(float)
    packed = table["terms"].cast(pa.large_binary()).combine_chunks()
    del table
    share = (y.sum() + 0.5) / (len(y) + 1)
    empty = Machine(np.zeros(1, np.uint64), float(np.log(share / (1 - share))), np.zeros(1), np.zeros((1, FACTORS)))
    if not len(y) or y.min() == y.max():
        return empty
    offsets = np.frombuffer(packed.buffers()[1], np.int64)[:len(y) + 1] // 8
    values = np.frombuffer(packed.buffers()[2], np.uint64)[offsets[0]:offsets[-1]] if offsets[-1] else np.zeros(0, np.uint64)
    hashes, counts = np.unique(values, return_counts=True)
    hashes = hashes[counts >= TERM_ROWS]
    if not len(hashes):
        return empty
    at = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1).astype(np.int32)
    known = hashes[at] == values
    rows, at = np.repeat(np.arange(len(y), dtype=np.int32), np.diff(offsets))[known], at[known]
    del values, known
    toxic = np.bincount(at, y[rows], len(hashes))
    other = np.bincount(at, minlength=len(hashes)) - toxic
    lean = (np.log((toxic + 0.5) / (y.sum() - toxic + 0.5)) - np.log((other + 0.5) / (len(y) - y.sum() - other + 0.5)))
    errors = np.abs(lean) / np.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))
    errors[errors < TERM_ERRORS] = 0
    chosen = np.sort(np.argsort(-errors, kind="stable")[:min(TERMS, np.count_nonzero(errors))])
    if not len(chosen):
        return empty
    place = np.full(len(hashes), -1)
    place[chosen] = np.arange(len(chosen))
    rows, at = rows[place[at] >= 0], place[at][place[at] >= 0]
    return _descend(hashes[chosen], rows, at, y)


def _descend(hashes: np.ndarray, rows: np.ndarray, at: np.ndarray, y: np.ndarray) -> Machine:
    """Adam on the mean logistic loss of all rows."""
    n, k = len(y), len(hashes)
    weight = 1 / n
    theta = np.concatenate([[0.0], np.zeros(k), np.random.default_rng(7).normal(0, 0.05, k * FACTORS)])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    machine = Machine(hashes, 0.0, theta[1:k + 1], theta[k + 1:].reshape(k, FACTORS))
    for step in range(1, STEPS + 1):
        margin, sums = machine.margins(rows, at, n)
        slope = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y)
        pairs = slope[rows, None] * (sums[rows] - machine.factors[at])
        grad = np.concatenate([[slope.sum()], np.bincount(at, slope[rows], k),
                               np.stack([np.bincount(at, p, k) for p in pairs.T], 1).ravel()])
        grad[1:] += DECAY * theta[1:] / k
        first += 0.1 * (grad - first)
        second += 0.01 * (grad ** 2 - second)
        theta = theta - RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        machine = Machine(hashes, float(theta[0]), theta[1:k + 1], theta[k + 1:].reshape(k, FACTORS))
    return machine


def score(docs: DataFrame, machine: Machine, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability, between 0 and 1, that each whole text is toxic.
    Null and empty texts get the score of a text without known terms."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    docs = docs.drop(into)
    at = docs.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            out = [np.zeros(0)]
            for chunk in chunks(batch.column(at)):
                margin, _ = m.margins(*terms(chunk, m.hashes), chunk.rows)
                out.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(out))], [*batch.schema.names, into])

    return docs.mapInArrow(scored, docs.withColumn(into, F.lit(0.0)).schema)


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Machine:
    """Fit on documents joined with their labels (doc_id, toxic), of which a
    hash of the id picks ``rows`` at most. Rows without a label don't count."""
    picked = (labels.where("toxic in (0, 1) and doc_id is not null")
              .select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    return fit(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label"))
