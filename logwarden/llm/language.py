"""Language identification by character language models.

One interpolated Kneser-Ney model of order 3 per language, kept as sorted
arrays of n-gram hashes. A text belongs to the language whose model needs the
fewest nats a character for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.storage import stored

# N-grams a language's model keeps at most, the commonest first: 24 MB a language.
GRAMS = 1 << 20
DISCOUNT = 0.75
# Characters handled at once.
CHUNK_CHARS = 1 << 20
# How sharply a difference in nats a character counts for the score.
SHARPNESS = 8.0

_BITS = 21  # a code point
_LOW = (1 << _BITS) - 1


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's number, the character 3-grams of all
    of them in order, and each text's boundaries in these. Letters are lower
    case; whatever lies between two words counts as one blank."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK_CHARS):
            size += len(texts[last])
            last += 1
        lower = [t.lower() for t in texts[first:last]]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in lower])])
        codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        letter = _letters()[codes]
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        starts = bounds[:-1][np.diff(bounds) > 0]
        kept[starts] = letter[starts]
        codes = np.where(letter, codes, 0)[kept]
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        starts = bounds[:-1][np.diff(bounds) > 0]
        before = np.concatenate([[0], codes[:-1]]) if len(codes) else codes
        before[starts] = 0
        earlier = np.concatenate([[0], before[:-1]]) if len(codes) else codes
        earlier[starts] = 0
        yield first, (earlier << 2 * _BITS) | (before << _BITS) | codes, bounds
        first = last


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 3-grams, and the place among them of each. A run of texts in
    an alphabet uses few characters, so their 3-grams fit a dense table."""
    used = np.zeros(_LOW + 1, bool)
    used[keys & _LOW] = used[0] = True
    symbols = np.flatnonzero(used)
    k = len(symbols)
    if k > 400:
        return np.unique(keys, return_inverse=True)
    short = np.cumsum(used, dtype=np.int32) - 1
    cell = (short[keys >> 2 * _BITS] * k + short[keys >> _BITS & _LOW]) * k + short[keys & _LOW]
    seen = np.zeros(k ** 3, bool)
    seen[cell] = True
    cells = np.flatnonzero(seen)
    place = np.zeros(k ** 3, np.int32)
    place[cells] = np.arange(len(cells))
    return (symbols[cells // k // k] << 2 * _BITS) | (symbols[cells // k % k] << _BITS) | symbols[cells % k], place[cell]


def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
    hashes, values = table
    if not len(hashes):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return np.where(hashes[at] == keys, values[at], missing)


class Model(NamedTuple):
    """Sorted n-grams with their discounted shares, and contexts with what is
    left for the next lower order."""

    three: tuple[np.ndarray, np.ndarray]
    three_left: tuple[np.ndarray, np.ndarray]
    two: tuple[np.ndarray, np.ndarray]
    two_left: tuple[np.ndarray, np.ndarray]
    one: tuple[np.ndarray, np.ndarray]

    def nats(self, keys: np.ndarray) -> np.ndarray:
        """Minus log probability of each 3-gram's last character."""
        one = 0.999 * _find(self.one, keys & _LOW, 0.0) + 0.001 / 0x110000
        two = _find(self.two, keys & (1 << 2 * _BITS) - 1, 0.0) + _find(self.two_left, keys >> _BITS & _LOW, 1.0) * one
        three = _find(self.three, keys, 0.0) + _find(self.three_left, keys >> _BITS, 1.0) * two
        return -np.log(three)


def _order(keys: np.ndarray, counts: np.ndarray, shift: int) -> tuple[tuple, tuple]:
    contexts, at = np.unique(keys >> shift, return_inverse=True)
    totals, kinds = np.bincount(at, counts), np.bincount(at)
    return (keys, (counts - DISCOUNT) / totals[at]), (contexts, DISCOUNT * kinds / totals)


def smooth(keys: np.ndarray, counts: np.ndarray) -> Model:
    """Kneser-Ney: lower orders count in how many contexts an n-gram occurs."""
    order = np.argsort(keys)
    three, three_left = _order(keys[order], counts[order].astype(float), _BITS)
    pairs, contexts = np.unique(keys & (1 << 2 * _BITS) - 1, return_counts=True)
    two, two_left = _order(pairs, contexts.astype(float), _BITS)
    single, contexts = np.unique(pairs & _LOW, return_counts=True)
    return Model(three, three_left, two, two_left, (single, contexts / contexts.sum()))


def fit(labelled: DataFrame, grams_kept: int = GRAMS) -> dict[str, Model]:
    """A model for each language of a table of text and lang, from all its
    rows with both. Tasks count their own n-grams; sums are per n-gram."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            names = batch.column(1).to_numpy(zero_copy_only=False)
            texts = batch.column(0)
            for name in set(names):
                own = texts.filter(pa.array(names == name)).to_pylist()
                for _, keys, _ in grams(own):
                    found, where = distinct(keys)
                    new = found, np.bincount(where, minlength=len(found))
                    old = sums.get(name, (keys[:0], keys[:0]))
                    merged, at = np.unique(np.concatenate([old[0], new[0]]), return_inverse=True)
                    sums[name] = merged, np.bincount(at, np.concatenate([old[1], new[1]])).astype(np.int64)
        for name, (keys, n) in sums.items():
            yield pa.record_batch([pa.array([name] * len(keys), pa.string()), pa.array(keys), pa.array(n)],
                                  ["lang", "gram", "n"])

    counts = stored(labelled.select("text", "lang").where("text is not null and lang is not null")
                    .mapInArrow(counted, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-counts")
    models = {}
    for lang in sorted(r["lang"] for r in counts.select("lang").distinct().collect()):
        own = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(grams_kept).toArrow()
        models[lang] = smooth(own["gram"].to_numpy(), own["n"].to_numpy())
    return models


def identify(docs: DataFrame, models: dict[str, Model], text: str = "text",
             limits: dict[str, float] | None = None) -> DataFrame:
    """Add lang_pred, score (0 to 1) and nats (a character, under that language).

    A null text, one without any letter, and one whose nats are above the
    language's limit (see ``calibrate``) get ``und`` and score 0. Ties go to
    the first language by name.
    """
    names = sorted(models)
    shared = docs.sparkSession.sparkContext.broadcast([models[x] for x in names])
    most = np.array([(limits or {}).get(x, np.inf) for x in names] or [0.0])
    docs = docs.drop("lang_pred", "score", "nats")
    at = docs.columns.index(text)
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "nats": F.lit(0.0)}).schema
    for field in schema.fields[-3:]:
        field.nullable = True

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            mean = np.full((n, max(1, len(names))), np.inf)
            for first, keys, bounds in grams([x or "" for x in batch.column(at).to_pylist()]):
                if not len(keys) or not names:
                    continue
                unique, where = distinct(keys)
                some = np.flatnonzero(np.diff(bounds))
                for k, model in enumerate(shared.value):
                    sums = np.add.reduceat(model.nats(unique)[where], bounds[some])
                    mean[first + some, k] = sums / np.diff(bounds)[some]
            best = mean.argmin(1)
            nats = mean[np.arange(n), best]
            known = np.isfinite(nats) & (nats <= most[best])
            with np.errstate(invalid="ignore"):
                share = 1 / np.exp(SHARPNESS * (nats[:, None] - mean)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, share, 0.0)), pa.array(nats, mask=~np.isfinite(nats))],
                [*batch.schema.names, "lang_pred", "score", "nats"])

    return docs.mapInArrow(identified, schema)


def calibrate(labelled: DataFrame, models: dict[str, Model], rejected: float = 0.001) -> dict[str, float]:
    """For each language, the nats a character that a share of ``rejected`` of
    its own texts exceeds: beyond them a text is in no known language."""
    rows = (identify(labelled.select("text", "lang"), models).where("lang_pred = lang")
            .groupBy("lang").agg(F.percentile_approx("nats", 1 - rejected, 10_000).alias("most")).collect())
    return {r["lang"]: r["most"] for r in rows}
