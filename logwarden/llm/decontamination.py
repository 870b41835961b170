"""Benchmark passages in training texts, found even with some words replaced.

Spaced seeds are masks over a run of words: a seed's hash takes the words at
the mask's fixed places and ignores the others. A passage with replaced words
still shares the hashes of the seeds whose ignored places fall on them. Shared
hashes give a text, an item and how far one is shifted against the other; then
the words of both are laid side by side at that shift and counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.filters import bitmap, possible, with_ids
from logwarden.llm.storage import stored
from logwarden.llm.textbytes import Chunk, Words, chunks, mix, words

SIMILARITY = 0.75
# Words that an overlap must have, or all of a shorter item.
OVERLAP = 12
# The same for items in scripts written without spaces, where each character counts as a word.
OVERLAP_CHARACTERS = 36
# Masks by the least number of words of the items they are for. Wherever the
# replaced words are, at least one fits between them: in a run of 12 or more
# words, and in a shorter item as a whole, of which 75% are equal.
MASKS = {1: ("1",), 2: ("11",), 3: ("111",), 4: ("11",), 6: ("111",), 8: ("11011", "1100011", "10100101"),
         12: ("111101", "1100111", "110001011", "11000001011")}

_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _words(texts: pa.Array) -> Iterator[tuple[Chunk, Words]]:
    """Runs of letters and digits, and single characters of scripts written without spaces."""
    for chunk in chunks(pc.replace_substring_regex(texts, _UNSPACED, r" \0 ")):
        yield chunk, words(chunk, _NOT_ALNUM)


def _seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The mask's seed hash at every word that has enough words after it."""
    n = max(0, len(hashes) - len(mask) + 1)
    total = np.full(n, int(mask, 2), np.uint64)
    for place, fixed in enumerate(mask):
        if fixed == "1":
            total = mix(total * np.uint64(3) + hashes[place:place + n])
    return total


def _seed_rows(rows: DataFrame, key: str, masks: dict[str, list[tuple[int, float]]], known=None) -> DataFrame:
    """hash, key, at (word number) and mask of every seed of a table of key and
    text, or of those that a bitmap says may be known. Each mask is for texts
    whose number of words is in one of its ranges."""
    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk, found in _words(batch.column(1)):
                counts = np.diff(found.rows)
                row = np.repeat(np.arange(chunk.rows), counts)
                for mask, ranges in masks.items():
                    seeds = _seeds(found.hashes, mask)
                    at = np.arange(len(seeds))
                    meant = np.any([(counts >= low) & (counts < high) for low, high in ranges], axis=0)
                    whole = (row[at] == row[at + len(mask) - 1]) & meant[row[at]] if len(at) else np.zeros(0, bool)
                    if known is not None:
                        whole &= possible(known.value, seeds)
                    at = at[whole]
                    yield pa.record_batch([pa.array(seeds[at].view(np.int64)), pa.array(keys[chunk.first + row[at]], pa.int64()),
                                           pa.array((at - found.rows[row[at]]).astype(np.int32)), pa.array([mask] * len(at), pa.string())],
                                          ["hash", key, "at", "mask"])

    return (rows.select(F.col(key).cast("long"), "text").where(F.col(key).isNotNull())
            .mapInArrow(seeded, f"hash long, {key} long, at int, mask string"))


def overlap(text: np.ndarray, item: np.ndarray, shift: int, similarity: float) -> tuple[int, int]:
    """Of two sequences of word hashes, item[i] beside text[i + shift]: length
    and matches of the longest run of words whose share of matches is at least
    the one asked for."""
    first, last = max(0, -shift), min(len(item), len(text) - shift)
    if last <= first:
        return 0, 0
    matches = np.concatenate([[0], np.cumsum(text[first + shift:last + shift] == item[first:last])])
    # A run has the share when the surplus over it isn't smaller at its end than at its start.
    share = Fraction(similarity).limit_denominator(10_000)
    ends = np.arange(len(matches))
    surplus = share.denominator * matches - share.numerator * ends
    lengths = ends - np.searchsorted(-np.minimum.accumulate(surplus), -surplus)
    n = int(lengths.max())
    ends = ends[lengths == n]
    return n, int((matches[ends] - matches[ends - n]).max())


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY,
                 overlap_words: int = OVERLAP, overlap_characters: int = OVERLAP_CHARACTERS,
                 masks: dict[int, tuple[str, ...]] = MASKS) -> DataFrame:
    """Documents (doc_id, text) that hold a passage of an item (item_id, text).

    Returns one row for each document and item: doc_id, item_id, n_words (of
    the passage found) and similarity (its share of equal words). A passage
    has at least ``overlap_words`` words, or the whole item if that is shorter.
    Words are runs of letters and digits, whatever their case. In scripts
    written without spaces each character is one, and a passage of an item
    that is mostly in them has at least ``overlap_characters``. The given masks
    find all of this at a similarity of 0.75 or more and overlaps of 12 or
    more; lower settings need masks of their own. Null and empty texts and null
    ids match nothing; repeated rows count once.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text")
    ranges: dict[str, list[tuple[int, float]]] = {}
    for low, high in pairwise([*sorted(masks), np.inf]):
        for mask in masks[low]:
            ranges.setdefault(mask, []).append((low, high))
    items = stored(_seed_rows(benchmark, "item_id", ranges).distinct(), "benchmark-seeds")
    used = {r.mask: [(0, np.inf)] for r in items.select("mask").distinct().collect()}
    hits = _seed_rows(docs, "doc_id", used, bitmap(items, "hash"))
    shifts = stored(hits.join(items.withColumnRenamed("at", "item_at"), ["hash", "mask"])
                    .groupBy("doc_id", "item_id").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")),
                    "benchmark-hits")
    texts = with_ids(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", shifts.select("doc_id").distinct())
    pairs = (shifts.join(texts, "doc_id").join(benchmark.withColumnRenamed("text", "item"), "item_id")
             .select("doc_id", "item_id", "text", "item", "shifts"))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            sides = [[w.hashes[a:b] for _, w in _words(batch.column(k)) for a, b in zip(w.rows, w.rows[1:])] for k in (2, 3)]
            unspaced = pc.count_substring_regex(batch.column(3), _UNSPACED).to_pylist()
            for text, item, characters, shifts_, doc, number in zip(*sides, unspaced, *(batch.column(k).to_pylist() for k in (4, 0, 1)),
                                                                    strict=True):
                least = overlap_characters if 2 * characters > len(item) else overlap_words
                n, same = max(overlap(text, item, s, similarity) for s in shifts_)
                if n >= min(least, len(item)):
                    out.append((doc, number, n, same / n))
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.float64()))],
                                  ["doc_id", "item_id", "n_words", "similarity"])

    found = pairs.mapInArrow(verified, "doc_id long, item_id long, n_words int, similarity double")
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_words", "similarity")).alias("best")).select(
        "doc_id", "item_id", "best.*")
