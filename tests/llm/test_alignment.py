"""Token alignment against a plain version over whole texts, odd ones included."""

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.llm import alignment, packing


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def texts():
    """Prose, blanks of every kind, other scripts, special tokens' strings and characters that tokenizers change."""
    choose = random.Random(8)
    words = ["der", "unbelievable", "naïve", "日本語", "x=1;", "2024", "don't", "<s>", "</s>", "<|endoftext|>", "ﬁne", "🙂🙂", "\n", "\t", "", "", "a b", "\x1c"]
    made = [" ".join(choose.choices(words, k=choose.randint(1, 30))) for _ in range(200)]
    return [None, "", " ", "  ", "a", " a ", "a  b", "a \n b", "\n\nword", "word\n\n", "▁", "a▁b", "é", "�", "\x00", "a" * 3000, " " * 500,
            "one two three " * 400, *made, *made[:20]]


def plain(texts, files):
    import sentencepiece
    import tokenizers
    first, second = tokenizers.Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    symbols = packing.byte_symbols()
    rows, held = [], Counter()
    for text in texts:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            rows.append(((0, 0, 0, 0, ""), []))
            continue
        owner = [[k for k, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes)]
        links = sorted({*zip(*owner)})
        ends = [{*itertools.accumulate(map(len, side))} for side in (a_bytes, b_bytes)]
        cuts = sorted(ends[0] & ends[1])
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(ids[k]) for k in sorted({*o[low:high]})) for ids, o in zip((a, b), owner)))
        pairs = [(a[x], b[y]) for x, y in links]
        held.update({*pairs})
        rows.append(((len(a), len(b), len(cuts), len(links), ";".join(groups)), pairs))
    top = defaultdict(int)
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    return [r + (sum(held[p] == top[p[0]] for p in pairs), sum(held[p] for p in pairs)) for r, pairs in rows]


@pytest.mark.parametrize("lane", [1, 3, 1000])
def test_lanes_change_nothing(lane, monkeypatch):
    monkeypatch.setattr(alignment, "LANE", lane)
    choose = np.random.default_rng(lane)
    a, b = (np.unique(np.append(choose.integers(1, 600, 200), [300, 600])) for _ in range(2))
    found = alignment.align(a, b, np.array([0, np.searchsorted(a, 300) + 1]))
    owner = [np.searchsorted(x, np.arange(600), "right") for x in (a, b)]
    assert sorted(zip(*(x.tolist() for x in found[:2]))) == sorted({*zip(*(x.tolist() for x in owner))})
    both = np.intersect1d(a, b)
    assert (a[found[2]] == both).all() and (b[found[3]] == both).all()


@pytest.mark.parametrize("frequent", [1 << 20, 200, 0])
def test_alignment(spark, texts, files, frequent, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"a": F.lit("clash"), "n_best": F.lit(0)})
    rated = alignment.rate_links(alignment.align_tokens(docs.repartition(3), *files))
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in rated.collect()}
    assert found == dict(enumerate(plain(texts, files)))


def test_no_documents(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(alignment.align_tokens(empty, *files)).isEmpty()


def test_frequent_words_stay_cached(files, monkeypatch):
    """A worker that starts a new cache doesn't encode the words in use again."""
    monkeypatch.setattr(alignment, "CACHED", 20)
    encode, seen = alignment.Encoder(*files), Counter()
    library = encode._encode
    monkeypatch.setattr(encode, "_encode", lambda parts: seen.update(parts) or library(parts))
    fresh = alignment.Encoder(*files)
    for k in range(40):
        text = f"often seen w{k}a w{k}b w{k}c"
        assert encode(text) == fresh(text)
    assert seen["often"] == seen["seen"] == 1 and len(encode.known) + len(encode.older) < 60
