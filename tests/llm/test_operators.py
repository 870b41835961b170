"""Corpus operators against brute force on small invented rows, odd ones included."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logwarden.llm import (components, decontamination, filters, jaccard, language, packing, queries, repeats, search,
                           token_counts, toxicity, url_rules, warc)

RANDOM = random.Random(5)
VOCABULARY = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def sentence(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short, periodic and long texts, exact and near copies, and a shared passage."""
    base, shared = sentence(60).split(), sentence(25)
    near = [" ".join(w if k != 9 + 7 * i else "x" for k, w in enumerate(base)) for i in range(6)]
    return [None, "", " \n", "One two", "one TWO", "a" * 350, "ab " * 90, " ".join(base), " ".join(base), *near,
            *(f"{sentence(30)} {shared} {sentence(30)}é" for _ in range(8)), sentence(4000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_first_copies_stay():
    """A later copy, sent without its text, may arrive just before the first one."""
    lot = pa.table({"meets": [1, 2], "same": [9, 9], "doc_id": [5, 3], "start": [0, 0], "strings": pa.array([11, 11], pa.int32()),
                    "tile": pa.array([None, bytes(range(110))], pa.binary())})
    assert repeats._previous_factors(lot).to_pylist() == [{"doc_id": 5, "start": 0, "end": 110}]


def test_texts_of_copies_stay_behind(spark):
    """Only tiles whose anchor has differing texts are sent with theirs."""
    one, other = sentence(40), sentence(40)
    rows = spark.createDataFrame([(k, x) for k, x in enumerate([one, one, one, other, other[:150] + "x" + other[150:]])], "doc_id long, text string")
    anchors = {r.anchor: r.differ for r in repeats._repeated_anchors(rows.repartition(5)).collect()}
    of = lambda text: {int(a) for a in repeats.tiles(next(repeats.chunks(pa.array([text])))).anchors.view(np.int64)}
    assert of(one) <= anchors.keys() and not any(anchors[a] for a in of(one))
    assert any(anchors.get(a) for a in of(other))
    sent = repeats._tile_rows(rows.limit(3).repartition(3), *(filters.bitmap(repeats._repeated_anchors(rows).where(w), "anchor", 27) for w in ("true", "differ")),
                              spark.sparkContext.broadcast(np.zeros(0, np.uint64)))
    assert sent.agg(F.sum(F.length("tile"))).first()[0] == 0


def test_near_duplicates(docs, texts, empty):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {tuple(r) for r in jaccard.near_duplicates(docs.union(docs.limit(3))).collect()}
    assert found == {(k, len(s), group[k]) for k, s in enumerate(sets)}
    assert jaccard.near_duplicates(empty).isEmpty()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 40)] + [(3, 2), (7, 7)], "a long, b long")
    found = {tuple(r) for r in components.components(links).collect()}
    assert found == {(k, 10) for k in range(10, 41)} | {(2, 2), (3, 2)}


def test_repeats_are_cut_after_their_first_place(docs, texts, empty):
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            part = data[k:k + 100]
            if part in seen:
                gone[k:k + 100] = b"\x01" * 100
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[doc] = (len(data), sum(gone), sum(k for k, _ in itertools.groupby(gone)), kept)
    found = repeats.remove_repeats(docs.withColumn("kept", F.lit("clash"))).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert repeats.remove_repeats(empty).isEmpty()


def test_benchmark_passages_with_replaced_words(spark, empty):
    item, other = sentence(30), sentence(30)
    changed = " ".join("other" if k in (8, 19) else w for k, w in enumerate(item.split()))
    rows = [(1, f"{sentence(50)} {item.upper()}, {sentence(9)}"), (2, f"{sentence(5)} {changed}"), (3, sentence(300)), (4, None), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, other), (9, "too short"), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_words, round(r.similarity, 2)) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 7): (30, 1.0), (2, 7): (30, 0.93)}
    assert decontamination.contaminated(empty, items).isEmpty()


def longest_passage(text, item, share=0.75):
    """Words and equal words of the longest run with that share, over every pair of places."""
    best = (0, 0)
    for shift in range(1 - len(item), len(text)):
        same = [text[k + shift] == w if 0 <= k + shift < len(text) else None for k, w in enumerate(item)]
        for a, b in itertools.combinations(range(len(item) + 1), 2):
            if None not in same[a:b] and sum(same[a:b]) >= share * (b - a):
                best = max(best, (b - a, sum(same[a:b])))
    return best


def test_benchmark_passages_with_words_replaced_near_both_ends(spark):
    rows, items, expected = [], [], {}
    for k, (n, places) in enumerate([(16, (2, 13)), (15, (1, 13)), (17, (0, 2, 14, 16)), (20, (1, 3, 16, 18)), (18, (2, 8, 15)), (60, range(3, 60, 4))]):
        item = sentence(n).split()
        text = [*sentence(8).split(), *("other" if i in places else w for i, w in enumerate(item)), *sentence(8).split()]
        rows.append((k, " ".join(text)))
        items.append((k, " ".join(item)))
        expected[k, k] = longest_passage(text, item)
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.n_words, round(r.similarity * r.n_words)) for r in found} == expected


def test_masks_fit_between_replaced_words():
    """Every run of 12 words or more holds a run of 12 to 23 with the same share of equal words."""
    for n in range(1, 24):
        masks = decontamination.MASKS[max(low for low in decontamination.MASKS if low <= n)]
        seeds = [{k + i for i, fixed in enumerate(m) if fixed == "1"} for m in masks for k in range(n - len(m) + 1)]
        assert all(any(seed.isdisjoint(replaced) for seed in seeds) for replaced in itertools.combinations(range(n), n // 4))


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    items = {1: "Quokka", 2: "seven wombats", 5: "five small birds sing loudly", 9: "nine of these words stand in one short item",
             20: "春天来了小河里的水慢慢地流过石头和草地", 21: "แมวสีดำนอนอยู่บนหลังคา"}
    texts = {1: "a quokka!", 2: "here seven wombats sleep", 5: "then five small cats sing loudly again", 9: "x nine of those words stand on one short item y",
             20: "他说春天来了大河里的水慢慢地流过石头和草地然后走了", 21: "วันนี้แมวสีดำนอนอยู่บนหลังคาบ้าน", 30: "seven birds stand in the river 春天来了"}
    found = decontamination.contaminated(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                         spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in items}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(rng.normal(0, 0.2, (300, 16)))]
    rows += [(300, rows[5][1]), (301, None), (302, [float("nan")] * 16), (303, [None] * 16), (304, [0.5]), (305, [0.25])]
    found = search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 4).collect()
    whole = {k: np.floor(np.float32(v).astype(float) * 256).astype(int) for k, v in rows[:301] + rows[304:]}
    expected = set()
    for q in (x for x in whole if x % 50 == 4):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q and len(v) == len(whole[q]))[:5]
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/es/ok", "allow")],
                                  "host string, path string, verdict string")
    cases = {"http://a.EXAMPLE.org/es/x?y": ("example.org/es/", "block"), "http://example.org/es/okay": ("example.org/es/ok", "allow"),
             "https://b.org/#/es/": ("org/", "allow"), "http://notexample.org.net/es/": (None, "block"), "http://b.org": (None, "block"),
             "org/": (None, "block"), None: (None, "block"), "": (None, "block")}
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, *cases]], "url string, host string")
    found = url_rules.judge_urls(pages, rules, "block").collect()
    assert len(found) == 2 * len(cases) and all((r.rule, r.verdict) == cases[r.url] for r in found)


def test_listed_addresses(spark, tmp_path):
    """Every listed rule gives its own verdict."""
    cases = {"http://a.org/x": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"),
             "http://example.org/en/12": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
             "http://b.com/fr/": ("com/fr/", "allow"), "http://b.com/de/": ("com/de/", "block"), "http://b.com/": (None, "allow")}
    urls = list(cases)
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.url_verdicts(spark, str(tmp_path)).collect()
    assert {urls[r.page_id]: (r.rule, r.verdict) for r in found} == cases


def test_archives_round_trip(spark, tmp_path):
    """Pages come back whole in small segments, also one that quotes an archive."""
    pages = [(1, "http://a/ b", "x" * 500), (2, None, "x" * 500), (3, "http://c", None), (4, "http://d", "short"), (5, "http://e", "short"),
             (6, "http://f", "quoted\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 300),
             (7, "http://g", "ends in\r\n\r\nWARC/1.1")]
    path = str(tmp_path / "archives")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment=90)
    records = {int(re.match(r"<urn:page:(\d+)", r.record_id)[1]): r for r in warc.read_warc(spark, path).collect()}
    assert {k: r.type for k, r in records.items()} == {1: "response", 2: "revisit", 3: "response", 4: "response", 5: "response", 6: "response", 7: "response"}
    assert records[2].refers_to == records[1].record_id and all(r.whole for r in records.values())
    for page, _, html in pages:
        if page != 2:
            assert bytes(records[page].payload) == (html or "").encode()
            assert records[page].digest == "sha256:" + hashlib.sha256((html or "").encode()).hexdigest()
    assert warc.unchunked(b"5\r\nab") == (b"ab", False)


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


ODD_TEXTS = ["a  b ", " x", "▁a ▁", "<s> </s>", "tab\t\n two", "½ cup 3²", "a<|endoftext|> b", "it's  'll", "漢字 кириллица 🙂"]


def test_token_counts(spark, docs, texts):
    import sentencepiece
    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame([(t, 1) for t in texts + ODD_TEXTS], "text string, n_tokens int")
    assert all(r.n_tokens == len(library.encode(r.text or "")) for r in token_counts.count_tokens(rows, model).collect())


def test_long_runs_of_blanks_are_encoded():
    from tokenizers import Tokenizer
    file = tokenizer("byte_bpe_50k.json").decode()
    text = "a" + " " * 1_000_000 + "b"
    assert packing.Encoder(file)(text) == np.array(Tokenizer.from_str(file).encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing(spark, docs, texts, empty):
    from tokenizers import Tokenizer
    file = tokenizer("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(file)
    every = dict(enumerate(texts + ODD_TEXTS))
    rows = spark.createDataFrame(list(every.items()), "doc_id long, text string")
    pieces = packing.pack_documents(rows, file, capacity=64, keep_ids=True).collect()
    for doc, text in every.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.piece)
        assert b"".join(bytes(p.ids) for p in own) == np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert all(p.length == 64 for p in own[1:])
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        own.sort()
        assert own[0][0] == 0 and sum(own[-1]) <= 64 and all(sum(a) == b[0] for a, b in itertools.pairwise(own))
    assert len(sequences) <= -(-sum(p.length for p in pieces) // 64) + 2
    assert packing.pack_documents(empty, file).isEmpty()


def test_plan_needs_no_more_sequences_than_best_fit_piece_by_piece():
    planned = fitted = 0
    for _ in range(50):
        counts = {RANDOM.randint(1, 100): RANDOM.randint(1, 30) for _ in range(40)}
        places = packing.plan(counts, 100)
        assert sum(p.count for p in places) == sum(counts.values())
        planned += len({p.sequence + k // p.each for p in places for k in range(p.count)})
        rooms = []
        for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
            room = min((r for r in rooms if r >= size), default=None)
            if room is not None:
                rooms.remove(room)
            rooms.append((100 if room is None else room) - size)
        fitted += len(rooms)
    assert planned <= fitted


def test_language(spark, empty):
    """Two invented languages that share most letters."""
    def text(lang):
        return " ".join("".join(RANDOM.choices("aeiost" if lang == "xa" else "aeurnk", k=5)) for _ in range(20))
    rows = [(text(lang), lang) for lang in ("xa", "xb") for _ in range(40)] + [(None, "xa"), ("text", None)]
    models = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(text(x), x) for x in ("xa", "xb") * 10] + [(None, "und"), ("12 !", "und"), ("", "und")], "text string, expected string")
    assert language.identify(asked, models).where("lang_pred != expected or score not between 0 and 1").isEmpty()
    limits = language.calibrate(spark.createDataFrame(rows[:80], "text string, lang string"), models)
    strange = spark.createDataFrame([("zzz qqq www xyz " * 9,)], "text string")
    assert language.identify(strange, models, limits=limits).first().lang_pred == "und"
    assert language.identify(empty, language.fit(empty.withColumn("lang", F.lit("x")))).isEmpty()


def test_toxicity(spark):
    """Invented insults count only beside a group's name, which single weights can't tell."""
    rows = []
    for k in range(800):
        insult, group = k % 2, k // 2 % 2
        rows.append((k, f"{sentence(12)} {'grobian' * insult} {'zorbs' * group} {sentence(5)}", insult * group))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = toxicity.fit_on_labels(frame.where("doc_id < 600"), frame.where("doc_id < 600").select("doc_id", "toxic"))
    scored = toxicity.score(frame.where("doc_id >= 600"), machine)
    assert scored.where("(score >= 0.5) = (toxic = 1)").count() >= 190
    odd = spark.createDataFrame([(None, 9.0), ("", 9.0)], "text string, score double")
    assert toxicity.score(odd, machine).where("score between 0 and 0.5").count() == 2
    assert toxicity.fit(frame.where("doc_id < 0").select("text", F.col("toxic").alias("label"))).bias == 0
