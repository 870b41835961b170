"""Models, vote, metrics and text features on small rows built here."""

import math
from collections import Counter

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from logwarden.models import payload
from logwarden.operators import text_features as tf


DOCS = [(1, "10.0.0.1 GET /profile?user_id=2 200 512 -", 0, 0),
        (2, "10.0.0.1 POST /vulnerable_login 200 99 http://shop.example/login", 3, 3),
        (3, "10.0.0.2 GET / 404 12 http://shop.example/", 0, 1),
        (4, "10.0.0.2 GET /profile 200 512 -", 0, 2),
        (5, "x y z", 0, 0)]


def direct_tfidf(docs, k, stop):
    import re
    terms = {}
    for rid, logs, _, _ in docs:
        words = [w for w in re.findall(r"\w\w+", logs.lower()) if w not in stop]
        terms[rid] = words
    counts = Counter(t for ws in terms.values() for t in ws)
    vocab = [t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]]
    n = len(docs)
    dfreq = Counter(t for ws in terms.values() for t in set(ws))
    out = {}
    for rid, ws in terms.items():
        tfc = Counter(w for w in ws if w in vocab)
        raw = {t: c * (math.log((1 + n) / (1 + dfreq[t])) + 1) for t, c in tfc.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            out[(rid, t)] = v / norm
    return out, vocab


def test_tfidf_long_form_and_vectors_agree_with_direct_computation(spark):
    stop = tf.stop_words()
    docs = spark.createDataFrame(DOCS, "record_id long, logs string, count long, label int")
    expected, vocab = direct_tfidf(DOCS, 6, set(stop))
    terms = tf.apply_stages(docs, tf.word_term_stages("logs", 1, stop))
    voc = tf.top_vocabulary(terms, 6)
    assert [r["term"] for r in voc.orderBy("rank").collect()] == vocab
    long_form = {(r["record_id"], r["term"]): r["weight"] for r in tf.tfidf_long(terms, "record_id", voc).collect()}
    assert long_form.keys() == expected.keys()
    assert all(long_form[k] == pytest.approx(v) for k, v in expected.items())
    featurizer = tf.fit_tfidf(docs, tf.word_term_stages("logs", 1, stop), 6, count_col="count")
    vectors = {r["record_id"]: r["v"] for r in
               featurizer.transform(docs).select("record_id", vector_to_array("features").alias("v")).collect()}
    for (rid, term), w in expected.items():
        assert vectors[rid][vocab.index(term)] == pytest.approx(w)
    assert vectors[2][len(vocab)] == 3.0


def test_naive_bayes_parameters_closed_form(spark):
    from logwarden.plans.features import count_vectors_long, naive_bayes_params
    docs = spark.createDataFrame(DOCS, "record_id long, logs string, count long, label int")
    params = {(r["label"], r["idx"]): (r["prior"], r["log_prob"]) for r in naive_bayes_params(docs, 6, 1, 1.0).collect()}
    vectors, _ = count_vectors_long(docs, 6, 1)
    values = [(r["record_id"], r["idx"], r["value"]) for r in vectors.collect()]
    labels = {d[0]: d[3] for d in DOCS}
    n_features = 7
    for c in set(labels.values()):
        n_c = sum(1 for v in labels.values() if v == c)
        s_c = sum(v for rid, _, v in values if labels[rid] == c)
        for f in range(n_features):
            s_cf = sum(v for rid, idx, v in values if labels[rid] == c and idx == f)
            prior, log_prob = params[(c, f)]
            assert prior == pytest.approx(math.log(n_c / len(DOCS)))
            assert log_prob == pytest.approx(math.log((s_cf + 1) / (s_c + n_features)))


def test_ranks_of_a_whole_vocabulary(spark):
    """All terms ranked in several ranges as one sort would rank them."""
    words = [f"w{i}" for i in range(500) for _ in range(1 + i % 7)]
    docs = spark.createDataFrame([(words[i::9],) for i in range(9)], "terms array<string>")
    counts = Counter(words)
    expected = sorted(counts, key=lambda w: (-counts[w], w))
    found = tf.top_vocabulary(docs, None).collect()
    assert [r.term for r in sorted(found, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in found) == list(range(500))


def test_a_vocabulary_without_limit_comes_from_a_bounded_sample(spark):
    docs = spark.range(4000).selectExpr("concat('term', id) AS text")
    terms = [len(tf.fit_tfidf(docs, tf.word_term_stages("text", 1), None, vocabulary_rows=n).stages[-3].vocabulary) for n in (4000, 1000)]
    assert terms[0] == 4000 and 850 < terms[1] < 1150


def test_tree_training_is_spread_by_its_binned_size(spark):
    rows = spark.range(1000).selectExpr("cast(id as string) query", "1 label").coalesce(1)
    assert payload.spread_for_trees(rows, 100).rdd.getNumPartitions() == 1
    # 1000 rows of 100 terms take 400 KB in bins.
    sizes = payload.spread_for_trees(rows, 100, 20_000).rdd.mapPartitions(lambda x: [sum(1 for _ in x)]).collect()
    assert len(sizes) == 20 and sum(sizes) == 1000 and max(sizes) <= 60


def test_few_partitions_for_the_scripting_model(spark):
    """Each of them sends a coefficient for every term in every step."""
    rows = spark.range(0, 1000, 1, 16)
    assert payload.gathered(rows, 1000).rdd.getNumPartitions() == 1
    assert payload.gathered(rows, 1000, 300).rdd.getNumPartitions() == 4
