"""Web text features and folds for the web models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import sampling, web
from logwarden.operators import text_features as tf
from logwarden.sources.sinks import kept
from logwarden.sources.tables import read_table


def labelled_v2(spark: SparkSession, base_dir: str) -> DataFrame:
    events = web.parse_access_strict(read_table(spark, base_dir, "web_access"))
    return web.labelled_events_v2(events).select("record_id", "ip", "logs", "count", "label")


def labelled_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    events = web.parse_access_strict(read_table(spark, base_dir, "web_access"))
    return web.labelled_events_v1(events).select("record_id", "logs", "label")


def web_terms(docs: DataFrame, n_max: int = 2, stop: bool = True) -> DataFrame:
    stages = tf.word_term_stages("logs", n_max, tf.stop_words() if stop else None)
    return tf.apply_stages(docs, stages)


def materialized_terms(docs: DataFrame, n_max: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Terms per record, written once to the shared folder: the vocabulary,
    document frequencies and weights all read them, and the parse and streak
    behind them are not recomputed for each."""
    return kept(web_terms(docs, n_max).select("record_id", "terms", *extra), "terms")


def word_ngrams(spark: SparkSession, base_dir: str, n_max: int = 2) -> DataFrame:
    """Lower-case word n-grams without stop words of each labelled record."""
    return web_terms(labelled_v2(spark, base_dir), n_max).select("record_id", "terms")


def top_vocabulary(spark: SparkSession, base_dir: str, k: int = 5000, n_max: int = 2) -> DataFrame:
    """The k most frequent web terms with their counts and ranks."""
    terms = web_terms(labelled_v2(spark, base_dir), n_max)
    return tf.top_vocabulary(terms, k).select("term", "n", "rank")


def _weights(docs: DataFrame, k: int, n_max: int) -> DataFrame:
    terms = materialized_terms(docs, n_max)
    vocab = tf.top_vocabulary(terms, k)
    return tf.tfidf_long(terms, "record_id", vocab, vocab_bound=k)


def tfidf_weights(spark: SparkSession, base_dir: str, k: int = 5000, n_max: int = 2) -> DataFrame:
    """Normalised TF-IDF weights of vocabulary terms per record, long form."""
    return _weights(labelled_v2(spark, base_dir), k, n_max).select("record_id", "term", "weight")


def count_vectors_long(docs: DataFrame, k: int, n_max: int) -> DataFrame:
    """Model input vectors in long form: TF-IDF weights at the vocabulary
    ranks, then the raw streak count at index k (non-zero entries only).
    Also returns the vocabulary size k as a scalar-subquery column."""
    terms = materialized_terms(docs, n_max, ("count",))
    vocab = tf.top_vocabulary(terms, k).checkpoint(eager=True)
    size = vocab.select(F.count(F.lit(1)).cast("int")).scalar()
    weights = tf.tfidf_long(terms, "record_id", vocab, vocab_bound=k).select(
        "record_id", F.col("rank").alias("idx"), F.col("weight").alias("value"))
    counts = terms.filter(F.col("count") != 0).select(
        "record_id", size.alias("idx"), F.col("count").cast("double").alias("value"))
    return weights.unionByName(counts), size


def count_feature_vectors(spark: SparkSession, base_dir: str, k: int = 5000, n_max: int = 2) -> DataFrame:
    """TF-IDF weights followed by the raw failed-login streak count."""
    vectors, _ = count_vectors_long(labelled_v2(spark, base_dir), k, n_max)
    return vectors.filter(F.col("value") != 0).select("record_id", "idx", "value")


def naive_bayes_params(docs: DataFrame, k: int = 100, n_max: int = 1, alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes parameters from long-form count vectors:
    (label, idx, prior, log_prob)."""
    docs = docs.select("record_id", "logs", "count", "label").checkpoint(eager=True)
    vectors, size = count_vectors_long(docs, k, n_max)
    n_features = size + 1
    labelled = vectors.join(docs.select("record_id", "label"), "record_id")
    per_feature = labelled.groupBy("label", "idx").agg(F.sum("value").alias("s_cf"))
    per_label = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    totals = labelled.groupBy("label").agg(F.sum("value").alias("s_c"))
    n_all = docs.select(F.count(F.lit(1))).scalar()
    grid = per_label.select("label", "n_c", F.explode(F.sequence(F.lit(0), n_features - 1)).alias("idx"))
    return (grid.join(per_feature, ["label", "idx"], "left").join(totals, "label", "left")
            .select("label", F.col("idx").cast("int").alias("idx"),
                    F.log(F.col("n_c") / n_all).alias("prior"),
                    F.log((F.coalesce(F.col("s_cf"), F.lit(0.0)) + alpha)
                          / (F.coalesce(F.col("s_c"), F.lit(0.0)) + alpha * n_features)).alias("log_prob")))


def fit_naive_bayes_web(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes parameters on the small web features (unigrams, 100 terms,
    plus count), smoothing 1."""
    return naive_bayes_params(labelled_v2(spark, base_dir), 100, 1, 1.0)


def stratified_folds(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """First-scheme records dealt into k folds per label."""
    rows = labelled_v1(spark, base_dir)
    return sampling.stratified_folds(rows, "label", k).select("record_id", "label", "fold")


def group_folds(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Served-scheme records in k folds, each client in one fold."""
    rows = labelled_v2(spark, base_dir).withColumn("grp", sampling.first_dotted_quad(F.col("logs")))
    return sampling.group_folds(rows, "grp", k).select("record_id", "grp", "fold")
