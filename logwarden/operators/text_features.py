"""Text features: terms, vocabulary, TF-IDF (long form and as MLlib vectors).

TF-IDF here is raw term count x (ln((1 + N) / (1 + df)) + 1), L2-normalised
per document, N being the number of documents and df the number of documents
holding the term. Spark's ``IDF`` lacks the ``+ 1``, so the weights are
applied with ``ElementwiseProduct`` after a ``CountVectorizerModel`` built
from a vocabulary chosen here. The whole featurizer is a ``PipelineModel`` of
JVM stages (plus one parameter-only tokenizer stage) and saves and loads as
one unit.
"""

from __future__ import annotations

import math
from pathlib import Path

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, NGram, Normalizer,
                                RegexTokenizer, SQLTransformer, StopWordsRemover, VectorAssembler)
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.functions.tokenize import INJECTION_SCAN, MARKUP_SCAN
from logwarden.operators.sampling import at_most
from logwarden.operators.scan import numbered

WORD_PATTERN = r"(?U)\w\w+"
# Training rows that a vocabulary without a size limit is read from.
VOCABULARY_ROWS = 1 << 18


def stop_words() -> list[str]:
    """The English stop list of the web models."""
    path = Path(__file__).resolve().parent.parent / "functions" / "stop_words_english.txt"
    return [w for line in path.read_text().splitlines() if not line.startswith("#")
            for w in line.split()]


class ScanTokenizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Pattern-preserving tokenizer stage (``markup``: lower-cased input;
    ``injection``: original case). Runs as one JVM regex expression."""

    scan = Param(Params._dummy(), "scan", "markup or injection", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, scan="markup"):
        super().__init__()
        self._setDefault(scan="markup")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = F.col(self.getInputCol())
        if self.getOrDefault(self.scan) == "markup":
            tokens = F.regexp_extract_all(F.lower(text), F.lit(MARKUP_SCAN), 0)
        else:
            tokens = F.regexp_extract_all(text, F.lit(INJECTION_SCAN), 0)
        return dataset.withColumn(self.getOutputCol(), tokens)


def _ngram_stages(words_col: str, n_max: int, out: str) -> list:
    stages = []
    parts = [words_col]
    for n in range(2, n_max + 1):
        stages.append(NGram(n=n, inputCol=words_col, outputCol=f"{out}_{n}g"))
        parts.append(f"{out}_{n}g")
    stages.append(SQLTransformer(statement=f"SELECT *, concat({', '.join(parts)}) AS {out} FROM __THIS__"))
    return stages


def word_term_stages(text_col: str, n_max: int = 2, stop: list[str] | None = None,
                     out: str = "terms") -> list:
    """Lower-case words of 2+ word characters, stop words removed, then 1- to
    n_max-grams (unigrams first)."""
    stages = [RegexTokenizer(inputCol=text_col, outputCol=f"{out}_w0", pattern=WORD_PATTERN,
                             gaps=False, toLowercase=True, minTokenLength=1)]
    if stop:
        stages.append(StopWordsRemover(inputCol=f"{out}_w0", outputCol=f"{out}_w", stopWords=stop,
                                       caseSensitive=True))
    else:
        stages.append(SQLTransformer(statement=f"SELECT *, {out}_w0 AS {out}_w FROM __THIS__"))
    return stages + _ngram_stages(f"{out}_w", n_max, out)


def token_term_stages(text_col: str, scan: str, n_max: int, out: str = "terms") -> list:
    """Pattern-preserving tokens, then 1- to n_max-grams."""
    return [ScanTokenizer(inputCol=text_col, outputCol=f"{out}_w", scan=scan)] + \
        _ngram_stages(f"{out}_w", n_max, out)


def apply_stages(df: DataFrame, stages: list) -> DataFrame:
    return PipelineModel(stages).transform(df)


def frequent_terms(terms: DataFrame, k: int | None, terms_col: str = "terms") -> DataFrame:
    """The k most frequent terms (all when k is None) with their counts, most
    frequent first, ties by term in code point order."""
    counts = (terms.select(F.explode(terms_col).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    ordered = counts.orderBy(F.col("n").desc(), F.col("term").asc())
    return ordered if k is None else ordered.limit(k)


def top_vocabulary(terms: DataFrame, k: int | None, terms_col: str = "terms") -> DataFrame:
    """The k most frequent terms (all when k is None), ties by term in code
    point order: term, n, 0-based rank."""
    return numbered(frequent_terms(terms, k, terms_col), [F.col("n").desc(), F.col("term").asc()], "rank")


def term_counts(docs: DataFrame, id_col: str, terms_col: str = "terms") -> DataFrame:
    """(id, term, tf) for every term occurrence group of each document. The
    terms move once, as whole documents; what follows by id needn't move them."""
    return (docs.select(id_col, terms_col).repartition(id_col).select(id_col, F.explode(terms_col).alias("term"))
            .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def tfidf_long(docs: DataFrame, id_col: str, vocab: DataFrame, terms_col: str = "terms",
               vocab_bound: int | None = None) -> DataFrame:
    """Normalised TF-IDF weights of vocabulary terms in long form:
    (id, term, rank, weight), document frequencies taken over ``docs``.

    Every task holds the vocabulary when ``vocab_bound`` (its largest possible
    size, e.g. k) is known to be small; otherwise it is joined, which is left
    to adaptive execution."""
    from logwarden.operators.enrich import BROADCAST_MAX_ROWS
    if vocab_bound is not None and vocab_bound <= BROADCAST_MAX_ROWS:
        return _tfidf_by_document(docs, id_col, vocab, terms_col)
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    tf = term_counts(docs, id_col, terms_col)
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    vocab_idf = (vocab.select("term", "rank").join(dfreq, "term", "left")
                 .withColumn("idf", F.log((1.0 + n_docs) / (1.0 + F.coalesce(F.col("df"), F.lit(0)))) + 1.0)
                 .select("term", "rank", "idf"))
    raw = tf.join(vocab_idf, "term").withColumn("raw", F.col("tf") * F.col("idf"))
    norm = Window.partitionBy(id_col)
    return raw.withColumn("weight", F.col("raw") / F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(norm))) \
        .select(id_col, "term", "rank", "weight")


def _tfidf_by_document(docs: DataFrame, id_col: str, vocab: DataFrame, terms_col: str) -> DataFrame:
    """``tfidf_long`` for a vocabulary that every task can hold. A document
    stays one row until its weights are known: a row for each of its terms
    would take many times the room in the sorts that add them up again."""
    terms = [r["term"] for r in vocab.select("term", "rank").orderBy("rank").collect()]
    whole = docs.select(id_col, terms_col).repartition(id_col).groupBy(id_col).agg(F.flatten(F.collect_list(terms_col)).alias("_terms"))
    counter = CountVectorizerModel.from_vocabulary(terms or ["\u0000"], inputCol="_terms", outputCol="_tf")
    counts = counter.transform(whole).select(id_col, F.unwrap_udt("_tf").alias("_tf")).select(id_col, "_tf.indices", "_tf.values")
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    dfreq = counts.select(F.explode("indices").alias("rank")).groupBy("rank").agg(F.count(F.lit(1)).alias("df"))
    vocab_idf = vocab.select("rank").join(F.broadcast(dfreq), "rank", "left").select(
        "rank", (F.log((1.0 + n_docs) / (1.0 + F.coalesce(F.col("df"), F.lit(0)))) + 1.0).alias("idf"))
    idf = vocab_idf.agg(F.sort_array(F.collect_list(F.struct("rank", "idf"))).alias("x")).select("x.idf").scalar()
    raw = counts.withColumn("_idf", idf).select(
        id_col, "indices", F.zip_with("indices", "values", lambda rank, n: n * F.get("_idf", rank)).alias("_raw"))
    norm = F.sqrt(F.aggregate("_raw", F.lit(0.0), lambda total, x: total + x * x))
    weights = (raw.select(id_col, norm.alias("_norm"), F.explode(F.arrays_zip("indices", "_raw")).alias("x"))
               .select(id_col, F.col("x.indices").alias("rank"), (F.col("x._raw") / F.col("_norm")).alias("weight")))
    return weights.join(F.broadcast(vocab.select("term", "rank")), "rank").select(id_col, "term", "rank", "weight")


def fit_tfidf(train: DataFrame, term_stages: list, k: int | None, count_col: str | None = None,
              terms_col: str = "terms", features_col: str = "features",
              vocabulary_rows: int = VOCABULARY_ROWS) -> PipelineModel:
    """Fit the featurizer on training rows: vocabulary (top-k, or every term)
    and smoothed IDF from those rows only; optionally append a raw count.

    A vocabulary of every term is part of the model and grows with the rows it
    comes from, so with k None it and its IDF are taken from a sample of about
    ``vocabulary_rows`` rows when there are more."""
    with_terms = apply_stages(train, term_stages).select(terms_col).cache()
    fitted_on = with_terms if k is not None else at_most(with_terms, vocabulary_rows)
    n_docs = fitted_on.count()
    vocab = frequent_terms(fitted_on, k, terms_col)
    dfreq = (fitted_on.select(F.array_distinct(terms_col).alias("t"))
             .select(F.explode("t").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    # The vocabulary and its weights become model parameters on the driver.
    rows = vocab.join(dfreq, "term").orderBy(F.col("n").desc(), "term").select("term", "df").collect()
    with_terms.unpersist()
    terms = [r["term"] for r in rows]
    idf = [math.log((1.0 + n_docs) / (1.0 + r["df"])) + 1.0 for r in rows]
    if not terms:
        terms, idf = ["\u0000"], [0.0]
    stages = list(term_stages) + [
        CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="_tf"),
        ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="_tf", outputCol="_tfidf_raw"),
        Normalizer(p=2.0, inputCol="_tfidf_raw", outputCol="_tfidf" if count_col else features_col),
    ]
    if count_col:
        stages.append(SQLTransformer(
            statement=f"SELECT *, CAST({count_col} AS DOUBLE) AS _count_d FROM __THIS__"))
        stages.append(VectorAssembler(inputCols=["_tfidf", "_count_d"], outputCol=features_col))
    return PipelineModel(stages)


def fit_featurized_pipeline(train: DataFrame, featurizer: PipelineModel, classifier) -> PipelineModel:
    """Fit ``classifier`` on featurized rows and return featurizer + model as
    one PipelineModel."""
    model = Pipeline(stages=[classifier]).fit(featurizer.transform(train))
    return PipelineModel(list(featurizer.stages) + list(model.stages))
