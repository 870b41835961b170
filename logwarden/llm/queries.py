"""The package's jobs over the tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import (alignment, decontamination, jaccard, language, packing, repeats, search, token_counts, toxicity,
                           url_rules, warc)
from logwarden.session import new_run_dir

# Hosts and beginnings of paths whose pages are taken or left out.
URL_RULES = """SELECT * FROM VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block') AS rules(host, path, verdict)"""
TOKENS_WANTED = 4096


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold by the id's text, to keep some documents out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _tokenizer(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return search.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_rules.judge_urls(_read(spark, folder, "pages"), spark.sql(URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one context."""
    counted = token_counts.count_tokens(_read(spark, folder, "documents").select("doc_id", "text"), _tokenizer("piece_bpe_32k.model", tokenizers))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKENS_WANTED).alias("over_limit"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontamination.contaminated(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occurred earlier."""
    return repeats.remove_repeats(_read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard.near_duplicates(_read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, with each record's payload."""
    path = new_run_dir(spark, "archives")
    warc.write_warc(_read(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, "^<urn:page:([^:]*)", 1).try_cast("long")
    whole = F.when(F.col("whole"), True).otherwise(F.raise_error(F.concat(F.lit("record not whole: "), F.coalesce("record_id", F.lit("no id")))))
    records = warc.read_warc(spark, path).where(whole).select(
        "record_id", "type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"))
    full = records.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("d"))
    return records.join(full, "refers_to", "left").select(
        page("record_id").alias("page_id"), F.coalesce("n", "payload_bytes").alias("payload_bytes"),
        F.coalesce("d", "payload_digest").alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from models of two thirds of the documents."""
    docs = _read(spark, folder, "documents")
    held_out = _fold(3) == 1
    models = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from labels of four fifths of the documents."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    machine = toxicity.fit_on_labels(docs, _read(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, machine).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizers).decode())


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are."""
    aligned = alignment.align_tokens(_read(spark, folder, "documents").select("doc_id", "text"),
                                     _tokenizer("byte_bpe_50k.json", tokenizers).decode(), _tokenizer("piece_bpe_32k.model", tokenizers))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "a", "b", "times")
    return alignment.rate_links(kept).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
