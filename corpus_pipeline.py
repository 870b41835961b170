"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept and decides on all of it:
toxic documents go, one document of each group of near-duplicates stays,
passages that occurred earlier are cut out, documents with benchmark passages
go, and the rest is tokenised and packed. A stage takes (spark, docs, sf_dir)
and returns the columns of documents; the last returns packed pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import decontamination, jaccard, packing, repeats, toxicity
from logwarden.llm.filters import with_ids
from logwarden.llm.storage import stored


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Documents with a doc_id each that no other has, and the given one as _given_id.

    Rows without an id, and different texts with the same one, get a number made
    from both that comes after all usual ids. Rows equal in id and text are one.
    """
    given = docs.withColumn("_given_id", F.col("doc_id"))
    unclear = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "unclear-ids")
    if unclear.isEmpty():
        return given
    number = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("_given_id", "text"), 2)
    shared = unclear.where("doc_id is not null")
    renamed = (given.where("doc_id is null").union(with_ids(given.where("doc_id is not null"), "doc_id", shared).select(*given.columns))
               .dropDuplicates(["_given_id", "text"]).withColumn("doc_id", number))
    return stored(given.where("doc_id is not null").join(shared, "doc_id", "left_anti").select(*given.columns).union(renamed), "own-ids")


def with_given_ids(docs: DataFrame, names: list[str]) -> DataFrame:
    """The named columns, with the ids that with_own_ids was given."""
    return docs.select(*(F.col("_given_id").alias(c) if c == "doc_id" else F.col(c) for c in names))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored under 0.5 by a classifier fitted on the labelled ones."""
    machine = toxicity.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, machine, into="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    own = with_own_ids(docs)
    others = jaccard.near_duplicates(own).where("doc_id != component_id").select("doc_id")
    return with_given_ids(own.join(others, "doc_id", "left_anti"), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 100 bytes or more that occurred earlier. A
    character cut in two goes as a whole, and so does a text with nothing left."""
    own = with_own_ids(docs)
    names = own.columns

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x if x is None or not n else kept.decode("utf-8", "ignore")
                     for x, kept, n in zip(*(batch.column(c).to_pylist() for c in ("text", "kept", "n_removed")), strict=True)]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array(texts, pa.string())}
            yield pa.record_batch([columns[c] for c in names], names)

    cut = repeats.remove_repeats(own).where("n_removed = 0 or n_removed < n_bytes")
    return with_given_ids(cut.mapInArrow(decoded, own.schema), docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    own = with_own_ids(docs)
    leaks = decontamination.contaminated(own, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return with_given_ids(own.join(leaks, "doc_id", "left_anti"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens: each piece with its place."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
