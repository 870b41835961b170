"""Documents with repeated or missing ids in the stages that compare documents."""

import random

import corpus_pipeline

RANDOM = random.Random(8)


def sentence(n):
    return " ".join("".join(RANDOM.choices("abdeiklmnorstu", k=6)) for _ in range(n))


def test_rows_with_repeated_or_missing_ids_are_examined(spark, tmp_path):
    first, second, third, item, passage = (sentence(40) for _ in range(5))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage, *rows):
        docs = spark.createDataFrame([(k, text, len(text)) for k, text in rows], "doc_id long, text string, n_chars long")
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    # A row twice, another text with its id, and copies without an id.
    kept = left(corpus_pipeline.drop_near_duplicates, (1, first), (1, first), (1, second), (2, third), (None, third), (None, item), (None, item))
    assert kept == sorted([(1, first), (1, second), (2, third), (None, item)], key=str)
    kept = left(corpus_pipeline.cut_repeats, (1, f"{first} {passage}"), (None, f"{passage} {second}"))
    assert kept[0] == (1, f"{first} {passage}") and kept[1][0] is None and passage not in kept[1][1] and second in kept[1][1]
    kept = left(corpus_pipeline.drop_leaks, (1, first), (None, f"{second} {item}"), (None, third))
    assert kept == sorted([(1, first), (None, third)], key=str)
