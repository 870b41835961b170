"""Physical plans of the main batch jobs: JVM-only evaluation, pruned scans
and broadcast lookups."""

import re

import pytest

from logwarden.operators.text_features import tfidf_long
from logwarden.plans import icmp, web


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [web.web_attack_summary, web.client_threat_profile, icmp.flood_alerts,
                                 ])
def test_batch_jobs_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_access_scan_reads_two_columns(spark, sf001):
    text = plan_text(web.web_attack_summary(spark, sf001))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", text))
    assert "struct<record_id:bigint,value:string>" in schemas
    assert all("agent" not in s and "topic" not in s for s in schemas if "value" in s)


def test_weights_move_documents_once(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["b"])], "id long, terms array<string>")
    vocabulary = spark.createDataFrame([("a", 0), ("b", 1)], "term string, rank int")
    weights = tfidf_long(docs, "id", vocabulary, vocab_bound=2)
    # Once for the weights and once, the same rows, for the document frequencies.
    moved = re.findall(r"hashpartitioning\((id#[^)]*)\), (\w+)", plan_text(weights))
    assert len(moved) == 2 and all("term" not in keys and why == "REPARTITION_BY_COL" for keys, why in moved)
    assert {(r.id, r.term) for r in weights.collect()} == {(1, "a"), (1, "b"), (2, "b")}


def test_weights_sort_no_terms(spark):
    """Documents stay whole until their weights are known."""
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["b"]), (2, ["b", "c"])], "id long, terms array<string>")
    vocabulary = spark.createDataFrame([("a", 0), ("b", 1)], "term string, rank int")
    weights = tfidf_long(docs, "id", vocabulary, vocab_bound=2)
    assert "Window" not in plan_text(weights)
    assert {(r.id, r.term) for r in weights.collect()} == {(1, "a"), (1, "b"), (2, "b")}


def test_label_corrections_parse_once(spark, sf001):
    assert "RLIKE" in plan_text(web.late_event_policy(spark, sf001))
    assert "RLIKE" not in plan_text(web.correct_live_labels(spark, sf001))
