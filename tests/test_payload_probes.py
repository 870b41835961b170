"""The scripting model on labelled payloads that it wasn't trained on."""

from collections import Counter

from pyspark.sql import functions as F

from logwarden.operators import sampling
from logwarden.plans import payload_models
from logwarden.plans.payloads import clean_payload_samples


def test_probes_are_the_held_out_payloads(spark, sf001):
    strict = payload_models.validate_xss_model(spark, sf001)
    rows = strict.collect()
    held_out = sampling.holdout(clean_payload_samples(spark, sf001).where("label in (0, 2)"), ["query", "label"]).where("split = 'test'")
    assert Counter((r.query, r.label) for r in rows) == Counter((r.query, r.label) for r in held_out.collect())
    assert all(r.prediction == (2 if r.probability >= 0.7 else 0) for r in rows)
    by_text = {}
    for r in rows:  # neither case nor outer white space changes a verdict
        assert abs(by_text.setdefault(r.query.strip().lower(), r.probability) - r.probability) < 1e-9
    loose = payload_models.validate_xss_model(spark, sf001, 0.3)
    assert loose.where("prediction = 2").count() >= strict.where("prediction = 2").count() > 0
    summary = payload_models.probe_accuracy(strict).first()
    commonest = Counter(r.label for r in rows).most_common(1)[0][1]
    assert summary.n == len(rows) and summary.percent_right >= 100 * commonest / len(rows)
    assert strict.where(F.col("probability").isNull()).count() == 0
