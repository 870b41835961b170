"""The first scheme's saved models, loaded again; one setting a search keeps it short."""

from collections import Counter

from logwarden.plans import web_models
from logwarden.plans.features import labelled_v1


def test_saved_models_score_all_labelled_events(spark, data_root, monkeypatch):
    monkeypatch.setattr(web_models, "GRID_V1", {"svm_c": [1.0], "kernel": ["linear"], "alpha": [1.0]})
    monkeypatch.setattr(web_models, "ENSEMBLE_SPACE", {"svm_c": [1.0], "kernel": ["linear"], "alpha": [1.0], "lr_c": [1.0]})
    folder = f"{data_root}/sf0.001"
    labels = Counter(r.label for r in labelled_v1(spark, folder).select("label").collect())
    found = web_models.save_web_models_v1(spark, folder).collect()
    assert sorted(r.recipe for r in found) == ["svm", "vote", "vote_grid", "vote_random"]
    assert {r.n for r in found} == {labels.total()}
    assert all(r.accuracy >= labels.most_common(1)[0][1] / labels.total() for r in found)
