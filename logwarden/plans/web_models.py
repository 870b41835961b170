"""Web-model recipes: holdout and cross-validated training, grid and random
searches of the soft-voting ensemble, saving, and scoring of tagged lines."""

from __future__ import annotations

import itertools
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.models import registry
from logwarden.models.common import load_model, save_model
from logwarden.models.linear import Problem, fit_together, linear_stage
from logwarden.models.web import fit_forest, fit_vote_members, training_frame, vote_setting_name
from logwarden.operators import metrics, sampling, web
from logwarden.operators.text_features import fit_tfidf, stop_words, word_term_stages
from logwarden.plans.features import labelled_v1, labelled_v2, naive_bayes_params
from logwarden.plans.tagged import arrival_bucket
from logwarden.operators.scan import keyed_streak
from logwarden.operators.tagged import scoring_fields
from logwarden.session import new_run_dir
from logwarden.sources.sinks import kept
from logwarden.sources.tables import read_table

SEED = 42
V2_CLASSES = 4
V1_CLASSES = 3

# Setting space of the served ensemble: SVM C x kernel x Bayes alpha x
# logistic C (96 settings), of which 20 are drawn.
ENSEMBLE_SPACE = {"svm_c": [0.1, 1.0, 10.0, 50.0], "kernel": ["linear", "rbf"],
                  "alpha": [0.1, 1.0, 10.0], "lr_c": [0.01, 0.1, 1.0, 10.0]}
# Grid of the first scheme's two-member vote (18 settings).
GRID_V1 = {"svm_c": [0.1, 1.0, 10.0], "kernel": ["linear", "rbf"], "alpha": [0.1, 1.0, 10.0]}
RANDOM_DRAWS = 20
# The first scheme's recipes without a search.
SVM_V1 = {"svm_c": 10.0, "kernel": "linear"}
VOTE_V1 = {**SVM_V1, "alpha": 1.0}


def all_settings(space: dict) -> list[dict]:
    keys = list(space)
    return [dict(zip(keys, values)) for values in itertools.product(*(space[k] for k in keys))]


def drawn_settings(space: dict, n: int = RANDOM_DRAWS, seed: int = SEED) -> list[dict]:
    """``n`` distinct settings drawn with ``seed``."""
    settings = all_settings(space)
    return random.Random(seed).sample(settings, min(n, len(settings)))


def rich_featurizer(with_count: bool = True, k: int | None = 5000, stop: bool = True, n_max: int = 2):
    def fit(train: DataFrame) -> PipelineModel:
        return fit_tfidf(train, word_term_stages("logs", n_max, stop_words() if stop else None), k,
                         count_col="count" if with_count else None)
    return fit


def _prepared(featurizer: PipelineModel, rows: DataFrame) -> DataFrame:
    return featurizer.transform(rows).select("record_id", F.col("label").cast("double").alias("label"),
                                             "features")


def _featurized_folds(rows: DataFrame, fold_col: str, folds: list[int], featurize) -> list[tuple[DataFrame, DataFrame]]:
    """Training and held-out vectors of each fold, under the features of its training rows."""
    def one_fold(f: int) -> tuple[DataFrame, DataFrame]:
        train, test = rows.filter(F.col(fold_col) != f), rows.filter(F.col(fold_col) == f)
        featurizer = featurize(train)
        return training_frame(_prepared(featurizer, train)), training_frame(_prepared(featurizer, test))

    with ThreadPoolExecutor(max(1, len(folds))) as pool:
        return list(pool.map(one_fold, folds))


def _release(frames: list[tuple[DataFrame, DataFrame]]) -> None:
    for frame in (f for pair in frames for f in pair):
        frame.unpersist()


def search_vote(rows: DataFrame, fold_col: str, folds: list[int], settings: list[dict], featurize,
                num_classes: int, balanced: bool) -> list[list[float]]:
    """Held-out accuracy of every setting on every fold: result[i][j] is
    setting i on fold j. The members of all folds are fitted together."""
    frames = _featurized_folds(rows, fold_col, folds, featurize)
    fitted = fit_vote_members([train for train, _ in frames], settings, num_classes, balanced)
    # Fold by fold: the plan of all members together takes much of the driver's memory.
    per_fold = [members.score(test, settings) for members, (_, test) in zip(fitted, frames, strict=True)]
    _release(frames)
    return [[accuracies[i] for accuracies in per_fold] for i in range(len(settings))]


def fit_vote_model(rows: DataFrame, setting: dict, featurize, num_classes: int, balanced: bool) -> PipelineModel:
    featurizer = featurize(rows)
    ftrain = training_frame(_prepared(featurizer, rows))
    members = fit_vote_members([ftrain], [setting], num_classes, balanced)[0]
    ftrain.unpersist()
    return members.model(setting, featurizer)


def _fit_one(ftrain: DataFrame, problem: Problem, num_classes: int, prefix: str) -> PipelineModel:
    """One linear model without calibration; it predicts the class with the highest score."""
    classes, found = fit_together([ftrain], [[problem]], balanced=True, calibrated=False)[0]
    return PipelineModel([linear_stage(ftrain.sparkSession, classes, found[problem], num_classes, prefix)])


def refit_and_save(spark: SparkSession, base_dir: str, name: str, rows: DataFrame, setting: dict, featurize,
                   num_classes: int, balanced: bool) -> str:
    """Fit the chosen setting on all rows and save the model; its path, which
    later jobs of the session find in the registry under ``name``."""
    model = fit_vote_model(rows, setting, featurize, num_classes, balanced)
    path = save_model(model, new_run_dir(spark, name.replace("_", "-")))
    registry.remember(name, base_dir, path)
    return path


def _best(means: list[float]) -> int:
    return max(range(len(means)), key=lambda i: (means[i], -i))


def _v2_group_folds(rows: DataFrame, k: int) -> DataFrame:
    return sampling.group_folds(rows.withColumn("grp", sampling.first_dotted_quad(F.col("logs"))), "grp", k)


def ensemble_search(spark: SparkSession, rows: DataFrame, k_folds: int):
    """Random search of the served ensemble over client-grouped folds:
    (settings, per-fold accuracies, winner index)."""
    folded = _v2_group_folds(rows, k_folds).checkpoint(eager=True)
    settings = drawn_settings(ENSEMBLE_SPACE)
    scores = search_vote(folded, "fold", list(range(k_folds)), settings, rich_featurizer(True),
                         V2_CLASSES, balanced=True)
    means = [sum(s) / len(s) for s in scores]
    return settings, scores, _best(means)


def train_ensemble(spark: SparkSession, base_dir: str):
    """Search, refit the winner on all rows, save. Returns (fold report, path)."""
    rows = labelled_v2(spark, base_dir).checkpoint(eager=True)
    settings, scores, best = ensemble_search(spark, rows, 4)
    path = refit_and_save(spark, base_dir, "web_ensemble", rows, settings[best], rich_featurizer(True),
                          V2_CLASSES, balanced=True)
    name = vote_setting_name(settings[best])
    report = spark.createDataFrame([(j, name, acc) for j, acc in enumerate(scores[best])],
                                   "fold int, setting string, accuracy double")
    return report, path


def train_web_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served web model: random search of the soft-voting ensemble with
    client-grouped folds; the winner is refitted on all rows and saved."""
    return train_ensemble(spark, base_dir)[0]


def ensemble_model_path(spark: SparkSession, base_dir: str) -> str:
    return registry.saved_model_path("web_ensemble", base_dir, lambda: train_ensemble(spark, base_dir)[1])


def _holdout(rows: DataFrame) -> DataFrame:
    return sampling.holdout(rows, ["record_id"], 0.3, SEED)


def train_web_ensemble_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served recipe on a 70/30 holdout with a 3-fold search on the training part."""
    rows = _holdout(labelled_v2(spark, base_dir)).checkpoint(eager=True)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    settings, _, best = ensemble_search(spark, train, 3)
    model = fit_vote_model(train, settings[best], rich_featurizer(True), V2_CLASSES, balanced=True)
    scored = model.transform(test).select(F.col("label").cast("double").alias("label"), "prediction")
    return metrics.accuracy(scored, "label", "prediction").select(F.col("n").alias("n_test"), "accuracy")


def train_web_svm_small(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balanced one-vs-rest linear SVM on unigrams (100 terms) plus count."""
    rows = kept(_holdout(labelled_v2(spark, base_dir)), "labelled-events")
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    featurizer = rich_featurizer(True, 100, True, 1)(train)
    ftrain = training_frame(_prepared(featurizer, train))
    model = _fit_one(ftrain, Problem("margins", 1.0), V2_CLASSES, "svm_")
    ftrain.unpersist()
    pred = model.transform(_prepared(featurizer, test)).select("label", F.col("svm_pred").alias("prediction"))
    return metrics.accuracy(pred, "label", "prediction").select(F.col("n").alias("n_test"), "accuracy")


def train_web_bayes_small(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes (alpha 1) on small features plus count; confusion matrix
    of the 30% holdout over labels 0-3."""
    rows = _holdout(labelled_v2(spark, base_dir)).checkpoint(eager=True)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    params = naive_bayes_params(train, 100, 1, 1.0)
    # Test vectors use the training vocabulary and document frequencies.
    vectors = _vectors_with_training_vocab(train, test, 100, 1)
    scores = (test.select("record_id", F.explode(F.array(*[F.lit(c) for c in range(V2_CLASSES)])).alias("c"))
              .join(params.select(F.col("label").alias("c"), "prior").distinct(), "c")
              .join(vectors.join(params.select(F.col("label").alias("c"), "idx", "log_prob"), "idx")
                    .groupBy("record_id", "c").agg(F.sum(F.col("value") * F.col("log_prob")).alias("s")),
                    ["record_id", "c"], "left")
              .withColumn("score", F.col("prior") + F.coalesce(F.col("s"), F.lit(0.0))))
    best = scores.groupBy("record_id").agg(F.max(F.struct(F.col("score"), -F.col("c"))).alias("b")) \
        .select("record_id", (-F.col("b.col2")).cast("int").alias("predicted"))
    pairs = test.select("record_id", F.col("label").alias("actual")).join(best, "record_id", "left") \
        .withColumn("predicted", F.coalesce(F.col("predicted"), F.lit(0)))
    return metrics.confusion(pairs, list(range(V2_CLASSES)), "actual", "predicted")


def _vectors_with_training_vocab(train: DataFrame, test: DataFrame, k: int, n_max: int) -> DataFrame:
    from logwarden.operators import text_features as tf
    from logwarden.plans.features import web_terms
    train_terms = web_terms(train, n_max).select("record_id", "terms")
    test_terms = web_terms(test, n_max).select("record_id", "terms")
    vocab = tf.top_vocabulary(train_terms, k)
    n_train = train_terms.select(F.count(F.lit(1))).scalar()
    dfreq = tf.term_counts(train_terms, "record_id").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = vocab.join(dfreq, "term").withColumn("idf", F.log((1.0 + n_train) / (1.0 + F.col("df"))) + 1.0)
    raw = tf.term_counts(test_terms, "record_id").join(F.broadcast(idf.select("term", "rank", "idf")), "term") \
        .withColumn("raw", F.col("tf") * F.col("idf"))
    from pyspark.sql import Window
    weights = raw.withColumn("value", F.col("raw") / F.sqrt(F.sum(F.col("raw") ** 2).over(Window.partitionBy("record_id")))) \
        .select("record_id", F.col("rank").alias("idx"), "value")
    size = vocab.select(F.count(F.lit(1)).cast("int")).scalar()
    counts = test.filter(F.col("count") != 0).select("record_id", size.alias("idx"),
                                                     F.col("count").cast("double").alias("value"))
    return weights.unionByName(counts)


def train_web_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balanced multinomial logistic regression (C 1) on rich features
    plus count; per-class report on the 30% holdout."""
    rows = kept(_holdout(labelled_v2(spark, base_dir)), "labelled-events")
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    featurizer = rich_featurizer(True)(train)
    ftrain = training_frame(_prepared(featurizer, train))
    model = _fit_one(ftrain, Problem("softmax", 1.0), V2_CLASSES, "lr_")
    ftrain.unpersist()
    scored = model.transform(_prepared(featurizer, test)) \
        .select(F.col("label").cast("int").alias("actual"), F.col("lr_pred").cast("int").alias("predicted"))
    present = sorted(r[0] for r in test.select(F.col("label").cast("int")).distinct().collect())
    report = metrics.class_report(scored, present, with_means=False, class_col="label")
    return report.withColumn("label", F.col("label").cast("int"))


def cv_web_forest(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Class-balanced random forest (100 trees) on rich features plus count
    under shuffled stratified 5-fold cross-validation; the model refitted on
    all rows is saved."""
    rows = sampling.stratified_folds(labelled_v2(spark, base_dir), "label", k, SEED).checkpoint(eager=True)
    accs = []
    for f in range(k):
        train, test = rows.filter(F.col("fold") != f), rows.filter(F.col("fold") == f)
        featurizer = rich_featurizer(True)(train)
        ftrain = training_frame(_prepared(featurizer, train))
        member = fit_forest(ftrain, 100, "rf_")
        ftrain.unpersist()
        scored = PipelineModel(member.stages).transform(_prepared(featurizer, test))
        accs.append(float(scored.agg(F.avg((F.col("rf_pred") == F.col("label")).cast("double"))).first()[0] or 0.0))
    featurizer = rich_featurizer(True)(rows)
    final = fit_forest(training_frame(_prepared(featurizer, rows)), 100, "rf_")
    save_model(PipelineModel(list(featurizer.stages) + final.stages), new_run_dir(spark, "web-forest"))
    per_fold = spark.createDataFrame([(str(f), a) for f, a in enumerate(accs)], "fold string, accuracy double")
    return metrics.fold_summary(per_fold)


def _v1_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.stratified_folds(labelled_v1(spark, base_dir), "label", 4).checkpoint(eager=True)


def train_web_svm_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    """First scheme: linear SVM (C 10) on unigram TF-IDF, stratified 4-fold.
    The SVM fitted on all rows, with calibrated probabilities, is saved."""
    rows = _v1_folds(spark, base_dir)
    frames = _featurized_folds(rows, "fold", [0, 1, 2, 3], rich_featurizer(False, None, False, 1))
    problem = Problem("margins", SVM_V1["svm_c"])
    fitted = fit_together([train for train, _ in frames], [[problem]] * 4, balanced=False, calibrated=False)
    out = []
    for f, ((classes, found), (_, test)) in enumerate(zip(fitted, frames, strict=True)):
        scored = linear_stage(spark, classes, found[problem], V1_CLASSES, "svm_").transform(test)
        out.append((f, float(scored.agg(F.avg((F.col("svm_pred") == F.col("label")).cast("double"))).first()[0] or 0.0)))
    _release(frames)
    refit_and_save(spark, base_dir, "web_svm_v1", rows, SVM_V1, rich_featurizer(False, None, False, 1), V1_CLASSES,
                   balanced=False)
    return spark.createDataFrame(out, "fold int, accuracy double")


def train_web_vote_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    """First scheme: soft vote of calibrated linear SVM (C 10) and naive
    Bayes (alpha 1) on unigram TF-IDF, stratified 4-fold. The vote fitted on
    all rows is saved."""
    rows = _v1_folds(spark, base_dir)
    featurize = rich_featurizer(False, None, False, 1)
    scores = search_vote(rows, "fold", [0, 1, 2, 3], [VOTE_V1], featurize, V1_CLASSES, balanced=False)
    refit_and_save(spark, base_dir, "web_vote_v1", rows, VOTE_V1, featurize, V1_CLASSES, balanced=False)
    return spark.createDataFrame([(f, a) for f, a in enumerate(scores[0])], "fold int, accuracy double")


def tune_grid_v1(spark: SparkSession, base_dir: str) -> tuple[DataFrame, str]:
    """Search, refit the winner on all rows, save: (setting report, path)."""
    rows = _v1_folds(spark, base_dir)
    settings = all_settings(GRID_V1)
    featurize = rich_featurizer(False, None, False, 2)
    scores = search_vote(rows, "fold", [0, 1, 2, 3], settings, featurize, V1_CLASSES, balanced=False)
    means = [sum(s) / len(s) for s in scores]
    best = _best(means)
    path = refit_and_save(spark, base_dir, "web_vote_grid_v1", rows, settings[best], featurize, V1_CLASSES, balanced=False)
    return spark.createDataFrame(
        [(s["svm_c"], s["kernel"], s["alpha"], m, i == best) for i, (s, m) in enumerate(zip(settings, means))],
        "svm_c double, kernel string, alpha double, mean_accuracy double, best boolean"), path


def tune_web_vote_grid_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    """First scheme: all 18 SVM / Bayes vote settings under stratified 4-fold
    cross-validation; the best is refitted on all rows and saved."""
    return tune_grid_v1(spark, base_dir)[0]


def tune_random_v1(spark: SparkSession, base_dir: str) -> tuple[DataFrame, str]:
    """Search, refit the winner on all rows, save: (setting report, path)."""
    rows = labelled_v1(spark, base_dir).withColumn("grp", sampling.first_dotted_quad(F.col("logs")))
    folded = sampling.group_folds(rows, "grp", 4).checkpoint(eager=True)
    settings = drawn_settings(ENSEMBLE_SPACE)
    featurize = rich_featurizer(False, 5000, True, 2)
    scores = search_vote(folded, "fold", [0, 1, 2, 3], settings, featurize, V1_CLASSES, balanced=True)
    means = [sum(s) / len(s) for s in scores]
    best = _best(means)
    path = refit_and_save(spark, base_dir, "web_vote_random_v1", folded, settings[best], featurize, V1_CLASSES, balanced=True)
    return spark.createDataFrame([(vote_setting_name(s), m, i == best)
                                  for i, (s, m) in enumerate(zip(settings, means))],
                                 "setting string, mean_accuracy double, best boolean"), path


def tune_web_vote_random_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    """First scheme: 20 drawn settings of the three-member vote, folds
    grouped by client; the best is refitted on all rows and saved."""
    return tune_random_v1(spark, base_dir)[0]


def score_saved(spark: SparkSession, rows: DataFrame, paths: dict[str, str]) -> DataFrame:
    """How often each saved model, loaded again, predicts the label of rows
    from their log text: recipe, n, accuracy."""
    logs, found = rows.select("logs", "label"), []
    for recipe, path in paths.items():
        right = (F.col("prediction") == F.col("label")).cast("double")
        found.append(load_model(path).transform(logs).agg(F.count(F.lit(1)).alias("n"), F.avg(right).alias("accuracy"))
                     .select(F.lit(recipe).alias("recipe"), "n", "accuracy").first())
    return spark.createDataFrame(found, "recipe string, n long, accuracy double")


def save_web_models_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first scheme's four models, fitted on all labelled events and saved
    with their features, each loaded again and scored on the same events.
    Models that a job of this session has saved already are not fitted again."""
    rows = labelled_v1(spark, base_dir).checkpoint(eager=True)

    def fitted(name: str, setting: dict) -> str:
        return refit_and_save(spark, base_dir, name, rows, setting, rich_featurizer(False, None, False, 1), V1_CLASSES,
                              balanced=False)

    recipes = {"svm": ("web_svm_v1", lambda: fitted("web_svm_v1", SVM_V1)),
               "vote": ("web_vote_v1", lambda: fitted("web_vote_v1", VOTE_V1)),
               "vote_grid": ("web_vote_grid_v1", lambda: tune_grid_v1(spark, base_dir)[1]),
               "vote_random": ("web_vote_random_v1", lambda: tune_random_v1(spark, base_dir)[1])}
    # Their solvers run many short jobs, which share the cores well.
    with ThreadPoolExecutor(len(recipes)) as pool:
        paths = dict(zip(recipes, pool.map(lambda r: registry.saved_model_path(r[0], base_dir, r[1]), recipes.values()), strict=True))
    return score_saved(spark, rows, paths)


def soft_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member probabilities (calibrated SVM, naive Bayes, logistic
    regression) and their soft vote for the 30% holdout of labelled events."""
    rows = kept(_holdout(labelled_v2(spark, base_dir)), "labelled-events")
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    setting = {"svm_c": 1.0, "kernel": "linear", "alpha": 1.0, "lr_c": 1.0}
    featurizer = rich_featurizer(True)(train)
    ftrain = training_frame(_prepared(featurizer, train))
    members = fit_vote_members([ftrain], [setting], V2_CLASSES, balanced=True)[0]
    ftrain.unpersist()
    svm, nb, lr = (m.prob_col for m in members.parts(setting))
    scored = members.model(setting, featurizer).transform(test)
    return scored.select("record_id", F.col("label").cast("int").alias("label"),
                         vector_to_array(F.col(svm)).alias("svm_probability"),
                         vector_to_array(F.col(nb)).alias("nb_probability"),
                         vector_to_array(F.col(lr)).alias("lr_probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def score_web_lines(tagged: DataFrame, model_path: str, count_mode: str = "streak") -> DataFrame:
    """Tagged web lines scored by the saved ensemble with the chosen count."""
    rows = scoring_fields(tagged).withColumn("status_int", F.col("status").try_cast("int"))
    if count_mode == "streak":
        counted = keyed_streak(rows, ["ip"], [F.col("event_id")], arrival_bucket(),
                               web.is_failed_login(F.col("url"), F.col("status_int")))
    elif count_mode == "prior_hits":
        from logwarden.plans.tagged import prior_hits_of
        counted = prior_hits_of(rows, ["ip", "url"])
    else:
        raise ValueError(f"unknown count mode {count_mode!r}")
    scored = load_model(model_path).transform(counted)
    return scored.select("event_id", F.col("logs").alias("log"), "count",
                         web.web_label_name(F.col("prediction").cast("int")).alias("predicted_label"))


def score_web_events(spark: SparkSession, base_dir: str, count_mode: str = "streak") -> DataFrame:
    """Tagged web lines scored by the saved web ensemble."""
    path = ensemble_model_path(spark, base_dir)
    return score_web_lines(read_table(spark, base_dir, "tagged_events"), path, count_mode)
