"""Resolution models: baseline, forest and boosted classifiers, tuning, explanation.

Every model trains on the training-year matrix of the feature job and is
judged on the test year.  Fitted models are saved to a model store below the
shared checkpoint folder, keyed by the input folder, and reused within a
session; SHAP values are computed on the executors from the saved ensemble.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens import storage
from ticketlens.functions.hashing import uniform_hash
from ticketlens.operators import explain, metrics, models
from ticketlens.operators.boosted_trees import BoostedTrees
from ticketlens.operators.boosting import compare_settings
from ticketlens.operators.forest import Forest
from ticketlens.plans.inputs import TicketData
from ticketlens.plans.prioritization import model_comparison
from ticketlens.plans.resolution import (
    FeatureSet,
    feature_set,
    load_fitted,
    open_tickets,
    scoring_features,
    store_feature_set,
    store_fitted,
)


#: Labeled tickets that the search for boosted-tree settings compares them on.
TUNING_ROWS = 200_000


def model_store(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return storage.work_path(spark, "models", tag)


def _split(fs: FeatureSet, name: str) -> DataFrame:
    return fs.matrix.where(F.col("split") == name)


def _fitted(spark: SparkSession, data_dir: str, name: str, fit):
    """Fit once per session and folder; save the model and its feature state."""
    data = TicketData.of(spark, data_dir)
    key = f"model:{name}"
    if key not in data.derived:
        model = fit()
        path = f"{model_store(spark, data_dir)}/{name}"
        model.write().overwrite().save(path)
        store_fitted(feature_set(spark, data_dir), f"{path}_features")
        data.derived[key] = (model, path)
    return data.derived[key]


def _predictions(spark, data_dir, name, fit, keep=("y_true",)) -> DataFrame:
    fs = feature_set(spark, data_dir)
    model, _ = _fitted(spark, data_dir, name, fit)
    test = _split(fs, "test").withColumn("y_true", F.col("resolved").cast("int"))
    return models.predict_proba(model, test, fs.feature_columns, keep=list(keep))


def _logistic(spark, data_dir):
    fs = feature_set(spark, data_dir)
    return lambda: models.logistic_baseline(_split(fs, "train"), fs.feature_columns)


def at_most(rows: DataFrame, bound: int, seed: int = 42) -> DataFrame:
    """About `bound` of the rows, drawn by ticket_id; all of them when they are fewer."""
    return rows.where(uniform_hash(seed, "ticket_id") < bound / max(1, rows.count()))


def _forest(spark, data_dir):
    fs = feature_set(spark, data_dir)
    return lambda: models.forest_classifier(_split(fs, "train"), fs.feature_columns)


def _boosted(spark, data_dir, preset):
    fs = feature_set(spark, data_dir)
    return lambda: models.boosted_classifier(_split(fs, "train"), fs.feature_columns, preset)


def fitted_boosted(spark: SparkSession, data_dir: str, preset: str):
    """The boosted model of a preset, fitted on the training year."""
    return _fitted(spark, data_dir, f"boosted_{preset}", _boosted(spark, data_dir, preset))[0]


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, "logistic", _logistic(spark, data_dir)).select(
        "ticket_id", "y_true", "y_proba", "y_pred")


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir, "forest", _forest(spark, data_dir)).select(
        "ticket_id", "y_true", "y_proba", "y_pred")


def boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    in_parallel(spark, {p: (lambda p=p: _fitted(spark, data_dir, f"boosted_{p}",
                                                _boosted(spark, data_dir, p)))
                        for p in models.BOOSTED_PRESETS})
    parts = []
    for preset in models.BOOSTED_PRESETS:
        p = _predictions(spark, data_dir, f"boosted_{preset}", _boosted(spark, data_dir, preset))
        parts.append(p.select(F.lit(preset).alias("preset"), "ticket_id", "y_true", "y_proba",
                              "y_pred"))
    return parts[0].unionByName(parts[1])


def _folds(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    from ticketlens.operators.sampling import assign_folds

    fs = feature_set(spark, data_dir)
    train = _split(fs, "train")
    folds = assign_folds(train.select("ticket_id", "resolved"), k=k, seed=42)
    return train.join(folds.select("ticket_id", "fold"), "ticket_id")


def in_parallel(spark: SparkSession, tasks: dict):
    """Run independent fits as concurrent Spark jobs (as CrossValidator's
    `parallelism` does); each fit is a chain of small jobs, so running them
    side by side keeps the executors busy."""
    width = max(1, min(len(tasks), spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=width) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def cv_auc(train: DataFrame, features: list[str], k: int, fit) -> DataFrame:
    """fold, n_train, n_valid, auc per fold and the mean AUC."""
    spark = train.sparkSession

    def one_fold(f: int):
        tr = train.where(F.col("fold") != f)
        va = train.where(F.col("fold") == f).withColumn("y_true", F.col("resolved").cast("int"))
        model = fit(tr)
        pred = models.predict_proba(model, va, features, keep=["y_true"])
        auc = metrics.roc_auc(pred).collect()[0]["auc"]
        return (f, tr.count(), va.count(), float(auc) if auc is not None else None)

    done = in_parallel(spark, {f: (lambda f=f: one_fold(f)) for f in range(k)})
    rows = [done[f] for f in range(k)]
    df = spark.createDataFrame(rows, "fold int, n_train bigint, n_valid bigint, auc double")
    mean = df.agg(F.avg("auc").alias("mean_auc"))
    return df.crossJoin(mean)


def cross_validated_auc(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold stratified CV AUC of the 'deep' boosted preset on the training year."""
    fs = feature_set(spark, data_dir)
    train = storage.cut_lineage(_folds(spark, data_dir, k))
    return cv_auc(train, fs.feature_columns, k,
                  lambda tr: models.boosted_classifier(tr, fs.feature_columns, "deep"))


def tune_boosted(spark: SparkSession, data_dir: str, trials: int = 50, k: int = 5,
                 seed: int = 42, trees: tuple[int, int] = (100, 500), max_rows: int = TUNING_ROWS) -> DataFrame:
    """Seeded random search maximising CV AUC, then a refit on all training rows.

    Every fit is made in a task of its own.  It sets a tenth of its rows aside
    and ends when they stop gaining, so most fits need far fewer trees than
    their limit.  Settings are compared on about `max_rows` training tickets;
    the best one is fitted again on all of them, with as many trees as its
    folds needed on average.

    Returns one row per trial (its settings and mean AUC) with the chosen one
    flagged; the refitted model is saved as 'boosted_tuned'.  The search runs
    once per session and folder.
    """
    data, fs = TicketData.of(spark, data_dir), feature_set(spark, data_dir)
    key = f"tuning:{trials}:{k}:{seed}:{trees}:{max_rows}"
    if key in data.derived:
        return data.derived[key]
    held = uniform_hash(seed + 1, "ticket_id") < 0.1
    train = storage.cut_lineage(at_most(_folds(spark, data_dir, k), max_rows).withColumn("held", held))
    grid = models.random_param_maps(trials, seed, trees)
    fits = compare_settings(train, models.assemble(train, fs.feature_columns), fs.feature_columns, grid, k, seed)
    done = {r["setting"]: r for r in fits.groupBy("setting").agg(F.avg("auc").alias("auc"), F.avg("trees_used").alias("used")).collect()}
    best = max(done, key=lambda i: (done[i]["auc"] if done[i]["auc"] is not None else -1.0, -i))
    needed = {i: max(1, round(r["used"])) for i, r in done.items()}
    params = {name: value for name, value in grid[best].items() if name != "maxIter"}
    _fitted(spark, data_dir, "boosted_tuned", lambda: models.boosted_classifier(
        _split(fs, "train"), fs.feature_columns, "deep", trees=needed[best], **params))
    rows = [(i, p["maxIter"], needed[i], p["maxDepth"], p["stepSize"], p["subsamplingRate"], float(p["featureSubsetStrategy"]),
             p["minInstancesPerNode"], p["minInfoGain"], done[i]["auc"], i == best) for i, p in enumerate(grid)]
    data.derived[key] = data.keep(spark.createDataFrame(
        rows, "trial int, trees int, trees_used int, max_depth int, step_size double, subsampling_rate double, "
              "feature_share double, min_rows_per_leaf int, min_info_gain double, mean_auc double, chosen boolean"))
    return data.derived[key]


def train_resolution_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all classifiers, choose the best non-baseline by F1 on a training
    selection fold (never the test year), and write its test predictions.

    Candidates are fitted on four fifths of the training year and compared on
    the remaining fifth; the chosen one is fitted again on the whole training
    year, scores the test year and is saved as the chosen model.
    """
    fs = feature_set(spark, data_dir)
    feats = fs.feature_columns
    folds = storage.cut_lineage(_folds(spark, data_dir, 5))
    fit_part = folds.where(F.col("fold") != 0)
    select_part = folds.where(F.col("fold") == 0).withColumn("y_true",
                                                             F.col("resolved").cast("int"))
    tuned = tune_boosted(spark, data_dir).where("chosen").first()
    candidates = {
        "logistic": lambda tr: models.logistic_baseline(tr, feats),
        "forest": lambda tr: models.forest_classifier(tr, feats),
        "boosted_deep": lambda tr: models.boosted_classifier(tr, feats, "deep"),
        "boosted_wide": lambda tr: models.boosted_classifier(tr, feats, "wide"),
        "boosted_tuned": lambda tr: models.boosted_classifier(
            tr, feats, "deep", trees=tuned["trees_used"], maxDepth=tuned["max_depth"], stepSize=tuned["step_size"],
            subsamplingRate=tuned["subsampling_rate"], featureSubsetStrategy=str(tuned["feature_share"]),
            minInstancesPerNode=tuned["min_rows_per_leaf"], minInfoGain=tuned["min_info_gain"]),
    }
    root = model_store(spark, data_dir)
    fitted = in_parallel(spark, {name: (lambda fit=fit: fit(fit_part))
                                 for name, fit in candidates.items()})
    preds = []
    for name, model in fitted.items():
        model.write().overwrite().save(f"{root}/selection/{name}")
        preds.append(models.predict_proba(model, select_part, feats, keep=["y_true"])
                     .withColumn("model", F.lit(name)))
    sel = preds[0]
    for p in preds[1:]:
        sel = sel.unionByName(p)
    comparison = model_comparison(
        sel.withColumn("model", F.when(F.col("model") == "logistic", "baseline")
                       .otherwise(F.col("model"))))
    comparison = storage.cut_lineage(comparison)
    comparison.write.mode("overwrite").parquet(f"{root}/comparison")
    chosen = comparison.where("is_best").select("model").first()[0]
    model, path = _fitted(spark, data_dir, chosen, lambda: candidates[chosen](_split(fs, "train")))
    spark.createDataFrame([(chosen, path, type(model).__name__)],
                          "model string, path string, kind string").coalesce(1).write.mode(
        "overwrite").parquet(f"{root}/chosen")
    test = _split(fs, "test").withColumn("y_true", F.col("resolved").cast("int"))
    out = models.predict_proba(model, test, feats, keep=["y_true"]).select(
        "ticket_id", F.lit(chosen).alias("model"), "y_true", "y_proba", "y_pred")
    out = TicketData.of(spark, data_dir).keep(out)
    out.write.mode("overwrite").parquet(f"{root}/test_predictions")
    store_feature_set(fs, f"{root}/features")
    return out


_MODEL_KINDS = {
    "BoostedTrees": BoostedTrees,
    "GBTClassificationModel": GBTClassificationModel,
    "RandomForestClassificationModel": RandomForestClassificationModel,
    "Forest": Forest,
    "LogisticRegressionModel": LogisticRegressionModel,
}


def stored_model(spark: SparkSession, data_dir: str):
    """The saved model and its path: the one `train_resolution_models` chose,
    or else the 'deep' boosted model, fitted now if the store has none."""
    root = model_store(spark, data_dir)
    if storage.is_complete(spark, f"{root}/chosen"):
        row = spark.read.parquet(f"{root}/chosen").first()
        return _MODEL_KINDS[row["kind"]].load(row["path"]), row["path"]
    path = f"{root}/boosted_deep"
    if not (storage.is_complete(spark, f"{path}_features/rain_p95") and storage.is_complete(spark, f"{path}/cuts")):
        _fitted(spark, data_dir, "boosted_deep", _boosted(spark, data_dir, "deep"))
    return BoostedTrees.load(path), path


def score_tickets(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                  still_open: bool = False) -> DataFrame:
    """Score the test year's tickets, or those still open, from the model store.

    The model, encodings, rates, medians, flags and scaler are all read back,
    so a new session scores tickets without fitting anything.
    """
    data = TicketData.of(spark, data_dir)
    model, path = stored_model(spark, data_dir)
    rows, columns = scoring_features(data, open_tickets(data) if still_open else None,
                                     load_fitted(spark, f"{path}_features"))
    kind = "open" if still_open else "test"
    out = data.keep(models.predict_proba(model, rows.where(F.col("split") == kind), columns, threshold).select(
        "ticket_id", "y_proba", "y_pred"))
    out.write.mode("overwrite").parquet(f"{model_store(spark, data_dir)}/scored_{kind}")
    return out


def native_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    fs = feature_set(spark, data_dir)
    model, _ = _fitted(spark, data_dir, "forest", _forest(spark, data_dir))
    return explain.native_importance(model.featureImportances, fs.feature_columns, spark)


def _attributions(spark: SparkSession, data_dir: str, model, path: str) -> DataFrame:
    """SHAP values of the test tickets, in log-odds for boosted trees and in
    shares of the probability for a forest."""
    fs = feature_set(spark, data_dir)
    trees, weights = explain.read_ensemble(spark, path)
    scale = 2.0 if isinstance(model, (BoostedTrees, GBTClassificationModel)) else 1.0
    return explain.by_feature(TicketData.of(spark, data_dir).keep(
        explain.shap_arrays(_split(fs, "test"), trees, weights, fs.feature_columns, scale=scale)), fs.feature_columns)


def _shap(spark: SparkSession, data_dir: str) -> DataFrame:
    data = TicketData.of(spark, data_dir)
    if "shap" not in data.derived:
        data.derived["shap"] = _attributions(
            spark, data_dir, *_fitted(spark, data_dir, "boosted_deep", _boosted(spark, data_dir, "deep")))
    return data.derived["shap"]


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shap(spark, data_dir)


def shap_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return explain.shap_importance(_shap(spark, data_dir), top)


def shap_dependence(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    shap = _shap(spark, data_dir)
    return explain.shap_dependence(shap, explain.shap_importance(shap, top), top)


def compare_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return explain.compare_importance(native_importance(spark, data_dir),
                                      shap_importance(spark, data_dir, top), top)


def explain_resolution_model(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Explain the model that `train_resolution_models` chose, or else the 'deep' boosted one.

    Writes its native importances, SHAP dependence data and error analysis,
    and returns both rankings of its features side by side.
    """
    root, fs = storage.fresh_path(spark, "explanation"), feature_set(spark, data_dir)
    model, path = stored_model(spark, data_dir)
    shap = _attributions(spark, data_dir, model, path)
    importance = storage.cut_lineage(explain.shap_importance(shap, top))
    explain.shap_dependence(shap, importance, 3).write.mode("overwrite").parquet(f"{root}/dependence")
    native = explain.native_importance(model.featureImportances, fs.feature_columns, spark)
    native.write.mode("overwrite").parquet(f"{root}/native")
    test = _split(fs, "test").withColumn("y_true", F.col("resolved").cast("int"))
    errors = models.predict_proba(model, test, fs.feature_columns, keep=["y_true", "hour", "district_id", "type"])
    metrics.error_analysis(errors).write.mode("overwrite").parquet(f"{root}/errors")
    return explain.compare_importance(native, importance, top)
