"""Evaluation of scored tickets and of demand forecasts.

Curves are built by aggregating to one row per distinct score first (a
partial aggregate), then taking running sums along descending score with the
distributed `ordered_scan`.  AUC and average precision are plain sums over
that table, so no per-point lag is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.ranking import ordered_scan

OUTCOMES = {"TP": (1, 1), "FP": (0, 1), "FN": (1, 0), "TN": (0, 0)}


def confusion_matrix(scored: DataFrame, y: str = "y_true", pred: str = "y_pred") -> DataFrame:
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "y_true int, y_pred int")
    counts = scored.groupBy(F.col(y).cast("int").alias("y_true"),
                            F.col(pred).cast("int").alias("y_pred")).agg(
        F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["y_true", "y_pred"], "left").select(
        "y_true", "y_pred", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(scored: DataFrame, y: str = "y_true", pred: str = "y_pred",
                           by: list[str] | None = None) -> DataFrame:
    """Accuracy and precision/recall/F1 of class 1; each ratio 0 on a zero denominator."""
    by = by or []
    yt, yp = F.col(y), F.col(pred)
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(yt == yp).alias("_ok"),
        F.count_if((yt == 1) & (yp == 1)).alias("_tp"),
        F.count_if((yt == 0) & (yp == 1)).alias("_fp"),
        F.count_if((yt == 1) & (yp == 0)).alias("_fn"),
    )
    p = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    r = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    out = agg.select(*by, "n", _ratio(F.col("_ok"), F.col("n")).alias("accuracy"),
                     p.alias("precision"), r.alias("recall"))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def score_points(scored: DataFrame, score: str = "y_proba", y: str = "y_true",
                 by: list[str] | None = None) -> DataFrame:
    """One row per distinct score: pos/neg at it and cumulative counts at >= it."""
    by = by or []
    pts = scored.groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) == 0).alias("neg")
    ).withColumn("_neg_t", -F.col("threshold"))
    ranked = ordered_scan(pts, ["_neg_t"], group=by, sums={"cum_pos": "pos", "cum_neg": "neg"},
                          rank_col="_i")
    totals = pts.groupBy(*by).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    out = ranked.join(F.broadcast(totals), by) if by else ranked.crossJoin(F.broadcast(totals))
    return out.drop("_neg_t", "_i")


def roc_curve(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    p = score_points(scored, by=by)
    return p.select(
        *by, "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), F.col("n_neg")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("n_pos")).alias("tpr"),
    )


def roc_auc(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """AUC = P(score_pos > score_neg) + 1/2 P(equal); NULL when a class is absent."""
    by = by or []
    p = score_points(scored, by=by)
    above = F.col("cum_pos") - F.col("pos")
    agg = p.groupBy(*by).agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"),
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_s"),
    )
    return agg.select(*by, F.col("n_pos").cast("long").alias("n_pos"),
                      F.col("n_neg").cast("long").alias("n_neg"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_s") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def pr_curve(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    p = score_points(scored, by=by)
    return p.select(
        *by, "threshold",
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("n_pos")).alias("recall"),
    )


def average_precision(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Step sum: sum over thresholds of (recall gain) x precision."""
    by = by or []
    p = score_points(scored, by=by)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = p.groupBy(*by).agg(F.first("n_pos").alias("n_pos"),
                             F.sum(F.col("pos") * prec).alias("_s"))
    return agg.select(*by, F.when(F.col("n_pos") > 0, F.col("_s") / F.col("n_pos")).alias("ap"))


def best_f1_threshold(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    """Threshold with the largest F1 (lowest on ties) and its gain over the cut."""
    pr = pr_curve(scored)
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + 1e-8)
    best = pr.withColumn("f1", f1).agg(
        F.max_by(F.struct("threshold", "f1"), F.struct("f1", -F.col("threshold"))).alias("b")
    )
    half = scored.agg(
        F.count_if((F.col("y_proba") >= cut) & (F.col("y_true") == 1)).alias("tp"),
        F.count_if(F.col("y_proba") >= cut).alias("sel"),
        F.count_if(F.col("y_true") == 1).alias("pos"),
    )
    ph = F.try_divide(F.col("tp").cast("double"), F.col("sel"))
    rh = F.try_divide(F.col("tp").cast("double"), F.col("pos"))
    f_half = F.when(F.col("sel") > 0, F.coalesce(2 * ph * rh / (ph + rh + 1e-8), F.lit(0.0))
                    ).otherwise(F.lit(0.0))
    out = best.crossJoin(half.select(f_half.alias("f1_at_half")))
    return out.select(F.col("b.threshold").alias("best_threshold"), F.col("b.f1").alias("best_f1"),
                      "f1_at_half", (F.col("b.f1") - F.col("f1_at_half")).alias("gain"))


def regression_metrics(pred: DataFrame, by: str = "model", y: str = "actual",
                       yhat: str = "predicted") -> DataFrame:
    ok = pred.where(F.col(y).isNotNull() & F.col(yhat).isNotNull())
    err = F.col(y).cast("double") - F.col(yhat)
    means = ok.groupBy(by).agg(F.avg(F.col(y).cast("double")).alias("_mean"))
    j = ok.join(F.broadcast(means), by)
    agg = j.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.sum((F.col(y) - F.col("_mean")) ** 2).alias("_sst"),
    )
    return agg.select(by, "n", "rmse", "mae",
                      F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


def error_analysis(scored: DataFrame) -> DataFrame:
    """FP and FN counts and shares by opening hour, district, type and overall."""
    outcome_fp = ((F.col("y_true") == 0) & (F.col("y_pred") == 1)).cast("int")
    outcome_fn = ((F.col("y_true") == 1) & (F.col("y_pred") == 0)).cast("int")
    base = scored.select(
        F.col("hour").cast("string").alias("hour"),
        F.coalesce("district_id", F.lit("unknown")).alias("district_id"),
        F.coalesce("type", F.lit("unknown")).alias("type"),
        F.lit("all").alias("all"),
        outcome_fp.alias("fp"), outcome_fn.alias("fn"),
    )
    long = base.unpivot(["fp", "fn"], ["hour", "district_id", "type", "all"], "dimension", "value")
    agg = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fp").cast("long").alias("n_fp"),
        F.sum("fn").cast("long").alias("n_fn"),
    )
    return agg.select("dimension", "value", "n", "n_fp", "n_fn",
                      (F.col("n_fp") / F.col("n")).alias("fp_share"),
                      (F.col("n_fn") / F.col("n")).alias("fn_share"))
