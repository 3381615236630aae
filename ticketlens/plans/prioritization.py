"""Evaluation and prioritization queries over scored test tickets.

Scored tickets come from a model's test predictions joined with the test
feature context; for reproducible reports they can also come from the fixed
stand-in scorer (`standin_scores`), which these queries use by default.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens import storage
from ticketlens.operators import metrics, priority
from ticketlens.plans.resolution import (
    STANDIN_CTES_SQL,
    STANDIN_STATE,
    ResolutionInputs,
    feature_rows,
    open_tickets,
    standin_scored,
    standin_state,
)
from ticketlens.plans.inputs import TicketData, with_inputs


def scored_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scored test tickets, materialized once per session and folder."""
    return ResolutionInputs.of(TicketData.of(spark, data_dir)).scored


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scored_tickets(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(scored_tickets(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(scored_tickets(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(scored_tickets(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(scored_tickets(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.average_precision(scored_tickets(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_f1_threshold(scored_tickets(spark, data_dir))


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_analysis(scored_tickets(spark, data_dir))


def model_comparison(predictions: DataFrame) -> DataFrame:
    """One metric row per model; is_best = highest F1 among non-baseline models."""
    cls = metrics.classification_metrics(predictions, by=["model"]).drop("n")
    auc = metrics.roc_auc(predictions, by=["model"]).select("model", F.col("auc").alias("roc_auc"))
    ap = metrics.average_precision(predictions, by=["model"]).select(
        "model", F.col("ap").alias("average_precision"))
    m = cls.join(auc, "model").join(ap, "model")
    # Highest f1, ties to the smallest model name; one row over a per-model table.
    best = m.where(F.col("model") != "baseline").orderBy(F.col("f1").desc(), "model").limit(1)
    best = best.select(F.col("model").alias("_best"))
    return m.join(F.broadcast(best), m["model"] == best["_best"], "left").select(
        "model", "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision",
        F.col("_best").isNotNull().alias("is_best"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in model against the constant training-rate baseline."""
    ri = ResolutionInputs.of(TicketData.of(spark, data_dir))
    scored = ri.scored
    _, prior = ri.encoder
    standin = scored.select(F.lit("standin").alias("model"), "ticket_id", "y_true", "y_proba",
                            "y_pred")
    base = scored.select("ticket_id", "y_true").crossJoin(F.broadcast(prior)).select(
        F.lit("baseline").alias("model"), "ticket_id", "y_true", F.col("g").alias("y_proba"),
        (F.col("g") >= 0.5).cast("int").alias("y_pred"))
    return model_comparison(standin.unionByName(base))


def _components(scored: DataFrame) -> DataFrame:
    """Score components of a scored table, materialized for the passes that follow."""
    return storage.cut_lineage(priority.priority_components(scored))


def shared_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the folder's scored tickets, built once per session."""
    ri = ResolutionInputs.of(TicketData.of(spark, data_dir))
    if "components" not in ri.data.derived:
        ri.data.derived["components"] = _components(ri.scored)
    return ri.data.derived["components"]


def priority_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return priority.priority_components(scored_tickets(spark, data_dir))


def equity_from_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity of test tickets from the training district-rate table."""
    ri = ResolutionInputs.of(TicketData.of(spark, data_dir))
    rates, _ = ri.district_rates
    test = ri.of_split("test").select("ticket_id", "district_id")
    return priority.equity_from_rates(test, rates)


def priority_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return priority.priority_score(shared_components(spark, data_dir))


def priority_queue(spark: SparkSession, data_dir: str, budget: float = 0.20) -> DataFrame:
    scores = priority.priority_score(shared_components(spark, data_dir))
    return priority.priority_queue(scores, budget)


def budget_metrics(spark: SparkSession, data_dir: str, budget: float = 0.20) -> DataFrame:
    scored = scored_tickets(spark, data_dir)
    scores = priority.priority_score(shared_components(spark, data_dir))
    return priority.budget_metrics(priority.priority_queue(scores, budget), scored)


def random_baseline(spark: SparkSession, data_dir: str, budget: float = 0.20, draws: int = 100,
                    seed: int = 42) -> DataFrame:
    return priority.random_baseline(scored_tickets(spark, data_dir), budget, draws, seed)


def _random_draws(scored: DataFrame, budget: float, draws: int, seed: int) -> DataFrame:
    """Totals of the random queues, stored for the reports that share them."""
    k = priority.queue_size(scored.count(), budget)
    return storage.cut_lineage(priority.random_draws(scored, k, draws, seed))


def territorial_coverage(spark: SparkSession, data_dir: str, budget: float = 0.20,
                         draws: int = 100, seed: int = 42) -> DataFrame:
    scored = scored_tickets(spark, data_dir)
    queue = priority.priority_queue(
        priority.priority_score(shared_components(spark, data_dir)), budget)
    return priority.territorial_coverage(scored, queue, _random_draws(scored, budget, draws, seed),
                                         draws)


def strategy_comparison(spark: SparkSession, data_dir: str, budget: float = 0.20,
                        draws: int = 100, seed: int = 42) -> DataFrame:
    scored = scored_tickets(spark, data_dir)
    queue = priority.priority_queue(
        priority.priority_score(shared_components(spark, data_dir)), budget)
    queue = storage.cut_lineage(queue)
    drawn = _random_draws(scored, budget, draws, seed)
    return priority.strategy_comparison(
        priority.budget_metrics(queue, scored),
        priority.random_baseline(scored, budget, draws, seed, drawn=drawn),
        priority.territorial_coverage(scored, queue, drawn, draws),
    )


def weight_sensitivity(spark: SparkSession, data_dir: str, budget: float = 0.20) -> DataFrame:
    scored = scored_tickets(spark, data_dir)
    return priority.weight_sensitivity(shared_components(spark, data_dir), scored, budget)


def score_distribution(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    scored = scored_tickets(spark, data_dir)
    comps = shared_components(spark, data_dir)
    return priority.score_distribution(comps, priority.priority_score(comps), scored, bins)


def gain_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_tickets(spark, data_dir)
    return priority.gain_curve(priority.priority_score(shared_components(spark, data_dir)),
                               scored)


class MisalignedPredictions(ValueError):
    """Predictions and feature rows do not match one to one by ticket_id."""


def align_predictions(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Join predictions to their feature rows, failing unless they match one to one."""
    p_ids = predictions.select("ticket_id")
    f_ids = features.select("ticket_id")
    issues = (
        p_ids.join(f_ids, "ticket_id", "left_anti").select(F.lit("prediction_only").alias("k"))
        .unionByName(f_ids.join(p_ids, "ticket_id", "left_anti").select(
            F.lit("feature_only").alias("k")))
        .unionByName(p_ids.groupBy("ticket_id").count().where("count > 1").select(
            F.lit("duplicate_prediction").alias("k")))
        .unionByName(f_ids.groupBy("ticket_id").count().where("count > 1").select(
            F.lit("duplicate_feature").alias("k")))
    )
    bad = issues.groupBy("k").count().collect()
    if bad:
        raise MisalignedPredictions(
            "predictions and features differ: " + ", ".join(f"{r['k']}={r['count']}" for r in bad))
    return predictions.join(features, "ticket_id")


def prioritize_scored(scored: DataFrame, budget: float = 0.20, out_root: str | None = None,
                      draws: int = 100, seed: int = 42) -> DataFrame:
    """Score every ticket, select the budget queue and optionally write the reports."""
    comps = _components(scored)
    scores = priority.priority_score(comps)
    ranked = priority.rank_by_score(scores)
    n = scored.count()
    k = priority.queue_size(n, budget)
    out = comps.join(ranked.select("ticket_id", "priority_score", "rank"), "ticket_id").select(
        "ticket_id", "p_delay", "urgency", "equity", "context", "priority_score", "rank",
        (F.col("rank") <= k).alias("selected"))
    if out_root:
        out = storage.cut_lineage(out)
        queue = out.where("selected").select("rank", "ticket_id", "priority_score")
        queue.write.mode("overwrite").parquet(f"{out_root}/priority_queue")
        drawn = _random_draws(scored, budget, draws, seed)
        priority.strategy_comparison(
            priority.budget_metrics(queue, scored),
            priority.random_baseline(scored, budget, draws, seed, drawn=drawn),
            priority.territorial_coverage(scored, queue, drawn, draws),
        ).write.mode("overwrite").parquet(f"{out_root}/strategy_comparison")
        priority.weight_sensitivity(comps, scored, budget).write.mode("overwrite").parquet(
            f"{out_root}/weight_sensitivity")
        priority.score_distribution(comps, scores, scored).write.mode("overwrite").parquet(
            f"{out_root}/score_distribution")
    return out


def prioritize_tickets(spark: SparkSession, data_dir: str, budget: float = 0.20) -> DataFrame:
    """The whole prioritization job over the stand-in scored test tickets."""
    ri = ResolutionInputs.of(TicketData.of(spark, data_dir))
    scored = ri.scored
    preds = scored.select("ticket_id", "y_true", "y_proba", "y_pred")
    feats = scored.drop("y_true", "y_proba", "y_pred")
    aligned = align_predictions(preds, feats)
    out_root = storage.fresh_path(spark, "prioritization")
    return prioritize_scored(aligned, budget, out_root=out_root)


def triage_open_tickets(spark: SparkSession, data_dir: str, budget: float = 0.20,
                        predictions: DataFrame | None = None) -> DataFrame:
    """The daily triage job: every ticket still open, ranked into the attention queue.

    Encodings, rates, medians and thresholds are those fitted on training
    tickets by the first run and stored; later runs only read them.  The chance
    of on-time closing is `y_proba` of `predictions` (ticket_id, y_proba), as
    `score_tickets` gives it for open tickets, or else the stand-in formula's.
    The ranked table is also written below the shared folder.
    """
    data = TicketData.of(spark, data_dir)
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    root = storage.work_path(spark, "triage", tag)
    if not storage.is_complete(spark, f"{root}/state/rain_p95"):  # the last one written
        for name, fitted in standin_state(ResolutionInputs.of(data)).items():
            fitted.write.mode("overwrite").parquet(f"{root}/state/{name}")
    state = {name: spark.read.parquet(f"{root}/state/{name}") for name in STANDIN_STATE}
    scored = standin_scored(feature_rows(data, open_tickets(data), state["rain_p95"]), state)
    if predictions is not None:
        scored = scored.drop("y_proba").join(predictions.select("ticket_id", "y_proba"), "ticket_id")
    scored = storage.cut_lineage(scored)
    queue = storage.cut_lineage(scored.select("ticket_id", "planning_area").join(prioritize_scored(scored, budget), "ticket_id"))
    queue.write.mode("overwrite").parquet(f"{root}/queue")
    return queue


# Reference SQL (DuckDB) for the evaluation queries over the stand-in scores.
CONFUSION_MATRIX_SQL = with_inputs(STANDIN_CTES_SQL + """
, s AS (SELECT y_true, CAST(y_proba >= 0.5 AS INTEGER) AS y_pred FROM standin)
SELECT g.y_true, g.y_pred,
       (SELECT count(*) FROM s WHERE s.y_true = g.y_true AND s.y_pred = g.y_pred) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(y_true, y_pred)
""")

ROC_AUC_SQL = with_inputs(STANDIN_CTES_SQL + """
, p AS (SELECT y_proba FROM standin WHERE y_true = 1),
q AS (SELECT y_proba FROM standin WHERE y_true = 0)
SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM q) AS n_neg,
       (SELECT sum(CASE WHEN p.y_proba > q.y_proba THEN 1.0
                        WHEN p.y_proba = q.y_proba THEN 0.5 ELSE 0.0 END) FROM p, q)
       / ((SELECT count(*) FROM p) * (SELECT count(*) FROM q)) AS auc
""")

AVERAGE_PRECISION_SQL = with_inputs(STANDIN_CTES_SQL + """
, t AS (SELECT y_proba AS th, count_if(y_true = 1) AS pos FROM standin GROUP BY 1),
c AS (SELECT th, pos,
             (SELECT count_if(y_true = 1) FROM standin s WHERE s.y_proba >= t.th) AS tp,
             (SELECT count(*) FROM standin s WHERE s.y_proba >= t.th) AS sel
      FROM t)
SELECT sum(pos * tp / sel) / (SELECT count_if(y_true = 1) FROM standin) AS ap FROM c
""")
