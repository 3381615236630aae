"""Hand-worked cases for evaluation, explanation and priority reports (all rows made up)."""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

import pytest

from ticketlens.operators import correlation, explain, features as fx, metrics, priority
from ticketlens.operators.windows import lag_columns, trailing_sums
from ticketlens.plans.prioritization import MisalignedPredictions, align_predictions, model_comparison

APPROX = pytest.approx


def test_predictions_must_match_features_one_to_one(spark):
    features = spark.createDataFrame([("a", 1), ("b", 2)], "ticket_id string, x int")

    def predictions(*ids):
        return spark.createDataFrame([(i, 0.5) for i in ids], "ticket_id string, y_proba double")

    joined = align_predictions(predictions("b", "a"), features)
    assert {(r.ticket_id, r.x, r.y_proba) for r in joined.collect()} == {("a", 1, 0.5), ("b", 2, 0.5)}
    for ids, problem in ((("a",), "feature_only=1"), (("a", "b", "c"), "prediction_only=1"),
                         (("a", "b", "b"), "duplicate_prediction=1")):
        with pytest.raises(MisalignedPredictions, match=problem):
            align_predictions(predictions(*ids), features)
    with pytest.raises(MisalignedPredictions, match="duplicate_feature=1"):
        align_predictions(predictions("a", "b"), features.union(features.where("ticket_id = 'a'")))


def test_incomplete_features_fail_and_are_named(spark):
    rows = [("train", 1.0, 1.0, 1.0), ("train", None, 1.0, 2.0), ("test", 1.0, float("nan"), 3.0)]
    df = spark.createDataFrame(rows, "split string, gap double, nan double, whole double")
    report = fx.check_complete(df, ["gap", "nan", "whole"])
    assert {r.column: (r.n_missing_train, r.n_missing_test, r.passed) for r in report.collect()} == {
        "gap": (1, 0, False), "nan": (0, 1, False), "whole": (0, 0, True)}
    with pytest.raises(fx.IncompleteFeatures, match="gap, nan"):
        fx.assert_complete(report)
    fx.assert_complete(fx.check_complete(df, ["whole"]))


def test_lags_and_trailing_sums(spark):
    values = [1.0, 2.0, None, 4.0, 5.0, 6.0]
    df = spark.createDataFrame([(dt.date(2023, 1, 1 + i), v) for i, v in enumerate(values)], "date date, v double")
    lagged = lag_columns(df, "date", "v", (1, 3)).orderBy("date").collect()
    assert [r.lag1 for r in lagged] == [None, 1.0, 2.0, None, 4.0, 5.0]
    assert [r.lag3 for r in lagged] == [None, None, None, 1.0, 2.0, None]
    summed = trailing_sums(df, "date", "v", (1, 2)).orderBy("date").collect()
    assert [r.sum1 for r in summed] == values
    assert [r.sum2 for r in summed] == [None, 3.0, None, None, 9.0, 11.0]


def test_regression_metrics(spark):
    rows = [("a", 1.0, 2.0), ("a", 2.0, 2.0), ("a", 6.0, 4.0), ("a", None, 9.0), ("flat", 3.0, 4.0), ("flat", 3.0, 3.0)]
    df = spark.createDataFrame(rows, "model string, actual double, predicted double")
    got = {r.model: r for r in metrics.regression_metrics(df).collect()}
    assert (got["a"].n, got["a"].mae) == (3, 1.0)
    assert got["a"].rmse == APPROX((5 / 3) ** 0.5) and got["a"].r2 == APPROX(1 - 5 / 14)
    assert got["flat"].r2 is None  # a constant series has no variance to explain


def test_residuals_against_normal_quantiles(spark):
    df = spark.createDataFrame([(2.0,), (-1.0,), (0.5,)], "residual double")
    got = correlation.qq_points(df).orderBy("i").collect()
    top = NormalDist().inv_cdf(0.5 ** (1 / 3))
    assert [r.residual for r in got] == [-1.0, 0.5, 2.0]
    assert [r.theoretical for r in got] == [APPROX(-top, abs=1e-6), APPROX(0.0, abs=1e-6), APPROX(top, abs=1e-6)]
    assert got[0].slope == APPROX(1.5 / top, abs=1e-5) and got[0].intercept == APPROX(0.5, abs=1e-6)


SCORED = [("a", 0.9, 1), ("b", 0.8, 0), ("c", 0.8, 1), ("d", 0.6, 1), ("e", 0.4, 0), ("f", 0.2, 0)]


def _scored(spark):
    return spark.createDataFrame([(i, p, y, int(p >= 0.5)) for i, p, y in SCORED],
                                 "ticket_id string, y_proba double, y_true int, y_pred int")


def test_classification_metrics_and_zero_denominators(spark):
    r = metrics.classification_metrics(_scored(spark)).first()
    assert (r.n, r.accuracy, r.precision, r.recall) == (6, APPROX(5 / 6), 0.75, 1.0) and r.f1 == APPROX(6 / 7)
    none = metrics.classification_metrics(_scored(spark).where("y_proba < 0.5")).first()
    assert (none.accuracy, none.precision, none.recall, none.f1) == (1.0, 0.0, 0.0, 0.0)


def test_precision_recall_curve_has_one_point_per_score(spark):
    got = {r.threshold: (r.precision, r.recall) for r in metrics.pr_curve(_scored(spark)).collect()}
    assert got == {0.9: (1.0, APPROX(1 / 3)), 0.8: (APPROX(2 / 3), APPROX(2 / 3)), 0.6: (0.75, 1.0),
                   0.4: (APPROX(0.6), 1.0), 0.2: (0.5, 1.0)}


def test_model_comparison_never_picks_the_baseline(spark):
    def of(model, wrong):
        return [(model, i, y, p, y if i not in wrong else 1 - y) for i, p, y in SCORED]

    df = spark.createDataFrame(of("baseline", "") + of("weak", "acd") + of("good", "b"),
                               "model string, ticket_id string, y_true int, y_proba double, y_pred int")
    got = {r.model: r for r in model_comparison(df).collect()}
    assert {m: r.is_best for m, r in got.items()} == {"baseline": False, "weak": False, "good": True}
    assert got["baseline"].f1 == 1.0 and got["weak"].f1 == 0.0
    assert got["good"].roc_auc == APPROX(0.833333, abs=1e-6)


def test_errors_by_hour_district_and_type(spark):
    rows = [(8, "1", "tree", 0, 1), (8, None, "tree", 1, 0), (9, "1", None, 1, 1), (8, "1", "tree", 0, 0)]
    df = spark.createDataFrame(rows, "hour int, district_id string, type string, y_true int, y_pred int")
    got = {(r.dimension, r.value): (r.n, r.n_fp, r.n_fn) for r in metrics.error_analysis(df).collect()}
    assert got == {
        ("hour", "8"): (3, 1, 1), ("hour", "9"): (1, 0, 0), ("district_id", "1"): (3, 1, 0),
        ("district_id", "unknown"): (1, 0, 1), ("type", "tree"): (3, 1, 1), ("type", "unknown"): (1, 0, 0),
        ("all", "all"): (4, 1, 1)}


def test_importance_rankings_and_their_comparison(spark):
    rows = [("1", "x", 5.0, -2.0), ("1", "y", 1.0, 1.0), ("1", "z", 0.0, 0.0),
            ("2", "x", 6.0, 0.0), ("2", "y", 2.0, 1.0), ("2", "z", 0.0, 0.5)]
    shap = spark.createDataFrame(rows, "ticket_id string, feature string, feature_value double, shap_value double")
    ranked = explain.shap_importance(shap, top=2)
    # x and y tie at a mean of 1 and rank by name.
    assert [(r["rank"], r.feature, r.mean_abs_shap) for r in ranked.orderBy("rank").collect()] == [
        (1, "x", 1.0), (2, "y", 1.0)]
    points = explain.shap_dependence(shap, ranked, top=1).collect()
    assert {(r.feature, r.ticket_id, r.feature_value, r.shap_value) for r in points} == {
        ("x", "1", 5.0, -2.0), ("x", "2", 6.0, 0.0)}

    from pyspark.ml.linalg import Vectors

    native = explain.native_importance(Vectors.dense([0.0, 1.0, 3.0]), ["x", "y", "z"], spark)
    assert {r.feature: (r.importance, r["rank"]) for r in native.collect()} == {
        "z": (0.75, 1), "y": (0.25, 2), "x": (0.0, 3)}
    both = explain.compare_importance(native, ranked, top=2).collect()
    assert {r.feature: (r.native_rank, r.shap_rank, r.in_both) for r in both} == {
        "z": (1, None, False), "y": (2, 2, True), "x": (None, 1, False)}


def test_equity_gives_unknown_districts_the_mean_rate(spark):
    tickets = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "9"), ("d", None)], "ticket_id string, district_id string")
    rates = spark.createDataFrame([("1", 0.2), ("2", 0.8)], "district_id string, rate double")
    got = {r.ticket_id: (r.rate, r.equity) for r in priority.equity_from_rates(tickets, rates).collect()}
    assert got == {"a": (0.2, APPROX(1.0)), "b": (0.8, APPROX(0.0)), "c": (0.5, APPROX(0.5)), "d": (0.5, APPROX(0.5))}


def test_queue_against_random_queues(spark):
    scored = spark.createDataFrame([("a", 0, "n"), ("b", 0, "s"), ("c", 1, "s"), ("d", 1, None)],
                                   "ticket_id string, y_true int, planning_area string")
    queue = spark.createDataFrame([(1, "a"), (2, "b")], "rank int, ticket_id string")
    drawn = spark.createDataFrame([(1, "n", 1, 1), (1, None, 1, 0), (2, "s", 2, 1)],
                                  "draw int, planning_area string, n long, n_delayed long")
    base = priority.random_baseline(scored, 0.5, draws=2, drawn=drawn)
    assert (base.first().mean_precision, base.first().mean_recall) == (0.5, 0.5)
    cover = priority.territorial_coverage(scored, queue, drawn, draws=2)
    assert tuple(cover.first()) == (2, 2, 1.0)
    r = priority.strategy_comparison(priority.budget_metrics(queue, scored), base, cover).first()
    assert (r.score_recall, r.lift, r.precision_gain, r.recall_gain) == (1.0, 2.0, 0.5, 0.5)
    assert (r.coverage_score, r.coverage_random) == (2, 1.0)


def test_score_distribution_counts_every_ticket_once_per_series(spark):
    rows = [(str(i), i / 4, i / 4, 1 - i / 4, 0.5) for i in range(5)]
    components = spark.createDataFrame(rows, "ticket_id string, p_delay double, urgency double, equity double, context double")
    scores = components.selectExpr("ticket_id", "p_delay AS priority_score")
    scored = components.selectExpr("ticket_id", "CAST(ticket_id < '2' AS INT) AS y_true")
    got = priority.score_distribution(components, scores, scored, bins=2).toPandas()
    assert got.groupby("series")["n"].sum().to_dict() == {
        "urgency": 5, "equity": 5, "context": 5, "p_delay": 5, "score_resolved": 2, "score_delayed": 3}
    medians = got.groupby("series")["series_median"].first().to_dict()
    assert medians["urgency"] == 0.5 and medians["score_resolved"] == 0.125 and medians["score_delayed"] == 0.75
    assert got["score_p80"].to_numpy() == APPROX(0.8)
