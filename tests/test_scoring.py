"""Scoring from stored state, plans over stored tables, and results without complete pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketlens.operators import correlation, models
from ticketlens.operators.ranking import exact_percentiles
from ticketlens.plans import resolution, resolution_models
from ticketlens.plans.inputs import TicketData


def test_stored_state_scores_like_the_fitted_matrix(spark, sf0001):
    data = TicketData.of(spark, sf0001)
    fs = resolution.feature_set(spark, sf0001)
    model, path = resolution_models._fitted(
        spark, sf0001, "logistic", resolution_models._logistic(spark, sf0001))
    fitted = resolution.load_fitted(spark, f"{path}_features")
    rows, columns = resolution.scoring_features(data, None, fitted)
    assert columns == fs.feature_columns

    def scores(df):
        test = df.where(F.col("split") == "test")
        return {r.ticket_id: r.y_proba for r in models.predict_proba(model, test, columns).collect()}

    assert scores(rows) == pytest.approx(scores(fs.matrix), abs=1e-9)
    waiting = resolution.open_tickets(data)
    opened, _ = resolution.scoring_features(data, waiting, fitted)
    got = models.predict_proba(model, opened, columns)
    assert got.count() == waiting.count() > 0
    assert got.where(~F.col("y_proba").between(0, 1)).isEmpty()


def test_stored_tickets_are_read_by_column(spark, sf0001):
    plan = TicketData.of(spark, sf0001).clean.groupBy("type").count()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<type:string>" in text


def test_percentiles_with_most_values_equal(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 600, 0.0).otherwise(F.col("id") * 1.0).alias("x"))
    got = {r.p: r.value for r in exact_percentiles(df, "x", [0.5, 0.6, 0.9], accuracy=50).collect()}
    assert got == pytest.approx({0.5: 0.0, 0.6: 0.4 * 600, 0.9: 899.1})


def test_groups_without_complete_pairs_keep_their_row(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 2.0, None), ("b", 1.0, 2.0), ("b", 2.0, 4.0),
                                ("b", 3.0, 6.0)], "g string, x double, y double")
    corr = {r.g: (r.n, r.spearman) for r in correlation.grouped_correlations(df, ["g"]).collect()}
    assert corr == {"a": (0, None), "b": (3, pytest.approx(1.0))}
    lines = {r.g: (r.n, r.slope) for r in correlation.trend_lines(df, "g", "x", "y").collect()}
    assert lines == {"a": (0, None), "b": (3, pytest.approx(2.0))}
