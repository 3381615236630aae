"""Demand studies against pandas on the given tables, and models on rows made up here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketlens.operators import models
from ticketlens.plans import demand_queries as dq
from ticketlens.plans import forecast as fq
from ticketlens.plans import resolution_models as mq
from ticketlens.plans.inputs import TicketData


def test_demand_features_keep_complete_days_only(spark, sf0001):
    daily = dq.daily_demand_weather(spark, sf0001).toPandas().sort_values("date").reset_index(drop=True)
    got = fq.demand_features(spark, sf0001).toPandas().sort_values("date").reset_index(drop=True)
    total = daily["total_tickets"]
    for k in (1, 2, 3, 7):
        daily[f"lag{k}"] = total.shift(k)
    for k in (7, 14, 30):
        daily[f"roll{k}"] = total.shift(1).rolling(k).mean()
    want = daily.dropna().reset_index(drop=True)
    assert len(got) == len(want) and (got["date"] == want["date"]).all()
    for c in ("total_tickets", "lag1", "lag2", "lag3", "lag7", "roll7", "roll14", "roll30"):
        assert np.allclose(got[c].astype(float), want[c].astype(float)), c
    dates = pd.to_datetime(got["date"])
    assert (got["day_of_week"] == dates.dt.dayofweek).all() and (got["month"] == dates.dt.month).all()
    assert (got["is_weekend"] == (dates.dt.dayofweek >= 5)).all()


def _spearman(pairs: pd.DataFrame) -> float:
    return pairs.dropna().rank().corr().iloc[0, 1]


def test_rain_accumulation_and_sensitive_types_match_pandas(spark, sf0001):
    data = TicketData.of(spark, sf0001)
    rain = data.weather.select("date", "precipitation_sum").toPandas().sort_values("date").set_index("date")["precipitation_sum"]
    daily = dq.daily_demand_weather(spark, sf0001).toPandas().set_index("date")["total_tickets"]
    scan = dq.rain_accumulation_scan(spark, sf0001).toPandas()
    found = scan[scan["series"] == "total"].set_index("w")
    rho = {}
    for w in range(1, 6):
        summed = rain.rolling(w).sum().round(9)
        rho[w] = _spearman(pd.concat([daily.astype(float), summed], axis=1, join="inner"))
        assert found.loc[w, "rho"] == pytest.approx(rho[w], abs=1e-9)
    assert list(found.index[found["best"]]) == [max(rho, key=lambda w: (round(abs(rho[w]), 12), -w))]
    assert (scan.groupby("series")["best"].sum() == 1).all()

    types = dq.daily_top_type_counts(spark, sf0001).toPandas()
    by_type = {t: _spearman(pd.concat([g.set_index("date")["n_tickets"].astype(float), rain], axis=1, join="inner"))
               for t, g in types.groupby("type")}
    want = sorted(by_type, key=lambda t: (-round(abs(by_type[t]), 12), t))[:4]
    got = dq.rain_sensitive_types(spark, sf0001).orderBy("rank").collect()
    assert [r.type for r in got] == want
    assert [r.spearman_r for r in got] == [pytest.approx(by_type[t], abs=1e-9) for t in want]


def _rows(spark, n: int = 400):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)  # no single feature tells the classes apart
    return spark.createDataFrame(
        [(f"t{i}", *map(float, r), int(t), i % 4) for i, (r, t) in enumerate(zip(x, y))],
        "ticket_id string, a double, b double, c double, resolved int, fold int")


def test_forests_learn_an_interaction(spark):
    rows, features = _rows(spark), ["a", "b", "c"]
    train, test = rows.where("fold > 0"), rows.where("fold = 0")
    model = models.forest_classifier(train, features, trees=20, depth=8)
    scored = models.predict_proba(model, test, features, keep=["resolved"]).toPandas()
    assert len(scored) == 100 and ((scored["y_proba"] >= 0.5) == scored["resolved"]).mean() > 0.8
    # Feature c plays no part in the label.
    assert np.argmin(model.featureImportances.toArray()) == 2
    series = rows.withColumn("y", 10 * F.abs("a") + F.col("b"))
    forest = models.forest_regressor(series.where("fold > 0"), features, "y", trees=20, depth=8)
    pred = forest.transform(models.assemble(series.where("fold = 0"), features)).select("y", "prediction").toPandas()
    assert ((pred["y"] - pred["prediction"]) ** 2).mean() < 0.2 * pred["y"].var()


def test_cross_validation_learns_from_the_other_folds_only(spark):
    rows, seen = _rows(spark), []

    def fit(part):
        seen.append({r.fold for r in part.select("fold").distinct().collect()})
        return models.boosted_classifier(part, ["a", "b", "c"], "deep", trees=5)

    got = mq.cv_auc(rows, ["a", "b", "c"], 4, fit).orderBy("fold").collect()
    assert [(r.fold, r.n_train, r.n_valid) for r in got] == [(f, 300, 100) for f in range(4)]
    assert sorted(map(sorted, seen)) == [[0, 1, 2], [0, 1, 3], [0, 2, 3], [1, 2, 3]]
    assert all(r.mean_auc == pytest.approx(np.mean([g.auc for g in got])) for r in got) and got[0].mean_auc > 0.8


def test_search_keeps_the_setting_with_the_best_auc(spark, sf0001):
    got = mq.tune_boosted(spark, sf0001, trials=3, k=2, trees=(2, 4)).toPandas()
    assert sorted(got["trial"]) == [0, 1, 2] and got["trees"].between(2, 4).all()
    assert (got["trees_used"] <= got["trees"]).all() and got["max_depth"].between(3, 9).all()
    assert list(got.loc[got["chosen"], "trial"]) == [got.sort_values(["mean_auc", "trial"], ascending=[False, True])["trial"].iloc[0]]
    _, path = TicketData.of(spark, sf0001).derived["model:boosted_tuned"]
    assert path.endswith("boosted_tuned")
