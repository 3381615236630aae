"""Queries whose output is not fixed exactly, checked against their stated bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.plans import prioritization as pq
from ticketlens.plans import ticket_queries as tq
from ticketlens.plans.inputs import TicketData


def test_approx_distinct_within_five_percent(spark, sf001):
    got = tq.approx_district_distinct(spark, sf001).toPandas()
    versions = TicketData.of(spark, sf001).versions
    exact = versions.groupBy(
        F.coalesce(F.trim("district_id"), F.lit("unknown")).alias("d0"),
        F.trunc("partition_date", "month").alias("month"),
    ).agg(F.count_distinct("ticket_id").alias("exact")).toPandas()
    exact["district"] = exact["d0"].where(exact["d0"] != "", "unknown")
    exact = exact.groupby(["district", "month"], as_index=False)["exact"].sum()
    j = got.merge(exact, on=["district", "month"])
    assert len(j) == len(got)
    ok = (np.abs(j["approx_tickets"] - j["exact"]) <= 0.05 * j["exact"]) & (j["approx_tickets"] >= 1)
    assert ok.mean() >= 0.95


def test_approx_quantiles_are_elements_near_their_rank(spark, sf001):
    got = tq.approx_type_quantiles(spark, sf001).toPandas()
    clean = TicketData.of(spark, sf001).clean
    series = clean.where(F.col("type").isNotNull()).groupBy("type", "partition_date").count()
    by_type = {t: sorted(g["count"].tolist())
               for t, g in series.toPandas().groupby("type")}
    for r in got.itertuples():
        vals = by_type[r.type]
        assert r.n_days == len(vals) and r.value in vals
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        slack = 0.01 * r.n_days + 1
        assert any(abs(k - r.q * r.n_days) <= slack for k in ranks)


def test_random_baseline_within_its_bounds(spark, sf001):
    r = pq.random_baseline(spark, sf001).first()
    scored = pq.scored_tickets(spark, sf001)
    n = scored.count()
    d = scored.where("y_true = 0").count()
    p = d / n
    assert abs(r.mean_precision - p) <= 4 * math.sqrt(p * (1 - p) / (100 * r.k))
    assert abs(r.mean_recall - r.mean_precision * r.k / d) < 1e-9
    assert r.precision_p025 <= r.mean_precision <= r.precision_p975
    assert r.recall_p025 <= r.mean_recall <= r.recall_p975


def test_gain_curve_rises_to_one_and_meets_budget_recall(spark, sf001):
    g = pq.gain_curve(spark, sf001).orderBy("i").toPandas()
    assert (np.diff(g["share_delayed"]) >= -1e-12).all() and g["share_delayed"].iloc[-1] == 1.0
    b = pq.budget_metrics(spark, sf001).first()
    assert abs(g["share_delayed"].iloc[b.k - 1] - b.recall) < 1e-12


def test_spatial_clusters_partition_the_points(spark, sf001):
    summary = tq.spatial_clusters(spark, sf001).toPandas()
    pts = tq.clustering_box_points(spark, sf001).toPandas()
    assert summary["n_points"].sum() == len(pts) and len(summary) == 8
    lat, lon = pts["latitude"].to_numpy(), pts["longitude"].to_numpy()
    z = np.c_[(lat - lat.mean()) / lat.std(), (lon - lon.mean()) / lon.std()]
    c = np.c_[(summary["centroid_lat"] - lat.mean()) / lat.std(),
              (summary["centroid_lon"] - lon.mean()) / lon.std()]
    d = ((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    wss_nearest = d.min(axis=1).sum()
    assert summary["wss"].sum() <= wss_nearest * 1.0000001 + 1e-9


def test_weight_sensitivity_matches_brute_force(spark, sf0001):
    from ticketlens.operators import priority as pr

    scored = pq.scored_tickets(spark, sf0001)
    comps = pr.priority_components(scored).toPandas().merge(
        scored.select("ticket_id", "y_true").toPandas(), on="ticket_id")
    got = {(r.weight, r.v): r.recall for r in pq.weight_sensitivity(spark, sf0001).collect()}
    k = pr.queue_size(len(comps), 0.20)
    delayed = (comps["y_true"] == 0).sum()
    for sc in pr.sensitivity_scenarios():
        raw = sum(sc[w] * comps[c] for w, c in pr.COMPONENTS.items())
        lo, hi = raw.min(), raw.max()
        score = (raw - lo) / (hi - lo) if hi > lo else raw * 0.0
        order = comps.assign(s=-score.round(9)).sort_values(["s", "ticket_id"])
        picked = order.head(k)
        want = (picked["y_true"] == 0).sum() / delayed
        assert got[(sc["weight"], sc["v"])] == pytest.approx(want, abs=1e-12)
