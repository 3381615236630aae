"""Monitors, repeat requests and triage: hand-worked cases and brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ticketlens.operators.metrics import roc_auc
from ticketlens.operators.repeats import EARTH_RADIUS_M, repeat_requests
from ticketlens.plans import demand_queries, monitoring, prioritization, resolution


def test_months_left_out_counts_unbroken_runs(spark):
    selected = {"a": [0, 0, 3, 0], "b": [1, 0, None, 0]}  # None: the region has no row that month
    rows = [(dt.date(2024, m, 1), region, n) for region, months in selected.items() for m, n in enumerate(months, 1) if n is not None]
    got = monitoring.with_months_left_out(spark.createDataFrame(rows, "month date, admin_region string, n_selected long"))
    runs = {r: [x["months_left_out"] for x in got.where(F.col("admin_region") == r).orderBy("month").collect()] for r in selected}
    assert runs == {"a": [1, 2, 0, 1], "b": [0, 1, 2]}


def test_decile_bins_and_stability_index(spark):
    base = [(None, "x", float(v)) for v in range(1, 21)] + [(None, "x", None)] * 4
    march = [(dt.date(2024, 3, 1), "x", v) for v in (0.5, 2.0, 2.5, 99.0, None)]
    values = spark.createDataFrame(base + march, "month date, feature string, value double")
    binned = monitoring.decile_bins(values, F.col("month").isNull())
    # The cuts are 2, 4, .., 18: 2.0 is not above the first one, 2.5 is, 99 is above all nine.
    assert sorted(r["bin"] or "" for r in binned.where("month IS NOT NULL").collect()) == ["", "0", "0", "1", "9"]
    counts = binned.groupBy("feature", "month", "bin").agg(F.count("*").alias("n"))
    row = monitoring.stability_index(counts).first()
    share = {"0": (2, 2), "1": (2, 1), "9": (2, 1), "": (4, 1), **{str(i): (2, 0) for i in range(2, 9)}}
    want = 0.0
    for p, q in ((max(p / 24, 1e-4), max(q / 5, 1e-4)) for p, q in share.values()):
        want += (q - p) * math.log(q / p)
    assert row["n"] == 5 and row["psi"] == pytest.approx(want, abs=1e-9)


def test_repeat_requests_equal_all_pairs(spark):
    draw = random.Random(4)  # invented tickets within some 300 m
    rows = []
    for i in range(150):
        opened = dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw.randrange(200))
        closed = draw.choice([None, opened + dt.timedelta(hours=draw.randrange(-5, 90))])
        rows.append((f"{i:03d}", draw.choice(["hole", "lamp", None]), opened, closed,
                     -22.9 + draw.random() * 0.003, -43.3 + draw.random() * 0.003))
    rows += [("far", "hole", dt.datetime(2024, 1, 5), None, 0.0, 0.0), ("none", "hole", dt.datetime(2024, 1, 5), None, None, None)]
    tickets = spark.createDataFrame(rows, "ticket_id string, subtype string, opened_at timestamp_ntz, closed_at timestamp_ntz, "
                                          "latitude double, longitude double")

    def apart(a, b):
        y1, x1, y2, x2 = map(math.radians, (a[4], a[5], b[4], b[5]))
        h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))

    want = {}
    for b in rows[:150]:
        met = [a for a in rows[:150] if b[1] and a[1] == b[1] and a[2] < b[2] and (a[3] is None or a[3] > b[2]) and apart(a, b) <= 100]
        if met:
            first = min(met, key=lambda a: (a[2], a[0]))
            want[b[0]] = (first[0], len(met), pytest.approx(apart(first, b), abs=1e-5))
    got = {r["ticket_id"]: (r["first_ticket_id"], r["n_repeated"], r["distance_m"]) for r in repeat_requests(tickets).collect()}
    assert len(want) > 20 and got == want


def test_triage_ranks_open_tickets_from_stored_state(spark, sf0001):
    queue = prioritization.triage_open_tickets(spark, sf0001).toPandas().sort_values("rank")
    waiting = resolution.open_tickets(resolution.TicketData.of(spark, sf0001))
    assert len(queue) == waiting.count() > 0
    assert queue["rank"].tolist() == list(range(1, len(queue) + 1))
    assert queue["selected"].sum() == len(queue) // 5 and queue["priority_score"].is_monotonic_decreasing
    chances = waiting.select("ticket_id", F.lit(0.25).alias("y_proba"))
    assert set(prioritization.triage_open_tickets(spark, sf0001, predictions=chances).toPandas()["p_delay"]) == {0.75}


def test_weekly_queues_add_up(spark, sf0001):
    weeks = monitoring.queue_drift(spark, sf0001).toPandas()
    scored = prioritization.scored_tickets(spark, sf0001)
    assert weeks["n"].sum() == scored.count() and weeks["n_delayed"].sum() == scored.where("y_true = 0").count()
    assert (weeks["k"] == weeks["n"] // 5).all() and (weeks["delayed_selected"] <= weeks["k"]).all()
    assert {d.weekday() for d in weeks["week_start"]} == {0}


def test_district_rain_correlation_equals_ranks_in_pandas(spark, sf0001):
    got = demand_queries.district_weather_sensitivity(spark, sf0001).toPandas().set_index("district_id")
    data = resolution.TicketData.of(spark, sf0001)
    days = demand_queries.daily_demand_weather(spark, sf0001).toPandas().dropna(subset=["precipitation_sum"]).set_index("date")
    assert len(got) == data.districts.count() and set(got["n_days"]) == {len(days)}
    busiest = got["n_tickets"].idxmax()
    counts = data.clean.where(F.col("district_id") == busiest).toPandas().groupby("partition_date").size()
    daily = counts.reindex(days.index, fill_value=0)
    assert got.loc[busiest, "n_tickets"] == daily.sum()
    assert got.loc[busiest, "spearman_r"] == pytest.approx(daily.rank().corr(days["precipitation_sum"].rank()), abs=1e-9)
    assert got[got["n_tickets"] == 0]["spearman_r"].isna().all()


def test_boosted_presets_rank_nearly_as_well_as_the_formula(spark, sf001):
    from ticketlens.plans.resolution_models import boosted_classifier

    least = roc_auc(resolution.standin_scores(spark, sf001)).first()["auc"] - 0.02
    found = {r["preset"]: r["auc"] for r in roc_auc(boosted_classifier(spark, sf001), by=["preset"]).collect()}
    assert found.keys() == {"deep", "wide"} and min(found.values()) >= least
