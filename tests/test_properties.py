"""Laws: order- and partition-independence, merge associativity, plan shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import assert_same
from ticketlens.operators.windows import lookback_counts
from ticketlens.plans import prioritization as pq
from ticketlens.sources import merge_ticket_versions, read_tickets, upsert_versions
from ticketlens.storage import cut_lineage


def test_merge_ignores_row_order_and_batching(spark, sf0001):
    versions = read_tickets(spark, f"{sf0001}/tickets.parquet")
    once = merge_ticket_versions(versions).toPandas()
    shuffled = versions.orderBy(F.rand(5)).repartition(5)
    assert_same(merge_ticket_versions(shuffled), once)
    # Apply in two batches split by export time: same as merging everything.
    cut = versions.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    first = merge_ticket_versions(versions.where(F.col("updated_at") <= cut))
    later = versions.where(F.col("updated_at") > cut)
    assert_same(upsert_versions(first, later), once)
    # Merging the merged table again changes nothing.
    assert_same(merge_ticket_versions(merge_ticket_versions(versions)), once)


def test_lookback_independent_of_partitioning(spark, sf0001):
    clean = read_tickets(spark, f"{sf0001}/tickets.parquet").select(
        "ticket_id", "opened_at", "district_id", "type").dropDuplicates(["ticket_id"])
    keys = {"d": "district_id", "t": "type"}
    a = lookback_counts(clean, keys).toPandas()
    assert_same(lookback_counts(clean.repartition(7, "type"), keys), a)
    # Other time buckets give the same counts.
    assert_same(lookback_counts(clean, keys, bucket_minutes=917), a)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_on_one_partition(plan: str) -> int:
    """Windows fed by a single-partition exchange of row-level (not aggregated) data."""
    lines = plan.split("\n")
    return sum(
        1 for i, line in enumerate(lines)
        if "Exchange SinglePartition" in line
        and any("Window [" in lines[j] for j in range(max(0, i - 2), i))
        and not (i + 1 < len(lines) and "HashAggregate" in lines[i + 1])
    )


def test_ticket_level_rankings_never_use_a_single_partition(spark, sf0001, monkeypatch):
    # Ranks are read from stored tables, so the plans that write those count too.
    from ticketlens.operators import ranking

    written = []

    def store(df):
        written.append(_plan(df))
        return cut_lineage(df)

    monkeypatch.setattr(ranking, "cut_lineage", store)
    for q in (pq.priority_queue, pq.gain_curve, pq.random_baseline, pq.roc_curve):
        written.clear()
        plans = [_plan(q(spark, sf0001)), *written]
        assert [_windows_on_one_partition(p) for p in plans] == [0] * len(plans), q.__name__
        assert any("rangepartitioning" in p for p in written), q.__name__


def test_no_python_udf_in_core_ticket_plans(spark, sf0001):
    for q in (pq.priority_queue, pq.weight_sensitivity, pq.strategy_comparison):
        plan = _plan(q(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, q.__name__


def test_test_labels_never_change_a_feature(spark, sf0001):
    import datetime as dt

    from ticketlens.plans.inputs import TicketData
    from ticketlens.plans.resolution import build_feature_set

    base = TicketData(spark, sf0001)
    flipped = TicketData(spark, sf0001)
    # Every test-year ticket closes 30 days later: its label changes, nothing else.
    later = F.col("closed_at") + F.expr("INTERVAL 30 DAYS")
    flipped.__dict__["clean"] = cut_lineage(base.clean.withColumn(
        "closed_at", F.when(F.col("open_date") >= F.lit(dt.date(2024, 1, 1)), later)
        .otherwise(F.col("closed_at"))))
    a = build_feature_set(base)
    b = build_feature_set(flipped)
    cols = ["ticket_id", "split", *a.feature_columns]
    assert a.feature_columns == b.feature_columns
    assert_same(a.matrix.select(cols), b.matrix.select(cols).toPandas())
    changed = a.matrix.select("ticket_id", "resolved").join(
        b.matrix.select("ticket_id", F.col("resolved").alias("r2")), "ticket_id").where(
        "resolved <> r2").count()
    assert changed > 0
