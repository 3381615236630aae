"""The stored current-state table: any split into batches, stops and repeats give one result."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import assert_same
from ticketlens import schema
from ticketlens.plans import ticket_queries
from ticketlens.sources import merge_ticket_versions, read_tickets
from ticketlens.sources.state_table import StateTable


def versions(spark, rows):
    """Invented versions: (ticket_id, day of the export, status)."""
    return spark.createDataFrame([(i, dt.datetime(2024, 1, day), status) for i, day, status in rows],
                                 "ticket_id string, updated_at timestamp_ntz, status string")


def content(table: StateTable) -> dict:
    return {r["ticket_id"]: r["status"] for r in table.read().collect()}


@pytest.mark.parametrize("batches", [1, 5])
def test_batches_with_a_stop_between_equal_one_merge(spark, sf0001, tmp_path, batches):
    export = read_tickets(spark, f"{sf0001}/tickets.parquet")
    for n in range(batches):
        # A new object each time, as after a restart; two layers, so that buckets are folded on the way.
        part = export.where(f"pmod(hash(updated_at), {batches}) = {n}")
        StateTable(spark, str(tmp_path), schema.TICKETS, buckets=4, max_layers=2).merge(part)
    table = StateTable(spark, str(tmp_path), schema.TICKETS)
    assert_same(table.read(), merge_ticket_versions(export).toPandas())
    assert table.manifest()["version"] == batches and max(map(len, table.manifest()["layers"].values())) <= 2


def test_old_versions_and_repeats_change_nothing(spark, tmp_path):
    first = versions(spark, [("a", 3, "open"), ("b", 3, "open")])
    table = StateTable(spark, str(tmp_path), first.schema)
    assert content(table) == {}
    for rows in (first, versions(spark, [("a", 2, "older"), ("c", 1, "open")]), first, versions(spark, [("b", 4, "closed")])):
        table.merge(rows)
    assert content(table) == {"a": "open", "b": "closed", "c": "open"}
    wanted = versions(spark, [("b", 1, ""), ("unseen", 1, "")])
    assert [r["status"] for r in table.read_like(wanted).collect()] == ["closed"]


def test_a_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    many = versions(spark, [(str(i), 1, "open") for i in range(200)])
    table = StateTable(spark, str(tmp_path), many.schema, buckets=8)
    table.merge(many)
    table.merge(versions(spark, [("7", 2, "closed")]))
    assert sorted(map(len, table.manifest()["layers"].values())) == [1] * 7 + [2]


def test_a_stopped_or_rival_merge_leaves_the_table_whole(spark, tmp_path):
    first = versions(spark, [("a", 1, "open")])
    table = StateTable(spark, str(tmp_path), first.schema)
    table.merge(first, batch=0)
    table._write(versions(spark, [("a", 9, "never published")]), table.manifest())
    assert content(table) == {"a": "open"} and len(table.unused_layers()) == 1
    table.merge(versions(spark, [("a", 5, "from a replay")]), batch=0)
    assert content(table) == {"a": "open"}
    with pytest.raises(RuntimeError, match="same time"):
        table._publish(table.manifest())


def test_query_merges_the_export_once(spark, tmp_path):
    export = spark.createDataFrame([("1", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.date(2024, 1, 1), "Aberto")],
                                   "ticket_id string, opened_at timestamp_ntz, updated_at timestamp_ntz, partition_date date, status string")
    export.write.parquet(f"{tmp_path}/tickets.parquet")
    for _ in range(2):
        assert ticket_queries.merge_ticket_versions(spark, str(tmp_path)).count() == 1
    assert ticket_queries.ticket_table(spark, str(tmp_path)).manifest()["version"] == 1
    export.selectExpr("ticket_id || '9' AS ticket_id", *export.columns[1:]).write.mode("append").parquet(f"{tmp_path}/tickets.parquet")
    assert ticket_queries.merge_ticket_versions(spark, str(tmp_path)).count() == 2
