"""Streams over an export split into files: equal to the batch jobs, restart-safe."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same
from ticketlens.operators.cleaning import normalize_tickets
from ticketlens.operators.demand import daily_counts
from ticketlens.operators.windows import lookback_counts
from ticketlens.sources import merge_ticket_versions, read_tickets
from ticketlens.streaming import tickets as st


def _split_export(src: str, parts: int) -> tuple[str, str, list[str]]:
    """Write the export as `parts` files in stored order into a fresh folder."""
    table = pq.read_table(src)
    out = tempfile.mkdtemp(prefix="ticketlens-export-")
    staged = tempfile.mkdtemp(prefix="ticketlens-staged-")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), f"{staged}/{name}")
        names.append(name)
    return out, staged, names


def _publish(staged: str, out: str, names: list[str]) -> None:
    for n in names:
        with open(f"{staged}/{n}", "rb") as fh, open(f"{out}/{n}", "wb") as dst:
            dst.write(fh.read())


@pytest.fixture(scope="module")
def export(sf0001):
    return _split_export(f"{sf0001}/tickets.parquet", 6)


def _run_in_two_stops(runner, spark, export):
    out, staged, names = export
    src = tempfile.mkdtemp(prefix="ticketlens-src-")
    root = tempfile.mkdtemp(prefix="ticketlens-stream-")
    _publish(staged, src, names[:3])
    runner(spark, src, root, max_files_per_trigger=1)
    # Restart from the checkpoint after more files have landed.
    _publish(staged, src, names[3:])
    runner(spark, src, root, max_files_per_trigger=1)
    return root


def test_ticket_state_equals_batch_merge(spark, sf0001, export):
    root = _run_in_two_stops(st.run_ticket_state, spark, export)
    expected = merge_ticket_versions(read_tickets(spark, f"{sf0001}/tickets.parquet"))
    assert_same(st.current_state(spark, root), expected.toPandas())


def test_daily_demand_counts_each_ticket_once(spark, sf0001, export):
    root = _run_in_two_stops(st.run_daily_demand, spark, export)
    current = merge_ticket_versions(read_tickets(spark, f"{sf0001}/tickets.parquet"))
    expected = daily_counts(current)
    assert_same(st.daily_totals(spark, root), expected.toPandas())


def test_lookback_revisions_equal_batch_counts(spark, sf0001, export):
    root = _run_in_two_stops(st.run_lookback_counts, spark, export)
    clean = normalize_tickets(merge_ticket_versions(
        read_tickets(spark, f"{sf0001}/tickets.parquet")))
    expected = lookback_counts(clean, st.LOOKBACK_KEYS).toPandas()
    assert_same(st.lookback_table(spark, root), expected)
    few = clean.where("crc32(ticket_id) % 40 = 0").select("ticket_id")
    assert_same(st.lookback_table(spark, root, targets=few), expected[expected["ticket_id"].isin(few.toPandas()["ticket_id"])])


def test_a_late_version_changes_only_its_own_hours(spark, tmp_path):
    def version(ticket, day, updated, kind="a"):
        return (ticket, dt.datetime(2024, 1, day, 12), dt.datetime(2024, 2, updated), "1", kind)

    columns = "ticket_id string, opened_at timestamp_ntz, updated_at timestamp_ntz, district_id string, type string"
    batches = [[version("x", 1, 2), version("y", 5, 2), version("z", 9, 2)], [version("w", 4, 3), version("x", 1, 3, "b")],
               [version("w", 4, 3), version("y", 6, 1)]]
    for n in (0, 1, 1, 2):  # the second batch is replayed, as after a stop
        st.write_hour_differences(spark.createDataFrame(batches[n], columns), n, str(tmp_path))
    changed = [{(r["kind"][:4], r["key"], r["n"]) for r in spark.read.parquet(f"{tmp_path}/hours/batch={n}").collect()} for n in (1, 2)]
    assert changed == [{("dist", "1", 1), ("type", "a", 1), ("type", "a", -1), ("type", "b", 1)}, set()]
    got = {r["ticket_id"]: (r["district_count_7d"], r["type_count_7d"]) for r in st.lookback_table(spark, str(tmp_path)).collect()}
    assert got == {"x": (0, 0), "w": (1, 0), "y": (2, 1), "z": (2, 2)}


def test_streams_read_a_folder_of_part_files(spark, sf0001, tmp_path):
    from ticketlens.plans import stream_queries

    export = spark.read.parquet(f"{sf0001}/tickets.parquet")
    export.repartition(3).write.parquet(f"{tmp_path}/tickets.parquet")
    got = stream_queries.stream_ticket_state(spark, str(tmp_path))
    assert got.count() == export.select("ticket_id").distinct().count()
