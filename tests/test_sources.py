"""Sources: cached range extracts, schema checks and CSV round trips."""

from __future__ import annotations

import tempfile

import pytest

from tests.helpers import assert_same
from ticketlens.plans.inputs import TicketData
from ticketlens.sources import extract_tickets_range, read_tickets
from ticketlens.sources.holidays import read_holidays_csv, write_holidays_csv
from ticketlens.sources.tickets import SchemaError
from ticketlens.sources.weather import read_weather_csv, write_weather_csv


def test_extract_is_reused_and_ranges_compose(spark, sf0001):
    src = f"{sf0001}/tickets.parquet"
    cache = tempfile.mkdtemp(prefix="ticketlens-extracts-")
    whole = extract_tickets_range(spark, src, "2023-01-01", "2024-12-31", cache_root=cache)
    again = extract_tickets_range(spark, src, "2023-01-01", "2024-12-31", cache_root=cache)
    assert_same(again, whole.toPandas())
    a = extract_tickets_range(spark, src, "2023-01-01", "2023-12-31", cache_root=cache)
    b = extract_tickets_range(spark, src, "2024-01-01", "2024-12-31", cache_root=cache)
    assert_same(a.unionByName(b), whole.toPandas())
    stored = read_tickets(spark, src)
    assert whole.count() == stored.where("partition_date <= DATE'2024-12-31'").count()


def test_missing_required_column_fails(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/tickets.parquet").drop("opened_at")
    path = tempfile.mkdtemp(prefix="ticketlens-bad-") + "/t"
    df.write.parquet(path)
    with pytest.raises(SchemaError):
        read_tickets(spark, path)


def test_weather_and_holiday_csv_round_trip(spark, sf0001):
    data = TicketData.of(spark, sf0001)
    out = tempfile.mkdtemp(prefix="ticketlens-csv-")
    write_weather_csv(data.weather, f"{out}/weather")
    assert_same(read_weather_csv(spark, f"{out}/weather"), data.weather.toPandas())
    write_holidays_csv(data.holidays, f"{out}/holidays")
    assert_same(read_holidays_csv(spark, f"{out}/holidays"), data.holidays.toPandas())


def test_malformed_dates_are_left_out(spark):
    from ticketlens.sources.holidays import parse_holiday_payloads

    # A made-up response with one broken date.
    body = '[{"date": "2023-01-01", "localName": "A", "name": "A", "global": true}, {"date": "2023-13-99", "localName": "B"}]'
    raw = spark.createDataFrame([(1, 2023, "2023-01-01 00:00:00", body)], "fetch_id long, year int, fetched_at string, payload string")
    assert [r["local_name"] for r in parse_holiday_payloads(raw).collect()] == ["A"]


def test_nfc_composes_without_combining_marks(spark):
    from ticketlens.functions.text import nfc

    # The Angstrom sign, and a Hangul syllable written as its separate letters.
    row = spark.createDataFrame([("\u212b", "\u1112\u1161\u11ab", "plain")], "a string, b string, c string").select(
        nfc("a"), nfc("b"), nfc("c")).first()
    assert tuple(row) == ("\u00c5", "\ud55c", "plain")
