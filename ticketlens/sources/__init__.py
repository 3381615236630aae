"""Readers and writers for the ticket export, districts, weather and holidays."""

from ticketlens.sources.districts import load_districts
from ticketlens.sources.holidays import holiday_set, parse_holiday_payloads, read_holiday_raw
from ticketlens.sources.tickets import (
    extract_tickets_range,
    merge_ticket_versions,
    read_tickets,
    scan_tickets,
    upsert_versions,
)
from ticketlens.sources.weather import parse_weather_payloads, read_weather_raw, weather_quarantine

__all__ = [
    "extract_tickets_range",
    "holiday_set",
    "load_districts",
    "merge_ticket_versions",
    "parse_holiday_payloads",
    "parse_weather_payloads",
    "read_holiday_raw",
    "read_tickets",
    "read_weather_raw",
    "scan_tickets",
    "upsert_versions",
    "weather_quarantine",
]
