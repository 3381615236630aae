"""Queries against their reference SQL, evaluated by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duck
from ticketlens.plans import demand_queries as dq
from ticketlens.plans import operations as oq
from ticketlens.plans import prioritization as pq
from ticketlens.plans import resolution as rq
from ticketlens.plans import ticket_queries as tq

CASES = {
    "merge_ticket_versions": (tq.merge_ticket_versions, tq.MERGE_TICKET_VERSIONS_SQL),
    "normalize_tickets": (tq.normalize_tickets, tq.NORMALIZE_TICKETS_SQL),
    "parse_weather_payloads": (tq.parse_weather_payloads, tq.PARSE_WEATHER_PAYLOADS_SQL),
    "load_districts": (tq.load_districts, tq.LOAD_DISTRICTS_SQL),
    "ticket_profile": (tq.ticket_profile, tq.TICKET_PROFILE_SQL),
    "tickets_with_territory": (tq.tickets_with_territory, tq.TICKETS_WITH_TERRITORY_SQL),
    "territory_volume": (tq.territory_volume, tq.TERRITORY_VOLUME_SQL),
    "territory_density": (tq.territory_density, tq.TERRITORY_DENSITY_SQL),
    "clustering_box_points": (tq.clustering_box_points, tq.CLUSTERING_BOX_POINTS_SQL),
    "heat_grid": (tq.heat_grid, tq.HEAT_GRID_SQL),
    "district_choropleth": (tq.district_choropleth, tq.DISTRICT_CHOROPLETH_SQL),
    "daily_demand_weather": (dq.daily_demand_weather, dq.DAILY_DEMAND_WEATHER_SQL),
    "top_types": (dq.top_types, dq.TOP_TYPES_SQL),
    "weather_summary": (dq.weather_summary, dq.WEATHER_SUMMARY_SQL),
    "extreme_weather_days": (dq.extreme_weather_days, dq.EXTREME_WEATHER_DAYS_SQL),
    "day_classes": (dq.day_classes, dq.DAY_CLASSES_SQL),
    "calendar_features": (dq.calendar_features, dq.CALENDAR_FEATURES_SQL),
    "holiday_distance": (dq.holiday_distance, dq.HOLIDAY_DISTANCE_SQL),
    "resolution_labels": (rq.resolution_labels, rq.RESOLUTION_LABELS_SQL),
    "ticket_attributes": (rq.ticket_attributes, rq.TICKET_ATTRIBUTES_SQL),
    "class_balance": (rq.class_balance, rq.CLASS_BALANCE_SQL),
    "lookback_counts": (rq.lookback_counts, rq.LOOKBACK_COUNTS_SQL),
    "ticket_quality_flags": (tq.ticket_quality_flags, tq.TICKET_QUALITY_FLAGS_SQL),
    "area_type_mix": (tq.area_type_mix, tq.AREA_TYPE_MIX_SQL),
    "concentration_ratio": (tq.concentration_ratio, tq.CONCENTRATION_RATIO_SQL),
    "daily_top_type_counts": (dq.daily_top_type_counts, dq.DAILY_TOP_TYPE_COUNTS_SQL),
    "day_class_summary": (dq.day_class_summary, dq.DAY_CLASS_SUMMARY_SQL),
    "tickets_with_weather": (rq.tickets_with_weather, rq.TICKETS_WITH_WEATHER_SQL),
    "district_resolution_rate": (rq.district_resolution_rate, rq.DISTRICT_RESOLUTION_RATE_SQL),
    "target_encode_apply": (rq.target_encode_apply, rq.TARGET_ENCODE_APPLY_SQL),
    "missing_flags": (rq.missing_flags, rq.MISSING_FLAGS_SQL),
    "median_impute": (rq.median_impute, rq.MEDIAN_IMPUTE_SQL),
    "type_rate_by_day_class": (dq.type_rate_by_day_class, dq.TYPE_RATE_BY_DAY_CLASS_SQL),
    "daily_count_histogram": (dq.daily_count_histogram, dq.DAILY_COUNT_HISTOGRAM_SQL),
    "standin_scores": (rq.standin_scores, rq.STANDIN_SCORES_SQL),
    "confusion_matrix": (pq.confusion_matrix, pq.CONFUSION_MATRIX_SQL),
    "roc_auc": (pq.roc_auc, pq.ROC_AUC_SQL),
    "average_precision": (pq.average_precision, pq.AVERAGE_PRECISION_SQL),
    "open_backlog_daily": (oq.open_backlog_daily, oq.OPEN_BACKLOG_DAILY_SQL),
    "agency_resolution_times": (oq.agency_resolution_times, oq.AGENCY_RESOLUTION_TIMES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    got = fn(spark, sf001)
    expected = duck(sf001).sql(sql).df()
    assert_same(got, expected, list(got.columns))


def test_weather_pearson_matches_reference(spark, sf001):
    got = dq.weather_demand_correlations(spark, sf001).select("var_x", "var_y", "n", "pearson")
    expected = duck(sf001).sql(dq.WEATHER_DEMAND_PEARSON_SQL).df()
    assert_same(got, expected, ["var_x", "var_y", "n", "pearson"])
