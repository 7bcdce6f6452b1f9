"""Physical plans: no row-at-a-time Python, filters and columns pushed to the scan,
hot keys never scanned by a window partitioned on the key alone."""

from __future__ import annotations

import re

import pytest

from staydesk.plans import bookings, guests, messages, quality, requests, stays, traffic, visitors
from staydesk.sources.requests import route_requests
from staydesk.sources.tables import Tables

BATCH_JOBS = [
    stays.guest_stay_report, stays.running_nights, stays.remaining_nights, stays.booking_row_index,
    stays.overlapping_bookings, stays.occupancy_by_day, stays.room_bag_except, bookings.admit_bookings,
    bookings.hotel_checkin_events, bookings.apply_checkouts, guests.create_guests, guests.delete_guests,
    visitors.visitor_checkout_events, visitors.close_visits, visitors.register_visitors, visitors.word_frequency,
    messages.decode_hotel_events, messages.topic_dead_letters, messages.active_guests, messages.daily_menu_digest,
    messages.hourly_event_counts, requests.parse_api_requests, requests.request_volume_by_route, requests.export_json,
    quality.data_quality_report, quality.fk_orphans, traffic.violations_by_signal, traffic.approx_top_signals,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", p)


def test_route_filters_reach_the_scan(spark, sf001):
    df = route_requests(Tables(spark, sf001).api_requests, "hotel", "POST /api/bookings")
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "EqualTo(app,hotel)" in text and "EqualTo(method,POST)" in text and "StringStartsWith(path,/api/bookings)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    df = stays.room_category_labels(spark, sf001)
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas and all("created_at" not in s and "is_available" not in s for s in schemas)


@pytest.mark.parametrize("job", [stays.running_nights, stays.booking_row_index, bookings.admit_bookings,
                                 visitors.visitor_checkout_events, messages.daily_menu_digest], ids=lambda f: f.__name__)
def test_keyed_scans_are_blocked(spark, sf001, job):
    p = plan(job(spark, sf001))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", p)
    assert windows
    for partition, order in windows:
        # rows are scanned per (key, block); per-key scans run over block totals, ordered by block
        assert "_block" in partition or "_block" in order, (partition, order)
