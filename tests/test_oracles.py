"""Each query against its DuckDB statement over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from staydesk.plans import bookings, flows, guests, messages, quality, requests, stays, traffic, visitors
from tests.compare import bag, diff, duck

SQL_DIR = Path(__file__).resolve().parents[1] / "staydesk" / "plans" / "sql"

JOBS = {
    "guest_stay_report": stays.guest_stay_report,
    "guest_booking_totals": stays.guest_booking_totals,
    "settle_amounts": stays.settle_amounts,
    "fold_sum_nights": stays.fold_sum_nights,
    "nights_sum_and_mean": stays.nights_sum_and_mean,
    "max_booked_nights": stays.max_booked_nights,
    "booking_row_index": stays.booking_row_index,
    "running_nights": stays.running_nights,
    "remaining_nights": stays.remaining_nights,
    "first_match": stays.first_match,
    "high_value_stays": stays.high_value_stays,
    "filter_map_nights": stays.filter_map_nights,
    "occupancy_ratio": stays.occupancy_ratio,
    "stay_payment_fees": stays.stay_payment_fees,
    "tier_pricing": stays.tier_pricing,
    "category_revenue_by_month": stays.category_revenue_by_month,
    "occupancy_by_day": stays.occupancy_by_day,
    "overlapping_bookings": stays.overlapping_bookings,
    "list_available_rooms": stays.list_available_rooms,
    "room_category_labels": stays.room_category_labels,
    "room_bag_except": stays.room_bag_except,
    "delete_room_categories": stays.delete_room_categories,
    "contacts_union_all": quality.contacts_union_all,
    "contacts_set_union": quality.contacts_set_union,
    "contacts_set_except": quality.contacts_set_except,
    "fk_orphans": quality.fk_orphans,
    "duplicate_guests": quality.duplicate_guests,
    "validate_contacts": quality.validate_contacts,
    "classify_signal_status": traffic.classify_signal_status,
    "record_violations": traffic.record_violations,
    "violations_by_signal": traffic.violations_by_signal,
    "repeat_offenders": traffic.repeat_offenders,
    "visitor_visit_lists": visitors.visitor_visit_lists,
    "department_rosters": visitors.department_rosters,
    "host_visits_by_day": visitors.host_visits_by_day,
    "first_open_visit": visitors.first_open_visit,
    "list_visit_logs": visitors.list_visit_logs,
    "visit_history": visitors.visit_history,
    "parse_integer_ids": requests.parse_integer_ids,
    "decode_hotel_events": messages.decode_hotel_events,
    "decode_people": messages.decode_people,
    "select_integer_sno": messages.select_integer_sno,
    "security_log": messages.security_log,
    "validate_logins": requests.validate_logins,
    "deduplicate_topic_records": messages.deduplicate_topic_records,
    "decode_visitor_events": messages.decode_visitor_events,
    "topic_dead_letters": messages.topic_dead_letters,
    "hotel_checkout_events": bookings.hotel_checkout_events,
    "hotel_checkin_events": bookings.hotel_checkin_events,
    "next_daily_slot": messages.next_daily_slot,
    "active_guests": messages.active_guests,
    "active_guest_summary": messages.active_guest_summary,
    "create_guests": guests.create_guests,
    "create_employees": visitors.create_employees,
    "update_guests": guests.update_guests,
    "delete_guests": guests.delete_guests,
    "delete_visitors": visitors.delete_visitors,
    "close_visits": visitors.close_visits,
    "visitor_checkin_events": visitors.visitor_checkin_events,
    "visitor_checkout_events": visitors.visitor_checkout_events,
    "replace_bookings": bookings.replace_bookings,
    "apply_checkouts": bookings.apply_checkouts,
    "admit_bookings": bookings.admit_bookings,
    "word_frequency": visitors.word_frequency,
    "register_visitors": visitors.register_visitors,
    "hourly_event_counts": messages.hourly_event_counts,
    "hotel_notifications": messages.hotel_notifications,
    "visitor_notifications": messages.visitor_notifications,
    "checkin_message_flow": flows.checkin_message_flow,
    "room_night_grid": stays.room_night_grid,
    "daily_menu_digest": messages.daily_menu_digest,
    "nested_prefix_filter": messages.nested_prefix_filter,
    "update_signal_status": traffic.update_signal_status,
    "unmatched_signal_changes": traffic.unmatched_signal_changes,
    "convert_readings": stays.room_temperatures,
    "repair_room_availability": stays.repair_room_availability,
    "normalize_purposes": visitors.normalize_purposes,
    "parse_and_divide": messages.parse_and_divide,
    "data_quality_report": quality.data_quality_report,
    "serve_lookups": requests.serve_lookups,
    "export_json": requests.export_json,
    "update_guest_outcomes": guests.update_guest_outcomes,
    "replace_outcomes": bookings.replace_outcomes,
    "guests_after_deletes": guests.guests_after_deletes,
    "visitors_after_deletes": visitors.visitors_after_deletes,
    "normalize_timestamps": requests.normalize_timestamps,
    "outbox_delivery": messages.outbox_delivery,
    "parse_api_requests": requests.parse_api_requests,
    "request_volume_by_route": requests.request_volume_by_route,
    "guest_identity_clusters": quality.guest_identity_clusters,
}


def test_every_statement_has_a_job():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf001, name):
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        pytest.skip("no statement")
    df = JOBS[name](spark, sf001)
    con = duck(sf001)
    rel = con.sql(path.read_text())
    assert df.columns == rel.columns
    got, want = bag(df.collect()), bag(rel.fetchall())
    assert got == want, diff(got, want)


def test_visit_log_listing_order(spark, sf001):
    ids = [r.id for r in visitors.list_visit_logs(spark, sf001).collect()]
    assert ids == sorted(ids, reverse=True)
