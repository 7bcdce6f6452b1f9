"""End-to-end flows that chain request jobs, the message envelope and the
topic decoders, as the services do across the message broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staydesk.plans.bookings import checkin_events, checkout_events
from staydesk.plans.messages import decode_hotel, hotel_messages
from staydesk.sources.tables import Tables
from staydesk.sources.topics import HOTEL_TOPIC, append_new, as_envelope, publish_once


def checkin_message_flow(spark: SparkSession, base: str, wifi_password: str = "ask-at-reception") -> DataFrame:
    """Check-in requests to CHECK_IN payloads to the three guest messages each produces."""
    t = Tables(spark, base)
    ev = checkin_events(t.api_requests, t.bookings, t.guests, t.rooms).filter(F.col("error").isNull())
    recs = as_envelope(ev, HOTEL_TOPIC, "req_id", "received_at", "payload")
    msgs = hotel_messages(decode_hotel(recs), wifi_password)
    return msgs.select(F.col("offset").alias("seq"), "kind", "recipient", "subject", "body")


def hotel_events(t: Tables) -> DataFrame:
    """(req_id, received_at, payload, error) of every check-in and check-out request of the hotel."""
    columns = ["req_id", "received_at", "payload", "error"]
    ins = checkin_events(t.api_requests, t.bookings, t.guests, t.rooms).select(*columns)
    return ins.unionByName(checkout_events(t.api_requests, t.bookings, t.guests).select(*columns))


def guests_in_house(events: DataFrame) -> DataFrame:
    """Who is in the house after these decoded events of one producer, with the check-in that says so.

    Only a guest's last event by offset counts, so events may come in any order and more than once.
    """
    last = events.groupBy("guest_id").agg(F.max(F.struct("offset", "event", "email", "room_number")).alias("last"))
    return last.filter("last.event = 'CHECK_IN'").select("guest_id", "last.email", "last.room_number", F.col("last.offset").alias("req_id"))


def hotel_presence_flow(spark: SparkSession, base: str) -> DataFrame:
    """Check-in and check-out requests to messages, and from these to the guests who are in the house at the end."""
    records = as_envelope(hotel_events(Tables(spark, base)), HOTEL_TOPIC, "req_id", "received_at", "payload")
    return guests_in_house(decode_hotel(records))


def publish_hotel_flow(spark: SparkSession, base: str, topic_folder: str, failed_folder: str) -> None:
    """Send the messages of all check-in and check-out requests to the hotel topic, and keep the failed requests with their error.

    May be repeated after a stop, or with a longer log: each message and each failed request is written once.
    ``streaming.jobs.run_hotel_events`` reads the topic back.
    """
    events = hotel_events(Tables(spark, base))
    publish_once(events, HOTEL_TOPIC, topic_folder)
    append_new(events.filter("error IS NOT NULL").select("req_id", "received_at", "error"), failed_folder, ["req_id"])
