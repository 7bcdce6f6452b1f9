"""Visitor desk jobs: registrations, visits opened and closed, check-in and
check-out messages, and reports over the visit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staydesk.functions.text import sentence_case, space_tokens
from staydesk.functions.timetext import render_db_timestamp
from staydesk.operators.intervals import present_keys
from staydesk.operators.keyed import first_request_outcomes, with_new_ids
from staydesk.operators.prefix import keyed_prefix_sum, keyed_row_index
from staydesk.session import cut_lineage, latest_version, publish_snapshots, read_snapshot, snapshot_meta
from staydesk.sources.requests import accepted, route_requests
from staydesk.sources.tables import SCHEMAS, Tables
from staydesk.sources.topics import VISITOR_TOPIC, publish

VISITOR_COLUMNS = [c.split(" ")[0] for c in SCHEMAS["visitors"].split(", ")]
VISIT_COLUMNS = [c.split(" ")[0] for c in SCHEMAS["visit_logs"].split(", ")]
HOUR = 3600 * 1_000_000  # microseconds
EMPLOYEE_COLUMNS = [c.split(" ")[0] for c in SCHEMAS["employees"].split(", ")]


def insert_employees(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Every employee plus one row per create request (retries insert again)."""
    r = accepted(requests, "visitor", "POST /api/employees")
    new = with_new_ids(r, employees, "req_id", "id")
    rows = new.select(
        "id", "full_name", "email", "phone", "department_id",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
    )
    return employees.select(*EMPLOYEE_COLUMNS).unionByName(rows)


def create_employees(spark: SparkSession, base: str) -> DataFrame:
    """Insert employees from create requests with generated ids and both audit times."""
    t = Tables(spark, base)
    return insert_employees(t.employees, t.api_requests)


def registrations(visitors: DataFrame, visit_logs: DataFrame, employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Decide every visitor registration: rejected for an unknown host, else a new
    visitor id and, when a host is named, a new open visit."""
    r = accepted(requests, "visitor", "POST /api/visitors").drop("visitor_id")
    e = employees.select(F.col("id").alias("_eid")).withColumn("_known", F.lit(True))
    r = r.join(e, F.col("host_employee_id") == F.col("_eid"), "left").drop("_eid")
    r = r.withColumn(
        "error", F.when(F.col("host_employee_id").isNotNull() & F.col("_known").isNull(), F.lit("Host employee not found"))
    ).drop("_known")
    ok = r.filter(F.col("error").isNull())
    ids = with_new_ids(ok.select("req_id"), visitors, "req_id", "visitor_id")
    visits = with_new_ids(
        ok.filter(F.col("host_employee_id").isNotNull()).select("req_id"), visit_logs, "req_id", "visit_log_id"
    )
    return r.join(ids, "req_id", "left").join(visits, "req_id", "left")


def register_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Register visitors from requests; open a visit only when a known host is named."""
    t = Tables(spark, base)
    r = registrations(t.visitors, t.visit_logs, t.employees, t.api_requests)
    return r.select("req_id", "visitor_id", "visit_log_id", "host_employee_id", "error")


def _new_rows(registered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The visitors and visits that accepted registrations add."""
    r = registered.filter(F.col("error").isNull())
    visitors = r.select(
        F.col("visitor_id").alias("id"), "full_name", "email", "phone", "purpose", "host_employee_id",
        "id_proof", F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
    )
    visits = r.filter(F.col("visit_log_id").isNotNull()).select(
        F.col("visit_log_id").alias("id"), "visitor_id", "host_employee_id",
        F.col("received_at").alias("check_in"), F.lit(None).cast("timestamp_ntz").alias("check_out"),
    )
    return visitors, visits


def publish_registrations(spark: SparkSession, base: str, root: str) -> int:
    """Append new visitors and their opened visits; publish both tables together."""
    t = Tables(spark, base)
    new_v, new_l = _new_rows(registrations(t.visitors, t.visit_logs, t.employees, t.api_requests))
    return publish_snapshots(
        root,
        {
            "visitors": t.visitors.select(*VISITOR_COLUMNS).unionByName(new_v),
            "visit_logs": t.visit_logs.select(*VISIT_COLUMNS).unionByName(new_l),
        },
    )


def delete_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of each visitor delete request: deleted, referenced (refused) or not found."""
    t = Tables(spark, base)
    d = route_requests(t.api_requests, "visitor", "DELETE /api/visitors/{id}").select(
        "req_id", F.col("path_id").alias("visitor_id")
    )
    o = first_request_outcomes(d, "req_id", "visitor_id", t.visitors, "id", t.visit_logs, "visitor_id")
    return o.select("req_id", "visitor_id", "outcome", "deleted_rows")


def visitors_after_deletes(spark: SparkSession, base: str) -> DataFrame:
    """The visitors table without the visitors the delete requests removed."""
    gone = delete_visitors(spark, base).filter(F.col("outcome") == "deleted").select(F.col("visitor_id").alias("id"))
    return Tables(spark, base).visitors.join(gone, "id", "left_anti")


def publish_visitor_deletions(spark: SparkSession, base: str, root: str) -> int:
    """Write the visitors that delete requests leave as the next version."""
    return publish_snapshots(root, {"visitors": visitors_after_deletes(spark, base)})


def checkin_messages(requests: DataFrame, visitors: DataFrame, employees: DataFrame) -> DataFrame:
    """VISITOR_CHECK_IN payload per visitor check-in request, or the first failing lookup."""
    r = accepted(requests, "visitor", "POST /api/kafka/checkin").select("req_id", "received_at", "visitor_id")
    v = visitors.select(
        F.col("id").alias("_vid"), F.col("full_name").alias("_vname"), F.col("email").alias("_vemail"),
        F.col("phone").alias("_vphone"), F.col("purpose").alias("_purpose"), F.col("id_proof").alias("_proof"),
        F.col("host_employee_id").alias("_host"),
    )
    e = employees.select(
        F.col("id").alias("_eid"), F.col("full_name").alias("_ename"), F.col("email").alias("_eemail"),
        F.col("department_id").alias("_dept"),
    )
    j = r.join(v, F.col("visitor_id") == F.col("_vid"), "left").join(e, F.col("_host") == F.col("_eid"), "left")
    error = (
        F.when(F.col("_vid").isNull(), F.lit("Visitor not found"))
        .when(F.col("_host").isNull(), F.lit("hostEmployeeId not provided"))
        .when(F.col("_eid").isNull(), F.lit("Host employee not found"))
    )
    payload = F.to_json(
        F.struct(
            F.lit("VISITOR_CHECK_IN").alias("event"),
            F.struct(
                F.col("_vid").alias("id"), F.col("_vname").alias("fullName"), F.col("_vemail").alias("email"),
                F.col("_vphone").alias("phone"), F.col("_purpose").alias("purpose"), F.col("_proof").alias("idProof"),
            ).alias("visitor"),
            F.struct(
                F.col("_eid").alias("id"), F.col("_ename").alias("name"), F.col("_eemail").alias("email"),
                F.col("_dept").alias("departmentId"),
            ).alias("host"),
        ),
        {"ignoreNullFields": "false"},
    )
    return j.select("req_id", "received_at", "visitor_id", F.when(error.isNull(), payload).alias("payload"), error.alias("error"))


def visitor_checkin_events(spark: SparkSession, base: str) -> DataFrame:
    """Turn visitor check-in requests into VISITOR_CHECK_IN messages enriched with the host."""
    t = Tables(spark, base)
    return checkin_messages(t.api_requests, t.visitors, t.employees).drop("received_at")


def checkout_matches(requests: DataFrame, visitors: DataFrame, visit_logs: DataFrame) -> DataFrame:
    """Pair each visitor check-out request with the open visit it closes.

    Per visitor the k-th request (req_id order) closes the k-th open visit (id
    order). Both sides are numbered with skew-safe per-visitor positions and
    joined on (visitor, position), so a visitor with many visits is never
    scanned by a single task.
    """
    r = accepted(requests, "visitor", "POST /api/kafka/checkout").select("req_id", "received_at", "visitor_id")
    r = keyed_row_index(r, ["visitor_id"], "req_id", "k")
    open_v = visit_logs.filter(F.col("check_out").isNull()).select(
        F.col("id").alias("visit_log_id"), F.col("visitor_id").alias("_ov"), F.col("check_in").alias("visit_check_in")
    )
    open_v = keyed_row_index(open_v, ["_ov"], "visit_log_id", "_ok")
    v = visitors.select(F.col("id").alias("_vid"), F.col("full_name").alias("_vname"))
    j = r.join(v, F.col("visitor_id") == F.col("_vid"), "left").join(
        open_v, (F.col("visitor_id") == F.col("_ov")) & (F.col("k") == F.col("_ok")), "left"
    )
    error = (
        F.when(F.col("_vid").isNull(), F.lit("Visitor not found"))
        .when(F.col("visit_log_id").isNull(), F.lit("No active visit found for this visitor"))
    )
    return j.select(
        "req_id", "received_at", "visitor_id", F.col("_vname").alias("visitor_name"),
        F.when(error.isNull(), F.col("visit_log_id")).alias("visit_log_id"), "visit_check_in", error.alias("error"),
    )


def visitor_checkout_events(spark: SparkSession, base: str) -> DataFrame:
    """Turn visitor check-out requests into VISITOR_CHECK_OUT messages for the visit they close."""
    t = Tables(spark, base)
    m = checkout_matches(t.api_requests, t.visitors, t.visit_logs)
    payload = F.to_json(
        F.struct(
            F.lit("VISITOR_CHECK_OUT").alias("event"),
            F.struct(F.col("visitor_id").alias("id"), F.col("visitor_name").alias("fullName")).alias("visitor"),
            F.struct(
                F.col("visit_log_id").alias("visitLogId"),
                render_db_timestamp(F.col("visit_check_in")).alias("checkIn"),
                render_db_timestamp(F.col("received_at")).alias("checkOut"),
            ).alias("visit"),
        ),
        {"ignoreNullFields": "false"},
    )
    return m.select("req_id", "visitor_id", "visit_log_id", F.when(F.col("error").isNull(), payload).alias("payload"), "error")


def close_visits(spark: SparkSession, base: str) -> DataFrame:
    """The visit log after check-out requests close open visits."""
    t = Tables(spark, base)
    m = checkout_matches(t.api_requests, t.visitors, t.visit_logs).filter(F.col("error").isNull())
    c = m.select(F.col("visit_log_id").alias("_id"), F.col("received_at").alias("_out"))
    j = t.visit_logs.join(c, F.col("id") == F.col("_id"), "left")
    return j.select("id", "visitor_id", "host_employee_id", "check_in", F.coalesce("_out", "check_out").alias("check_out"))


def publish_closed_visits(spark: SparkSession, base: str, root: str) -> int:
    """Write the next visit_logs snapshot."""
    return publish_snapshots(root, {"visit_logs": close_visits(spark, base)})


def replay_desk(visitors: DataFrame, visit_logs: DataFrame, employees: DataFrame, requests: DataFrame, tops: DataFrame | None = None):
    """Registrations, check-outs and deletions in req_id order: (visit_logs, visitors, outcomes) after all of them.

    What a request meets can be told without replaying those before it. A visitor exists from the registration on, and ids are handed out by rank
    as no registration depends on the others. All visits of a visitor are there when they register, or were from the start, so their k-th check-out
    since then closes their k-th open visit. And a visitor with any visit can't be deleted, while one without has nothing to close.

    tops: one row (visitor_id, visit_id) with the highest ids given out so far, where deleted rows may have held them.
    outcomes: req_id, request, visitor_id and outcome of every request.
    """
    if tops is None:
        tops = visitors.agg(F.max("id").alias("visitor_id")).crossJoin(visit_logs.agg(F.max("id").alias("visit_id")))  # one row each
    registered = cut_lineage(registrations(tops.select(F.col("visitor_id").alias("id")), tops.select(F.col("visit_id").alias("id")), employees, requests))
    new_visitors, new_visits = _new_rows(registered)
    visitors = visitors.select(*VISITOR_COLUMNS)
    visits = visit_logs.select(*VISIT_COLUMNS).unionByName(new_visits)
    born = visitors.select(F.col("id").alias("visitor_id"), F.lit(-1).cast("bigint").alias("born")).unionByName(
        registered.filter("error IS NULL").select("visitor_id", F.col("req_id").alias("born"))
    )

    deletes = route_requests(requests, "visitor", "DELETE /api/visitors/{id}").select("req_id", F.col("path_id").alias("visitor_id"))
    visited = visits.select("visitor_id").join(deletes.select("visitor_id").distinct(), "visitor_id", "left_semi").distinct().withColumn("visited", F.lit(True))
    asked = deletes.join(born, "visitor_id", "left").join(visited, "visitor_id", "left")
    known = F.coalesce(F.col("born") < F.col("req_id"), F.lit(False))
    first = asked.filter(known & F.col("visited").isNull()).groupBy("visitor_id").agg(F.min("req_id").alias("gone"))
    first = cut_lineage(first)
    asked = asked.join(first, "visitor_id", "left")
    outcome = F.when(~known, "not found").when(F.col("visited"), "referenced").when(F.col("req_id") == F.col("gone"), "deleted").otherwise("not found")
    deleted = asked.select("req_id", F.lit("delete").alias("request"), "visitor_id", outcome.alias("outcome"))

    leaving = accepted(requests, "visitor", "POST /api/kafka/checkout").select("req_id", "received_at", "visitor_id")
    leaving = leaving.join(born, "visitor_id", "left").join(first, "visitor_id", "left")
    there = known & (F.col("gone").isNull() | (F.col("req_id") < F.col("gone")))
    leaving = cut_lineage(leaving.select("req_id", "received_at", "visitor_id", there.alias("there")))
    turn = keyed_row_index(leaving.filter("there"), ["visitor_id"], "req_id", "k")
    still_open = visits.filter("check_out IS NULL").select(F.col("id").alias("closes"), "visitor_id").join(turn.select("visitor_id").distinct(), "visitor_id", "left_semi")
    closing = cut_lineage(turn.join(keyed_row_index(still_open, ["visitor_id"], "closes", "k"), ["visitor_id", "k"]).select("req_id", "closes", F.col("received_at").alias("closed_at")))
    outcome = F.when(~F.col("there"), "Visitor not found").when(F.col("closes").isNull(), "No active visit found for this visitor").otherwise("closed")
    left = leaving.join(closing, "req_id", "left").select("req_id", F.lit("check out").alias("request"), "visitor_id", outcome.alias("outcome"))

    final_visits = visits.join(closing, F.col("id") == F.col("closes"), "left").select(
        *[F.coalesce("closed_at", "check_out").alias(c) if c == "check_out" else F.col(c) for c in VISIT_COLUMNS]
    )
    final_visitors = visitors.unionByName(new_visitors).join(first.select(F.col("visitor_id").alias("id")), "id", "left_anti").select(*VISITOR_COLUMNS)
    came = registered.select("req_id", F.lit("register").alias("request"), "visitor_id", F.coalesce("error", F.lit("registered")).alias("outcome"))
    return final_visits, final_visitors, came.unionByName(left).unionByName(deleted)


def visitor_desk_replay(spark: SparkSession, base: str) -> DataFrame:
    """The visit log after all registrations, check-outs and deletions in log order."""
    t = Tables(spark, base)
    return replay_desk(t.visitors, t.visit_logs, t.employees, t.api_requests)[0]


def publish_desk_replay(spark: SparkSession, base: str, root: str) -> int:
    """Write the visitors, the visit log and each request's outcome after the log as one version.

    A version notes the last request it holds and the highest ids given out. The next run goes on from there with the requests
    behind it, so it may follow a stop or a longer log.
    """
    t = Tables(spark, base)
    visitors, visits, requests, tops, meta = t.visitors, t.visit_logs, t.api_requests, None, {}
    if latest_version(spark, root) is not None:
        meta = snapshot_meta(spark, root)
        visitors, visits = read_snapshot(spark, root, "visitors"), read_snapshot(spark, root, "visit_logs")
        requests = requests.filter(F.col("req_id") > meta["last_req_id"])
        tops = spark.createDataFrame([(meta["visitor_id"], meta["visit_id"])], "visitor_id bigint, visit_id bigint")
    final_visits, final_visitors, outcomes = replay_desk(visitors, visits, t.employees, requests, tops)
    registered = outcomes.filter("request = 'register'").agg(F.max("visitor_id")).first()[0]
    highest = {
        "last_req_id": requests.agg(F.max("req_id")).first()[0],
        "visitor_id": registered or meta.get("visitor_id") or visitors.agg(F.max("id")).first()[0],
        "visit_id": final_visits.agg(F.max("id")).first()[0],  # visits are never deleted
    }
    meta |= {k: int(v) for k, v in highest.items() if v is not None}
    return publish_snapshots(root, {"visitors": final_visitors, "visit_logs": final_visits, "outcomes": outcomes}, {"last_req_id": -1, "visitor_id": 0, "visit_id": 0} | meta)


def visit_history(spark: SparkSession, base: str) -> DataFrame:
    """All visits of the visitors named by history requests, once per request."""
    t = Tables(spark, base)
    r = route_requests(t.api_requests, "visitor", "GET /api/visitlogs/visitor/{id}").select(
        "req_id", F.col("path_id").alias("_vid")
    )
    return r.join(t.visit_logs, F.col("_vid") == F.col("visitor_id")).select(
        "req_id", "id", "visitor_id", "host_employee_id", "check_in", "check_out"
    )


def list_visit_logs(spark: SparkSession, base: str) -> DataFrame:
    """The whole visit log newest id first (a range-partitioned global sort)."""
    return Tables(spark, base).visit_logs.orderBy(F.col("id").desc())


def first_open_visit(spark: SparkSession, base: str) -> DataFrame:
    """Per visitor with an open visit, the open visit with the lowest id."""
    v = Tables(spark, base).visit_logs.filter(F.col("check_out").isNull())
    m = v.groupBy("visitor_id").agg(F.min(F.struct("id", "host_employee_id", "check_in")).alias("m"))
    return m.select("visitor_id", "m.id", "m.host_employee_id", "m.check_in")


def visitor_visit_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per visitor, the sorted list of visit ids with its size, ends, reverse and text."""
    v = Tables(spark, base).visit_logs
    lists = v.groupBy("visitor_id").agg(F.sort_array(F.collect_list("id")).alias("visit_ids"))
    return lists.select(
        "visitor_id",
        "visit_ids",
        F.size("visit_ids").alias("size"),
        F.get("visit_ids", 0).alias("first_id"),
        F.element_at("visit_ids", -1).alias("last_id"),
        F.reverse("visit_ids").alias("reversed"),
        F.array_join(F.transform("visit_ids", lambda x: x.cast("string")), ",").alias("joined"),
    )


def department_rosters(spark: SparkSession, base: str) -> DataFrame:
    """One '<department>: <employee>' line per member of each department."""
    e = Tables(spark, base).employees
    return e.select(
        F.col("id").alias("employee_id"),
        "department_id",
        F.concat(F.col("department_id").cast("string"), F.lit(": "), F.col("full_name")).alias("line"),
    )


def host_visits_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Visits, open visits and closed minutes per host and check-in day."""
    t = Tables(spark, base)
    v = t.visit_logs
    closed = v.check_out.isNotNull() & (v.check_out >= v.check_in)
    minutes = F.when(closed, F.floor(F.timestamp_diff("SECOND", v.check_in, v.check_out) / 60))
    agg = v.groupBy("host_employee_id", F.to_date("check_in").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("check_out").isNull(), 1)).alias("open_visits"),
        F.coalesce(F.sum(minutes), F.lit(0)).cast("bigint").alias("minutes"),
    )
    e = t.employees.select(F.col("id").alias("_eid"), F.col("full_name").alias("host_name"))
    return agg.join(e, F.col("host_employee_id") == F.col("_eid"), "left").select(
        "host_employee_id", "day", "host_name", "visits", "open_visits", "minutes"
    )


def peak_headcounts(visit_logs: DataFrame) -> DataFrame:
    """Per day on which somebody comes, the most visitors on site at one moment and the first such moment.

    Each such day also gets a mark at midnight, where those who stayed overnight are counted.
    """
    moves = present_keys(visit_logs, "visitor_id", "check_in", "check_out").withColumn("comes", F.lit(False))
    days = visit_logs.filter("check_out IS NULL OR check_out > check_in").select(F.to_date("check_in").cast("timestamp_ntz").alias("at")).distinct()
    moves = moves.unionByName(days.select("at", F.lit(0).cast("bigint").alias("change"), F.lit(True).alias("comes")))
    moves = moves.groupBy("at").agg(F.sum("change").alias("change"), F.max("comes").alias("comes"))
    present = keyed_prefix_sum(moves, [], "at", "change", "present", block=HOUR)
    by_day = present.groupBy(F.to_date("at").alias("day")).agg(F.min(F.struct((-F.col("present")).alias("fewer"), "at")).alias("peak"), F.max("comes").alias("comes"))
    return by_day.filter("comes").select("day", (-F.col("peak.fewer")).alias("peak"), F.col("peak.at").alias("peak_at"))


def peak_visitors_by_day(spark: SparkSession, base: str) -> DataFrame:
    """The headcount a security desk plans evacuations by: each day's largest number of visitors on site, and when."""
    return peak_headcounts(Tables(spark, base).visit_logs)


def normalize_purposes(spark: SparkSession, base: str) -> DataFrame:
    """Visitor purposes trimmed of control characters, lower-cased, first character capitalised."""
    v = Tables(spark, base).visitors
    return v.select("id", "purpose", sentence_case(F.col("purpose")).alias("clean_purpose"))


def word_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of visitor purposes split on single spaces, case-sensitive."""
    v = Tables(spark, base).visitors.filter(F.col("purpose").isNotNull())
    return v.select(F.explode(space_tokens(F.col("purpose"))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count")
    )


def publish_visitor_events(spark: SparkSession, base: str, folder: str) -> None:
    """Publish VISITOR_CHECK_IN and VISITOR_CHECK_OUT payloads to the visitor topic."""
    t = Tables(spark, base)
    ins = checkin_messages(t.api_requests, t.visitors, t.employees).select("req_id", "received_at", "payload")
    outs = visitor_checkout_events(spark, base).join(
        t.api_requests.select("req_id", "received_at"), "req_id"
    ).select("req_id", "received_at", "payload")
    publish(ins.unionByName(outs), VISITOR_TOPIC, folder)
