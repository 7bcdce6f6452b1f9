"""Decoding of the web services' request log into routes and typed body fields.

Each logged request becomes one row with its route template, the numeric id in
its path and the typed fields of its JSON body. A body that is not a JSON object,
or lacks a required field of the right JSON type, is rejected with a reason
instead of failing the job. Filters on app, method and path are applied before
any JSON is parsed, so a job that needs one route decodes only that route.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staydesk.functions import jsonfields as J


@dataclass(frozen=True)
class BodyField:
    """One JSON body field: its name, JSON kind, output column and whether required."""

    name: str
    kind: str  # "int" or "str"
    column: str
    required: bool = True


def _f(name: str, kind: str, column: str, required: bool = True) -> BodyField:
    return BodyField(name, kind, column, required)


# Body fields per (app, route template), in the order they are checked.
ROUTES: dict[tuple[str, str], tuple[BodyField, ...]] = {
    ("hotel", "POST /api/bookings"): (
        _f("guestId", "int", "guest_id"), _f("roomId", "int", "room_id"),
        _f("checkIn", "str", "check_in_text"), _f("checkOut", "str", "check_out_text"),
    ),
    ("hotel", "PUT /api/bookings/{id}"): (
        _f("guestId", "int", "guest_id"), _f("roomId", "int", "room_id"),
        _f("checkIn", "str", "check_in_text"), _f("checkOut", "str", "check_out_text"),
        _f("status", "str", "status"),
    ),
    ("hotel", "GET /api/bookings/{id}"): (),
    ("hotel", "POST /api/guests"): (
        _f("name", "str", "full_name"), _f("email", "str", "email"),
        _f("phone", "str", "phone"), _f("idProofPath", "str", "id_proof"),
    ),
    ("hotel", "PUT /api/guests/{id}"): (_f("name", "str", "full_name"), _f("phone", "str", "phone")),
    ("hotel", "GET /api/guests/{id}"): (),
    ("hotel", "DELETE /api/guests/{id}"): (),
    ("hotel", "GET /api/rooms"): (),
    ("hotel", "POST /api/kafka/booking"): (_f("bookingId", "int", "booking_id"),),
    ("hotel", "POST /api/kafka/checkout"): (_f("bookingId", "int", "booking_id"),),
    ("hotel", "POST /api/auth/login"): (_f("username", "str", "username"), _f("password", "str", "_password")),
    ("visitor", "POST /api/visitors"): (
        _f("fullName", "str", "full_name"), _f("email", "str", "email"), _f("phone", "str", "phone"),
        _f("purpose", "str", "purpose", False), _f("hostEmployeeId", "int", "host_employee_id", False),
        _f("idProof", "str", "id_proof", False),
    ),
    ("visitor", "DELETE /api/visitors/{id}"): (),
    ("visitor", "POST /api/employees"): (
        _f("fullName", "str", "full_name"), _f("email", "str", "email"),
        _f("phone", "str", "phone"), _f("departmentId", "int", "department_id"),
    ),
    ("visitor", "GET /api/visitlogs/visitor/{id}"): (),
    ("visitor", "POST /api/kafka/checkin"): (_f("visitorId", "int", "visitor_id"),),
    ("visitor", "POST /api/kafka/checkout"): (_f("visitorId", "int", "visitor_id"),),
}

# Typed columns of a decoded request, in output order.
FIELD_COLUMNS: tuple[tuple[str, str], ...] = (
    ("guest_id", "bigint"), ("room_id", "bigint"), ("booking_id", "bigint"), ("visitor_id", "bigint"),
    ("host_employee_id", "bigint"), ("department_id", "bigint"), ("full_name", "string"),
    ("email", "string"), ("phone", "string"), ("id_proof", "string"), ("purpose", "string"),
    ("check_in_text", "string"), ("check_out_text", "string"), ("status", "string"), ("username", "string"),
)

# A path segment of ASCII digits is the entity id.
_ID_SEGMENT = r"/([0-9]+)(/|$)"


def route_of(method: Column, path: Column) -> Column:
    """'<method> <path>' with the numeric path segment replaced by {id}."""
    return F.concat(method, F.lit(" "), F.regexp_replace(path, r"/[0-9]+(?=/|$)", "/{id}"))


def path_id_of(path: Column) -> Column:
    """The numeric path segment as BIGINT, null if absent or out of range."""
    seg = F.regexp_extract(path, _ID_SEGMENT, 1)
    return F.when(seg != "", seg.try_cast("bigint"))


def _has_body(route: tuple[str, str]) -> bool:
    return len(ROUTES[route]) > 0


def _type_col(name: str) -> str:
    return f"_ty_{name}"


def _field_ok(f: BodyField) -> Column:
    if not f.required:  # of the wrong type, it counts as absent
        return F.lit(True)
    return F.coalesce(F.col(_type_col(f.name)) == ("BIGINT" if f.kind == "int" else "STRING"), F.lit(False))


def _field_value(v: Column, f: BodyField) -> Column:
    ty = F.col(_type_col(f.name))
    if f.kind == "int":
        return F.when(ty == "BIGINT", F.try_variant_get(v, f"$.{f.name}", "bigint"))
    return F.when(ty == "STRING", F.try_variant_get(v, f"$.{f.name}", "string"))


def _route_error(fields: tuple[BodyField, ...]) -> Column:
    err = F.lit(None).cast("string")
    for f in reversed(fields):
        err = F.when(~_field_ok(f), F.lit(f"Missing or invalid field: {f.name}")).otherwise(err)
    return F.when(~F.col("_is_object"), F.lit("Invalid JSON")).otherwise(err)


def decode_requests(requests: DataFrame, routes: list[tuple[str, str]] | None = None) -> DataFrame:
    """Decode requests into (req_id, received_at, app, method, path, route, path_id, error, fields...).

    With ``routes`` given, only requests of those (app, route) pairs are kept,
    and the method and path-prefix filters reach the Parquet scan first. Each
    body is parsed once and the JSON type of each field is computed once per
    row, whatever the number of routes that use it.
    """
    df = requests
    if routes is not None:
        pre = None
        for app, rt in routes:
            method, tmpl = rt.split(" ", 1)
            prefix = tmpl.split("{id}")[0]
            c = (F.col("app") == app) & (F.col("method") == method) & F.col("path").startswith(prefix)
            pre = c if pre is None else (pre | c)
        df = df.filter(pre)
    df = df.withColumn("route", route_of(F.col("method"), F.col("path"))).withColumn(
        "path_id", path_id_of(F.col("path"))
    )
    chosen = routes if routes is not None else list(ROUTES)
    if routes is not None:
        keep = None
        for app, rt in routes:
            c = (F.col("app") == app) & (F.col("route") == rt)
            keep = c if keep is None else (keep | c)
        df = df.filter(keep)
    body_routes = [r for r in chosen if _has_body(r)]
    names = sorted({f.name for r in body_routes for f in ROUTES[r]})
    is_body_route = None
    for app, rt in body_routes:
        c = (F.col("app") == app) & (F.col("route") == rt)
        is_body_route = c if is_body_route is None else (is_body_route | c)
    v = F.col("_body")
    parsed = F.when(is_body_route, J.parse(F.col("body"))) if is_body_route is not None else F.lit(None)
    df = df.withColumn("_body", parsed)
    df = J.materialize(
        df, {"_is_object": J.is_object(v), **{_type_col(n): F.schema_of_variant(J.field(v, f"$.{n}")) for n in names}}
    )

    def by_route(per_route) -> Column | None:
        expr = None
        for app, rt in chosen:
            val = per_route((app, rt))
            if val is None:
                continue
            cond = (F.col("app") == app) & (F.col("route") == rt)
            expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        return expr

    err = by_route(lambda r: _route_error(ROUTES[r]) if _has_body(r) else None)
    err = err if err is not None else F.lit(None).cast("string")
    # A field column reads the same JSON name whatever the route, so one
    # extraction per (column, JSON name) serves all routes using it.
    cols = []
    for name, typ in FIELD_COLUMNS:
        sources = {}
        for r in body_routes:
            for f in ROUTES[r]:
                if f.column == name:
                    sources.setdefault((f.name, f.kind), []).append(r)
        e = None
        for (fname, kind), rts in sources.items():
            cond = None
            for app, rt in rts:
                c = (F.col("app") == app) & (F.col("route") == rt)
                cond = c if cond is None else (cond | c)
            val = _field_value(v, BodyField(fname, kind, name))
            e = F.when(cond, val) if e is None else e.when(cond, val)
        e = F.when(F.col("error").isNull(), e) if e is not None else F.lit(None)
        cols.append(e.cast(typ).alias(name))
    df = J.materialize(df, {"error": err})
    out = J.materialize(df, {name: c for (name, _), c in zip(FIELD_COLUMNS, cols)})
    return out.select(
        "req_id", "received_at", "app", "method", "path", "route", "path_id", "error", *[n for n, _ in FIELD_COLUMNS]
    )


def route_requests(requests: DataFrame, app: str, route: str) -> DataFrame:
    """Decoded requests of one route."""
    return decode_requests(requests, [(app, route)])


def accepted(requests: DataFrame, app: str, route: str) -> DataFrame:
    """Decoded requests of one route whose body passed validation."""
    return route_requests(requests, app, route).filter(F.col("error").isNull())
