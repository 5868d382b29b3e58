"""The SQL surface: views, scalar functions and table functions by name.

``register_sql`` lets SQL users query the reports the way the operational
database offered them: the ``fleet_status``, ``flight_revenue`` and
``customer_activity`` views; the scalar functions ``flight_length_km(flight)``,
``km_flown(plane[, start[, end]])`` and ``repair_costs(plane[, start[, end]])``
with their default windows; and the table functions
``customer_reservations(customer)``, ``flight_manifest(flight)`` and
``crew_assignments(employee)``.  Views are lazy DataFrames; the functions are
SQL functions that Spark inlines and decorrelates into joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.functions.timecalc import TimeLike, to_datetime
from flightops.operators import crew, customers, fleet, revenue
from flightops.schema import SCHEMAS
from flightops.sources.tables import read_tables

SNAPSHOT_AS_OF = "2025-06-01 00:00:00"


def _ts(value: TimeLike) -> str:
    return f"TIMESTAMP_NTZ'{to_datetime(value).isoformat(sep=' ')}'"


def register_sql(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF,
                 prefix: str = "") -> None:
    """Register the tables, views and functions of the extract at ``path`` in
    the session, with ``as_of`` standing for the current time."""
    t = read_tables(spark, path)
    for name in SCHEMAS:
        t[name].createOrReplaceTempView(prefix + name)
    fleet.fleet_status(t["aircraft"], t["flights"], t["airports"], t["service_requests"],
                       as_of).createOrReplaceTempView(prefix + "fleet_status")
    revenue.flight_revenue(t["flights"], t["tickets"], t["airports"],
                           as_of).createOrReplaceTempView(prefix + "flight_revenue")
    customers.customer_activity(t["account_holders"], t["bookings"],
                                t["tickets"]).createOrReplaceTempView(prefix + "customer_activity")
    fleet.flight_length(t["flights"], t["airports"]).createOrReplaceTempView(
        prefix + "flight_lengths")
    customers.customer_reservations(t["bookings"], t["tickets"], t["flights"], t["aircraft"],
                                    t["airports"]).createOrReplaceTempView(
        prefix + "all_customer_reservations")
    crew.crew_assignments(t["crew_duties"], t["flights"]).createOrReplaceTempView(
        prefix + "all_crew_assignments")

    now = _ts(as_of)
    p = prefix
    statements = [
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}flight_length_km(for_flight BIGINT)
        RETURNS DOUBLE RETURN
        (SELECT max(l.distance_km) FROM {p}flight_lengths l WHERE l.flight_number = for_flight)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}km_flown(
            for_plane STRING, window_start TIMESTAMP_NTZ DEFAULT NULL,
            window_end TIMESTAMP_NTZ DEFAULT NULL)
        RETURNS DOUBLE RETURN
        (SELECT coalesce(sum(l.distance_km), 0D)
         FROM {p}flights f JOIN {p}flight_lengths l ON l.flight_number = f.flight_number
         WHERE upper(rtrim(f.plane)) = upper(rtrim(for_plane))
           AND f.arrival_ts BETWEEN coalesce(window_start, timestampadd(YEAR, -1, {now}))
                                AND least(coalesce(window_end, {now}), {now}))""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}repair_costs(
            for_plane STRING, window_start TIMESTAMP_NTZ DEFAULT NULL,
            window_end TIMESTAMP_NTZ DEFAULT NULL)
        RETURNS DECIMAL(29, 4) RETURN
        (SELECT CAST(coalesce(sum(o.total_price), 0) AS DECIMAL(29, 4))
         FROM {p}service_requests s JOIN {p}parts_orders o ON o.service_request = s.request_number
         WHERE upper(rtrim(s.plane)) = upper(rtrim(for_plane))
           AND CAST(s.resolution_date AS TIMESTAMP_NTZ)
               BETWEEN coalesce(window_start, timestampadd(YEAR, -1, {now})) AND coalesce(window_end, {now}))""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}customer_reservations(for_customer BIGINT)
        RETURNS TABLE (reservation_id BIGINT, ticket_number BIGINT, price DECIMAL(19, 4),
                       first_name STRING, last_name STRING, plane STRING, manufacturer STRING,
                       model STRING, origin STRING, departure_terminal STRING,
                       departure_gate STRING, destination STRING, arrival_terminal STRING,
                       arrival_gate STRING, departure_ts TIMESTAMP_NTZ,
                       arrival_ts TIMESTAMP_NTZ, duration BIGINT, distance_km DOUBLE)
        RETURN SELECT reservation_id, ticket_number, price, first_name, last_name, plane,
                      manufacturer, model, origin, departure_terminal, departure_gate,
                      destination, arrival_terminal, arrival_gate, departure_ts, arrival_ts,
                      duration, distance_km
               FROM {p}all_customer_reservations WHERE customer_id = for_customer""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}flight_manifest(for_flight BIGINT)
        RETURNS TABLE (ticket_number BIGINT, first_name STRING, last_name STRING)
        RETURN SELECT DISTINCT ticket_number, first_name, last_name FROM {p}tickets
               WHERE flight_number = for_flight""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {p}crew_assignments(for_employee BIGINT)
        RETURNS TABLE (flight_number BIGINT, origin STRING, destination STRING,
                       departure_ts TIMESTAMP_NTZ, arrival_ts TIMESTAMP_NTZ, pilot BOOLEAN)
        RETURN SELECT flight_number, origin, destination, departure_ts, arrival_ts, pilot
               FROM {p}all_crew_assignments WHERE crew_id = for_employee""",
    ]
    for sql in statements:
        spark.sql(sql)


def fleet_status_via_sql(spark: SparkSession, path: str,
                         as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    """The fleet status board written in SQL over the registered surface: the
    aircraft with the ``km_flown`` function over all time, joined to the next
    flights and open requests of the ``fleet_status`` view."""
    register_sql(spark, path, as_of)
    return spark.sql("""
        SELECT a.registration_number, a.manufacturer, a.model, a.capacity,
               km_flown(a.registration_number, TIMESTAMP_NTZ'1800-01-01 00:00:00') AS km_flown,
               s.origin, s.destination, s.departs, s.arrives, s.open_requests, s.max_priority
        FROM aircraft a JOIN fleet_status s ON s.registration_number = a.registration_number""")
