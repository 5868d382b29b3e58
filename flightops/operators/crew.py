"""Crew reports: assignments, monthly flying, pilot hours and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flightops.functions.keys import code_key
from flightops.functions.timecalc import TimeLike, minute_boundaries, month_start, ts_lit
from flightops.operators.common import aircraft_keys
from flightops.operators.sequence import overlapping_pairs


def crew_assignments(crew_duties: DataFrame, flights: DataFrame,
                     crew_id: int | None = None) -> DataFrame:
    """All past and future flights of every crew member (or of ``crew_id``),
    with the pilot flag; identical duty rows once."""
    duties = crew_duties.distinct()
    if crew_id is not None:
        duties = duties.where(F.col("crew_id") == F.lit(crew_id))
    legs = flights.select("flight_number", "origin", "destination", "departure_ts", "arrival_ts")
    return (duties.join(legs, "flight_number")
            .select("crew_id", "flight_number", "origin", "destination", "departure_ts",
                    "arrival_ts", "pilot"))


def _crew_flights(crew_duties: DataFrame) -> DataFrame:
    """One row per (crew, flight) pair; ``piloted`` is true if any listing says so."""
    return (crew_duties.groupBy("crew_id", "flight_number")
            .agg(F.coalesce(F.bool_or(F.col("pilot")), F.lit(False)).alias("piloted")))


def crew_monthly_flight_minutes(crew_duties: DataFrame, flights: DataFrame) -> DataFrame:
    """Flights, pilot flights and flight minutes per crew member and month."""
    legs = flights.select("flight_number", month_start("departure_ts").alias("month"),
                          minute_boundaries("departure_ts", "arrival_ts").alias("minutes"))
    return (_crew_flights(crew_duties).join(legs, "flight_number")
            .groupBy("crew_id", "month")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if("piloted").alias("pilot_flights"),
                 F.sum("minutes").cast("bigint").alias("minutes")))


def pilot_hours_by_aircraft_type(crew_duties: DataFrame, flights: DataFrame,
                                 aircraft: DataFrame, as_of: TimeLike) -> DataFrame:
    """Flights and minutes each pilot flew per aircraft manufacturer and model
    on flights completed before ``as_of``."""
    piloted = _crew_flights(crew_duties).where("piloted").select("crew_id", "flight_number")
    legs = (flights.where(F.col("arrival_ts") < ts_lit(as_of))
            .select("flight_number", code_key("plane").alias("plane_key"),
                    minute_boundaries("departure_ts", "arrival_ts").alias("minutes")))
    types = aircraft_keys(aircraft).select("plane_key", "manufacturer", "model")
    return (piloted.join(legs, "flight_number").join(types, "plane_key")
            .groupBy("crew_id", "manufacturer", "model")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.sum("minutes").cast("bigint").alias("minutes")))


def crew_license_gaps(crew_duties: DataFrame, flights: DataFrame, aircraft: DataFrame,
                      licenses: DataFrame) -> DataFrame:
    """Pilots on past or planned flights of an aircraft type, manufacturer and
    model together, for which they hold no rating."""
    piloted = _crew_flights(crew_duties).where("piloted").select("crew_id", "flight_number")
    types = aircraft_keys(aircraft).select("plane_key", code_key("manufacturer").alias("manufacturer"),
                                           code_key("model").alias("model"))
    legs = flights.select("flight_number", "departure_ts", code_key("plane").alias("plane_key"))
    flown = (piloted.join(legs, "flight_number").join(types, "plane_key")
             .groupBy("crew_id", "manufacturer", "model")
             .agg(F.count(F.lit(1)).alias("flights"), F.min("departure_ts").alias("first_departure"),
                  F.max("departure_ts").alias("last_departure")))
    rated = licenses.select(F.col("pilot_id").alias("crew_id"), code_key("manufacturer").alias("manufacturer"),
                            code_key("model").alias("model")).distinct()
    return flown.join(rated, ["crew_id", "manufacturer", "model"], "left_anti")


def crew_schedule_conflicts(crew_duties: DataFrame, flights: DataFrame) -> DataFrame:
    """Crew members on two flights whose [departure, arrival) overlap."""
    duties = crew_duties.select("crew_id", "flight_number").distinct()
    legs = flights.select("flight_number", "departure_ts", "arrival_ts")
    timed = duties.join(legs, "flight_number")
    pairs = overlapping_pairs(timed, "crew_id", "flight_number", "departure_ts", "arrival_ts")
    return pairs.select("crew_id", F.col("first").alias("first_flight"),
                        F.col("second").alias("second_flight"))


# DuckDB SQL stating what the crew reports return, over the raw tables.

CREW_ASSIGNMENTS_SQL = """
SELECT d.crew_id, f.flight_number, f.origin, f.destination, f.departure_ts, f.arrival_ts, d.pilot
FROM (SELECT DISTINCT crew_id, flight_number, pilot FROM crew_duties) d
JOIN flights f ON f.flight_number = d.flight_number
"""

CREW_MONTHLY_FLIGHT_MINUTES_SQL = """
WITH pairs AS (
  SELECT crew_id, flight_number, coalesce(bool_or(pilot), false) AS piloted
  FROM crew_duties GROUP BY crew_id, flight_number)
SELECT p.crew_id, CAST(date_trunc('month', f.departure_ts) AS DATE) AS month,
       count(*) AS flights, count(*) FILTER (WHERE p.piloted) AS pilot_flights,
       CAST(sum(date_diff('minute', f.departure_ts, f.arrival_ts)) AS BIGINT) AS minutes
FROM pairs p JOIN flights f ON f.flight_number = p.flight_number
GROUP BY 1, 2
"""

PILOT_HOURS_BY_AIRCRAFT_TYPE_SQL = """
WITH pairs AS (
  SELECT crew_id, flight_number FROM crew_duties
  GROUP BY crew_id, flight_number HAVING bool_or(pilot))
SELECT p.crew_id, a.manufacturer, a.model, count(*) AS flights,
       CAST(sum(date_diff('minute', f.departure_ts, f.arrival_ts)) AS BIGINT) AS minutes
FROM pairs p
JOIN flights f ON f.flight_number = p.flight_number
JOIN aircraft a ON upper(rtrim(a.registration_number)) = upper(rtrim(f.plane))
WHERE f.arrival_ts < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY 1, 2, 3
"""

CREW_SCHEDULE_CONFLICTS_SQL = """
WITH duty AS (
  SELECT DISTINCT d.crew_id, f.flight_number, f.departure_ts, f.arrival_ts
  FROM crew_duties d JOIN flights f ON f.flight_number = d.flight_number)
SELECT a.crew_id, a.flight_number AS first_flight, b.flight_number AS second_flight
FROM duty a JOIN duty b ON a.crew_id = b.crew_id AND a.flight_number < b.flight_number
WHERE a.arrival_ts > a.departure_ts AND b.arrival_ts > b.departure_ts
  AND a.departure_ts < b.arrival_ts AND b.departure_ts < a.arrival_ts
"""

CREW_LICENSE_GAPS_SQL = """
SELECT d.crew_id, upper(rtrim(a.manufacturer)) AS manufacturer, upper(rtrim(a.model)) AS model,
       count(DISTINCT f.flight_number) AS flights, min(f.departure_ts) AS first_departure,
       max(f.departure_ts) AS last_departure
FROM crew_duties d JOIN flights f ON f.flight_number = d.flight_number
JOIN aircraft a ON upper(rtrim(a.registration_number)) = upper(rtrim(f.plane))
WHERE d.pilot AND NOT EXISTS (
  SELECT 1 FROM licenses l WHERE l.pilot_id = d.crew_id
    AND upper(rtrim(l.manufacturer)) = upper(rtrim(a.manufacturer))
    AND upper(rtrim(l.model)) = upper(rtrim(a.model)))
GROUP BY 1, 2, 3
"""
