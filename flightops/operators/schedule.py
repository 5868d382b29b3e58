"""Schedule reports: durations, status, traffic, utilisation and scheduling
errors that the schema allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flightops.functions.keys import code_key
from flightops.functions.timecalc import (TimeLike, minute_boundaries, month_start, ts_lit,
                                          whole_minutes_between)
from flightops.operators.common import aircraft_keys
from flightops.operators.sequence import count_points_before, overlapping_pairs, with_previous


def flight_duration(flights: DataFrame) -> DataFrame:
    """Scheduled minutes of every flight, counted as minute boundaries crossed."""
    return flights.select("flight_number",
                          minute_boundaries("departure_ts", "arrival_ts").alias("duration"))


def flight_status_board(flights: DataFrame, as_of: TimeLike) -> DataFrame:
    """Status of every flight at ``as_of``: scheduled, airborne or completed."""
    t = ts_lit(as_of)
    status = (F.when(F.col("departure_ts") > t, "scheduled")
              .when(F.col("arrival_ts") <= t, "completed")
              .otherwise("airborne"))
    return flights.select("flight_number", "plane", "origin", "destination",
                          "departure_ts", "arrival_ts", status.alias("status"))


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per airport code and calendar day."""
    deps = flights.select(code_key("origin").alias("airport"),
                          F.to_date("departure_ts").alias("day"),
                          F.lit(1).alias("d"), F.lit(0).alias("a"))
    arrs = flights.select(code_key("destination").alias("airport"),
                          F.to_date("arrival_ts").alias("day"),
                          F.lit(0).alias("d"), F.lit(1).alias("a"))
    return (deps.unionByName(arrs).groupBy("airport", "day")
            .agg(F.sum("d").cast("bigint").alias("departures"),
                 F.sum("a").cast("bigint").alias("arrivals")))


def plane_monthly_utilization(flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flights and block minutes per known aircraft and month of departure."""
    planes = aircraft_keys(aircraft).select("plane_key")
    legs = flights.select(code_key("plane").alias("plane_key"),
                          month_start("departure_ts").alias("month"),
                          minute_boundaries("departure_ts", "arrival_ts").alias("minutes"))
    return (legs.join(planes.distinct(), "plane_key")
            .groupBy("plane_key", "month")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.sum("minutes").cast("bigint").alias("block_minutes"))
            .select(F.col("plane_key").alias("registration_number"), "month", "flights",
                    "block_minutes"))


def overlapping_plane_flights(flights: DataFrame) -> DataFrame:
    """Pairs of flights of one aircraft whose [departure, arrival) overlap."""
    legs = flights.select(code_key("plane").alias("plane"), "flight_number",
                          "departure_ts", "arrival_ts")
    pairs = overlapping_pairs(legs, "plane", "flight_number", "departure_ts", "arrival_ts")
    overlap = whole_minutes_between(F.greatest("a_s", "b_s"), F.least("a_e", "b_e"))
    return pairs.select("plane", F.col("first").alias("first_flight"),
                        F.col("second").alias("second_flight"),
                        overlap.cast("bigint").alias("overlap_minutes"))


def plane_location_breaks(flights: DataFrame) -> DataFrame:
    """Consecutive legs of an aircraft where the next one does not leave from
    where the previous one landed."""
    legs = flights.select(code_key("plane").alias("plane"), "flight_number", "departure_ts",
                          code_key("origin").alias("origin"),
                          code_key("destination").alias("destination"))
    with_prev = with_previous(legs, "plane", month_start("departure_ts"),
                              order=["departure_ts", "flight_number"], carry=["destination"])
    return (with_prev.where(F.col("prev_flight_number").isNotNull()
                            & (F.col("prev_destination") != F.col("origin")))
            .select("plane", F.col("prev_flight_number").alias("prev_flight"),
                    F.col("flight_number").alias("next_flight"),
                    "prev_destination", F.col("origin").alias("next_origin")))


def connection_opportunities(flights: DataFrame, min_connect_minutes: int = 45,
                             max_connect_minutes: int = 360) -> DataFrame:
    """Per airport, connections between an arriving flight a and a different
    departing flight b with min_connect <= b.departure - a.arrival <= max_connect.

    Pairs are counted, never listed: for each arrival, the departures in its
    connection window are a difference of two as-of ranks among the airport's
    departures, and for each departure the arrivals in its window likewise,
    all in one pass over the airport's events.  A hub therefore costs the same
    per flight as any other airport.  A same-airport leg that would connect to
    itself is taken out.
    """
    lo_gap = F.make_dt_interval(mins=F.lit(min_connect_minutes))
    hi_gap = F.make_dt_interval(mins=F.lit(max_connect_minutes))
    legs = flights.select("flight_number", code_key("origin").alias("o"),
                          code_key("destination").alias("d"), "departure_ts", "arrival_ts")
    own = ((F.col("o") == F.col("d"))
           & (F.col("departure_ts") >= F.col("arrival_ts") + lo_gap)
           & (F.col("departure_ts") <= F.col("arrival_ts") + hi_gap)).cast("long")
    legs = legs.withColumn("own", own)
    dep, arr = 0, 1
    points = legs.select(F.col("o").alias("airport"), F.col("departure_ts").alias("t"),
                         F.lit(dep).alias("series")).unionByName(
        legs.select(F.col("d").alias("airport"), F.col("arrival_ts").alias("t"),
                    F.lit(arr).alias("series")))

    def bound(t, inclusive: bool, sign: int):
        return F.struct(t.alias("t"), F.lit(inclusive).alias("inclusive"),
                        F.lit(sign).alias("sign"))

    # An arrival asks for departures in [arrival + min, arrival + max] at its
    # destination; a departure asks for arrivals in [departure - max,
    # departure - min] at its origin.
    asks = legs.select(
        "flight_number",
        F.array(
            F.struct(F.col("d").alias("airport"), F.lit(dep).alias("series"),
                     bound(F.col("arrival_ts") + lo_gap, False, -1).alias("b")),
            F.struct(F.col("d").alias("airport"), F.lit(dep).alias("series"),
                     bound(F.col("arrival_ts") + hi_gap, True, 1).alias("b")),
            F.struct(F.col("o").alias("airport"), F.lit(arr).alias("series"),
                     bound(F.col("departure_ts") - hi_gap, False, -1).alias("b")),
            F.struct(F.col("o").alias("airport"), F.lit(arr).alias("series"),
                     bound(F.col("departure_ts") - lo_gap, True, 1).alias("b")),
        ).alias("asks"))
    queries = (asks.select("flight_number", F.explode("asks").alias("q"))
               .select("flight_number", "q.airport", "q.series", "q.b.t", "q.b.inclusive",
                       "q.b.sign"))
    ranks = count_points_before(points, queries, "airport", ["flight_number", "sign"],
                                series=(dep, arr))
    per_flight = (ranks.groupBy("flight_number")
                  .agg(F.sum(F.when(F.col("series") == dep, F.col("sign") * F.col("count")))
                       .alias("outbound"),
                       F.sum(F.when(F.col("series") == arr, F.col("sign") * F.col("count")))
                       .alias("inbound")))
    counted = (legs.join(per_flight, "flight_number")
               .select("o", "d", (F.col("outbound") - F.col("own")).alias("outbound"),
                       (F.col("inbound") - F.col("own")).alias("inbound")))
    a = (counted.groupBy(F.col("d").alias("airport"))
         .agg(F.sum("outbound").cast("bigint").alias("connections"),
              F.count_if(F.col("outbound") > 0).alias("arriving_flights")))
    b = (counted.groupBy(F.col("o").alias("airport"))
         .agg(F.count_if(F.col("inbound") > 0).alias("departing_flights")))
    return (a.where(F.col("connections") > 0).join(b, "airport", "left")
            .select("airport", "connections", "arriving_flights",
                    F.coalesce("departing_flights", F.lit(0).cast("bigint"))
                    .alias("departing_flights")))


def busiest_airports(flights: DataFrame, airports: DataFrame, t1: TimeLike, t2: TimeLike,
                     k: int = 10) -> DataFrame:
    """The ``k`` known airports with the most departures in [t1, t2)."""
    deps = (flights.where((F.col("departure_ts") >= ts_lit(t1))
                          & (F.col("departure_ts") < ts_lit(t2)))
            .groupBy(code_key("origin").alias("iata_code"))
            .agg(F.count(F.lit(1)).alias("departures")))
    names = (airports.select(code_key("iata_code").alias("iata_code"), "name")
             .groupBy("iata_code").agg(F.min("name").alias("name")))
    order = [F.col("departures").desc(), F.col("iata_code")]
    # Top-k per partition, then a final merge of at most k rows per task.
    top = deps.join(names, "iata_code").orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select(F.col("rank").cast("int").alias("rank"), "iata_code", "name", "departures"))


# DuckDB SQL stating what the schedule reports return, over the raw tables.

FLIGHT_DURATION_SQL = """
SELECT flight_number, date_diff('minute', departure_ts, arrival_ts) AS duration
FROM flights
"""

FLIGHT_STATUS_BOARD_SQL = """
SELECT flight_number, plane, origin, destination, departure_ts, arrival_ts,
       CASE WHEN departure_ts > TIMESTAMP '2025-06-01 00:00:00' THEN 'scheduled'
            WHEN arrival_ts <= TIMESTAMP '2025-06-01 00:00:00' THEN 'completed'
            ELSE 'airborne' END AS status
FROM flights
"""

AIRPORT_DAILY_TRAFFIC_SQL = """
WITH moves AS (
  SELECT upper(rtrim(origin)) AS airport, CAST(departure_ts AS DATE) AS day, 1 AS d, 0 AS a
  FROM flights
  UNION ALL
  SELECT upper(rtrim(destination)), CAST(arrival_ts AS DATE), 0, 1 FROM flights)
SELECT airport, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals
FROM moves GROUP BY airport, day
"""

PLANE_MONTHLY_UTILIZATION_SQL = """
SELECT upper(rtrim(f.plane)) AS registration_number,
       CAST(date_trunc('month', f.departure_ts) AS DATE) AS month,
       count(*) AS flights,
       CAST(sum(date_diff('minute', f.departure_ts, f.arrival_ts)) AS BIGINT) AS block_minutes
FROM flights f
WHERE upper(rtrim(f.plane)) IN (SELECT upper(rtrim(registration_number)) FROM aircraft)
GROUP BY 1, 2
"""

OVERLAPPING_PLANE_FLIGHTS_SQL = """
SELECT upper(rtrim(a.plane)) AS plane, a.flight_number AS first_flight,
       b.flight_number AS second_flight,
       CAST(floor(date_diff('second', greatest(a.departure_ts, b.departure_ts),
                            least(a.arrival_ts, b.arrival_ts)) / 60) AS BIGINT) AS overlap_minutes
FROM flights a JOIN flights b
  ON upper(rtrim(a.plane)) = upper(rtrim(b.plane)) AND a.flight_number < b.flight_number
WHERE a.arrival_ts > a.departure_ts AND b.arrival_ts > b.departure_ts
  AND a.departure_ts < b.arrival_ts AND b.departure_ts < a.arrival_ts
"""

PLANE_LOCATION_BREAKS_SQL = """
WITH legs AS (
  SELECT upper(rtrim(plane)) AS plane, flight_number, upper(rtrim(origin)) AS origin,
         upper(rtrim(destination)) AS destination,
         lag(flight_number) OVER w AS prev_flight,
         lag(upper(rtrim(destination))) OVER w AS prev_destination
  FROM flights
  WINDOW w AS (PARTITION BY upper(rtrim(plane)) ORDER BY departure_ts, flight_number))
SELECT plane, prev_flight, flight_number AS next_flight, prev_destination, origin AS next_origin
FROM legs WHERE prev_flight IS NOT NULL AND prev_destination <> origin
"""

CONNECTION_OPPORTUNITIES_SQL = """
SELECT upper(rtrim(a.destination)) AS airport, count(*) AS connections,
       count(DISTINCT a.flight_number) AS arriving_flights,
       count(DISTINCT b.flight_number) AS departing_flights
FROM flights a JOIN flights b
  ON upper(rtrim(a.destination)) = upper(rtrim(b.origin)) AND a.flight_number <> b.flight_number
 AND b.departure_ts >= a.arrival_ts + INTERVAL 45 MINUTE
 AND b.departure_ts <= a.arrival_ts + INTERVAL 6 HOUR
GROUP BY 1
"""

BUSIEST_AIRPORTS_SQL = """
WITH deps AS (
  SELECT upper(rtrim(origin)) AS iata_code, count(*) AS departures
  FROM flights
  WHERE departure_ts >= TIMESTAMP '2024-03-01 00:00:00'
    AND departure_ts < TIMESTAMP '2024-03-08 00:00:00'
  GROUP BY 1),
names AS (SELECT upper(rtrim(iata_code)) AS iata_code, min(name) AS name FROM airports GROUP BY 1),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY departures DESC, d.iata_code) AS INTEGER) AS rank,
         d.iata_code, n.name, d.departures
  FROM deps d JOIN names n USING (iata_code))
SELECT * FROM ranked WHERE rank <= 10
"""
