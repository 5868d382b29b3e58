"""Looking ahead: readiness of upcoming flights, knock-on delays and crew load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from flightops.functions.keys import code_key
from flightops.functions.timecalc import (TimeLike, minute_boundaries, month_start, ts_lit,
                                          wall_clock_micros)
from flightops.operators.common import aircraft_keys
from flightops.operators.fleet import open_service_requests

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def flight_readiness(flights: DataFrame, aircraft: DataFrame, crew_duties: DataFrame,
                     licenses: DataFrame, tickets: DataFrame, service_requests: DataFrame,
                     as_of: TimeLike) -> DataFrame:
    """Every flight departing after ``as_of`` with its pilots, those not rated for
    the aircraft, its free seats and the aircraft's open service requests.

    What depends on the aircraft is NULL when the aircraft is unknown.
    """
    planes = aircraft_keys(aircraft).select(
        "plane_key", "capacity", code_key("manufacturer").alias("maker"), code_key("model").alias("type"))
    upcoming = (flights.where(F.col("departure_ts") > ts_lit(as_of))
                .select("flight_number", "plane", "origin", "departure_ts",
                        code_key("plane").alias("plane_key"))
                .join(planes, "plane_key", "left"))
    rated = licenses.select(F.col("pilot_id").alias("crew_id"), code_key("manufacturer").alias("maker"),
                            code_key("model").alias("type"), F.lit(True).alias("rated")).distinct()
    pilots = (crew_duties.where("pilot").select("crew_id", "flight_number").distinct()
              .join(upcoming.select("flight_number", "maker", "type"), "flight_number")
              .join(rated, ["crew_id", "maker", "type"], "left")
              .groupBy("flight_number").agg(F.count("*").alias("pilots"),
                                            F.count_if(F.col("rated").isNull()).alias("unrated")))
    sold = (tickets.select("flight_number", "ticket_number").distinct()
            .groupBy("flight_number").agg(F.count("*").alias("sold")))

    def if_known(value: Column) -> Column:
        return F.when(F.col("capacity").isNotNull(), value)

    none = F.lit(0).cast("long")
    return (upcoming.join(pilots, "flight_number", "left").join(sold, "flight_number", "left")
            .join(open_service_requests(service_requests), "plane_key", "left")
            .select("flight_number", "plane", "origin", "departure_ts",
                    F.coalesce("pilots", none).alias("pilots"),
                    if_known(F.coalesce("unrated", none)).alias("unrated_pilots"),
                    (F.col("capacity") - F.coalesce("sold", none)).alias("free_seats"),
                    if_known(F.coalesce("open_requests", none)).alias("open_requests"),
                    if_known(F.col("max_priority")).alias("max_priority")))


def knock_on_delays(flights: DataFrame, turnaround_minutes: int = 30) -> DataFrame:
    """Flights that cannot leave on schedule because their aircraft is still busy.

    A flight leaves at its scheduled time or, if later, ``turnaround_minutes``
    after the aircraft's previous flight could arrive.  With ``busy`` the flight
    and turnaround time of all earlier flights, that moment is ``busy`` plus the
    largest ``scheduled departure - busy`` so far.  Both run inside one aircraft's
    month; one summary row per month carries them on.
    """
    block = F.greatest(wall_clock_micros("arrival_ts") - wall_clock_micros("departure_ts"), F.lit(0))
    legs = flights.select("flight_number", code_key("plane").alias("plane"), "departure_ts",
                          month_start("departure_ts").alias("month"), block.alias("block"),
                          wall_clock_micros("departure_ts").alias("due"))
    order = Window.partitionBy("plane", "month").orderBy("departure_ts", "flight_number")
    taken = F.col("block") + turnaround_minutes * MINUTE
    legs = (legs.withColumn("busy", F.coalesce(F.sum(taken).over(
        order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("lead", F.max(F.col("due") - F.col("busy")).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    earlier = Window.partitionBy("plane").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (legs.groupBy("plane", "month").agg(F.sum(taken).alias("total"), F.max("lead").alias("top"))
              .withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
              .withColumn("carried", F.max(F.col("top") - F.col("before")).over(earlier))
              .select("plane", "month", (F.col("carried") + F.col("before")).alias("carried")))
    late = F.col("busy") + F.greatest("lead", "carried") - F.col("due")

    def later(moment: str, micros: str) -> Column:
        return F.col(moment) + F.make_dt_interval(
            secs=(F.col(micros).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)"))

    return (legs.join(months, ["plane", "month"]).withColumn("late", late).where("late > 0")
            .withColumn("possible_departure", later("departure_ts", "late"))
            .select("flight_number", "plane", "departure_ts", "possible_departure",
                    later("possible_departure", "block").alias("possible_arrival")))


def crew_peak_flight_time(crew_duties: DataFrame, flights: DataFrame, period_days: int = 28) -> DataFrame:
    """The ``period_days`` days in which each crew member flies most minutes; the
    earliest such period if several tie.

    Periods end at a departure.  Flights are cut into blocks of one period's
    length and each also joins the next block, so a window never holds more of one
    member's flights than two periods do.
    """
    period = period_days * DAY
    legs = flights.select("flight_number", "departure_ts", wall_clock_micros("departure_ts").alias("at"),
                          minute_boundaries("departure_ts", "arrival_ts").alias("minutes"))
    own = F.floor(F.col("at") / period)
    duties = (crew_duties.select("crew_id", "flight_number").distinct().join(legs, "flight_number")
              .select("crew_id", "departure_ts", "at", "minutes",
                      F.posexplode(F.array(own, own + 1)).alias("copy", "block")))
    window = Window.partitionBy("crew_id", "block").orderBy("at").rangeBetween(1 - period, 0)
    return (duties.withColumn("total", F.sum("minutes").over(window))
            .withColumn("n", F.count("*").over(window)).where("copy = 0")
            .groupBy("crew_id")
            .agg(F.max(F.struct("total", (-F.col("at")).alias("early"), "n", "departure_ts")).alias("peak"))
            .select("crew_id", F.col("peak.total").alias("peak_minutes"), F.col("peak.n").alias("flights"),
                    F.col("peak.departure_ts").alias("period_end")))


FLIGHT_READINESS_SQL = """
WITH planes AS (SELECT *, upper(rtrim(registration_number)) AS k FROM aircraft),
up AS (
  SELECT f.flight_number, f.plane, f.origin, f.departure_ts, a.k, a.capacity,
         upper(rtrim(a.manufacturer)) AS maker, upper(rtrim(a.model)) AS model
  FROM flights f LEFT JOIN planes a ON a.k = upper(rtrim(f.plane))
  WHERE f.departure_ts > TIMESTAMP '2025-06-01 00:00:00'),
crew AS (
  SELECT u.flight_number, count(DISTINCT d.crew_id) AS pilots,
         count(DISTINCT d.crew_id) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM licenses l WHERE l.pilot_id = d.crew_id
             AND upper(rtrim(l.manufacturer)) = u.maker AND upper(rtrim(l.model)) = u.model)) AS unrated
  FROM up u JOIN crew_duties d ON d.flight_number = u.flight_number AND d.pilot GROUP BY 1),
sold AS (SELECT flight_number, count(DISTINCT ticket_number) AS n FROM tickets GROUP BY 1),
open AS (
  SELECT upper(rtrim(plane)) AS k, count(*) AS n, max(priority) AS top
  FROM service_requests WHERE resolution_date IS NULL GROUP BY 1)
SELECT u.flight_number, u.plane, u.origin, u.departure_ts, coalesce(c.pilots, 0),
       CASE WHEN u.k IS NOT NULL THEN coalesce(c.unrated, 0) END, u.capacity - coalesce(s.n, 0),
       CASE WHEN u.k IS NOT NULL THEN coalesce(o.n, 0) END, o.top
FROM up u LEFT JOIN crew c USING (flight_number) LEFT JOIN sold s USING (flight_number)
LEFT JOIN open o ON o.k = u.k
"""

KNOCK_ON_DELAYS_SQL = """
WITH RECURSIVE legs AS (
  SELECT flight_number, upper(rtrim(plane)) AS plane, departure_ts,
         greatest(arrival_ts - departure_ts, INTERVAL 0 SECOND) AS block,
         row_number() OVER (PARTITION BY upper(rtrim(plane)) ORDER BY departure_ts, flight_number) AS n
  FROM flights),
run AS (
  SELECT *, departure_ts AS possible FROM legs WHERE n = 1
  UNION ALL
  SELECT l.*, greatest(l.departure_ts, r.possible + r.block + INTERVAL 30 MINUTE)
  FROM run r JOIN legs l ON l.plane = r.plane AND l.n = r.n + 1)
SELECT flight_number, plane, departure_ts, possible, possible + block FROM run WHERE possible > departure_ts
"""

CREW_PEAK_FLIGHT_TIME_SQL = """
WITH duty AS (
  SELECT DISTINCT d.crew_id, f.flight_number, f.departure_ts,
         date_diff('minute', f.departure_ts, f.arrival_ts) AS minutes
  FROM crew_duties d JOIN flights f ON f.flight_number = d.flight_number),
ends AS (SELECT DISTINCT crew_id, departure_ts AS period_end FROM duty),
periods AS (
  SELECT e.crew_id, CAST(sum(d.minutes) AS BIGINT) AS minutes, count(*) AS flights, e.period_end
  FROM ends e JOIN duty d ON d.crew_id = e.crew_id AND d.departure_ts <= e.period_end
    AND d.departure_ts > e.period_end - INTERVAL 28 DAY
  GROUP BY e.crew_id, e.period_end)
SELECT * FROM periods
QUALIFY row_number() OVER (PARTITION BY crew_id ORDER BY minutes DESC, period_end) = 1
"""
