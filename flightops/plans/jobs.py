"""Runnable report and lookup jobs of ``(spark, path, **parameters)``.

``path`` is a folder holding one Parquet file per table.  Each job reads only
the tables it needs, with their declared schemas, and returns a lazy
DataFrame.  Time parameters default to the moment the extract was taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightops.functions.timecalc import TimeLike
from flightops.operators import (approx, crew, customers, employees, fleet, levels, maintenance,
                                 network, planning, revenue, schedule)
from flightops.sources.tables import read_tables, source_tables

# The extract is a snapshot taken at this moment; reports default to it.
SNAPSHOT_AS_OF = "2025-06-01 00:00:00"
# Default time range of the window reports: one week.
WINDOW_START = "2024-03-01 00:00:00"
WINDOW_END = "2024-03-08 00:00:00"


def fleet_status(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF,
                 database: str | None = None) -> DataFrame:
    """The flagship board; with ``database`` it reads the latest tables
    published there by the loading job instead of the extracts."""
    t = source_tables(spark, path, database)
    return fleet.fleet_status(t["aircraft"], t["flights"], t["airports"],
                              t["service_requests"], as_of)


def flight_revenue(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return revenue.flight_revenue(t["flights"], t["tickets"], t["airports"], as_of)


def flight_length(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return fleet.flight_length(t["flights"], t["airports"])


def km_flown(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF,
             start: TimeLike | None = None, end: TimeLike | None = None) -> DataFrame:
    t = read_tables(spark, path)
    return fleet.km_flown(t["aircraft"], t["flights"], t["airports"], as_of, start, end)


def repair_costs(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF,
                 start: TimeLike | None = None, end: TimeLike | None = None) -> DataFrame:
    t = read_tables(spark, path)
    return fleet.repair_costs(t["aircraft"], t["service_requests"], t["parts_orders"],
                              as_of, start, end)


def plane_cost_per_km(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF,
                      start: TimeLike | None = None, end: TimeLike | None = None) -> DataFrame:
    t = read_tables(spark, path)
    return fleet.plane_cost_per_km(t["aircraft"], t["flights"], t["airports"],
                                   t["service_requests"], t["parts_orders"], as_of, start, end)


def route_revenue(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return revenue.route_revenue(t["flights"], t["tickets"], t["airports"], as_of)


def flight_load_factor(spark: SparkSession, path: str,
                       as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return revenue.flight_load_factor(t["flights"], t["tickets"], t["aircraft"], as_of)


def overbooked_flights(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return revenue.overbooked_flights(t["flights"], t["tickets"], t["aircraft"])


def top_routes_by_revenue(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF,
                          k: int = 5) -> DataFrame:
    t = read_tables(spark, path)
    return revenue.top_routes_by_revenue(t["flights"], t["tickets"], as_of, k)


def passenger_counts_by_day(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return revenue.passenger_counts_by_day(t["tickets"], t["flights"])


def customer_reservations(spark: SparkSession, path: str,
                          customer_id: int | None = None) -> DataFrame:
    t = read_tables(spark, path)
    return customers.customer_reservations(t["bookings"], t["tickets"], t["flights"],
                                           t["aircraft"], t["airports"], customer_id)


def flight_manifest(spark: SparkSession, path: str, flight_number: int | None = None) -> DataFrame:
    t = read_tables(spark, path)
    return customers.flight_manifest(t["tickets"], flight_number)


def customer_activity(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return customers.customer_activity(t["account_holders"], t["bookings"], t["tickets"])


def shared_email_accounts(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return customers.shared_email_accounts(t["account_holders"])


def inactive_account_holders(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return customers.inactive_account_holders(t["account_holders"], t["bookings"], t["tickets"])


def empty_reservations(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return customers.empty_reservations(t["bookings"], t["tickets"])


def reservation_summary(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return customers.reservation_summary(t["bookings"], t["tickets"], t["flights"])


def crew_assignments(spark: SparkSession, path: str, crew_id: int | None = None) -> DataFrame:
    t = read_tables(spark, path)
    return crew.crew_assignments(t["crew_duties"], t["flights"], crew_id)


def crew_monthly_flight_minutes(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return crew.crew_monthly_flight_minutes(t["crew_duties"], t["flights"])


def pilot_hours_by_aircraft_type(spark: SparkSession, path: str,
                                 as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return crew.pilot_hours_by_aircraft_type(t["crew_duties"], t["flights"], t["aircraft"], as_of)


def crew_schedule_conflicts(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return crew.crew_schedule_conflicts(t["crew_duties"], t["flights"])


def flight_duration(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return schedule.flight_duration(t["flights"])


def flight_status_board(spark: SparkSession, path: str,
                        as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return schedule.flight_status_board(t["flights"], as_of)


def airport_daily_traffic(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return schedule.airport_daily_traffic(t["flights"])


def plane_monthly_utilization(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return schedule.plane_monthly_utilization(t["flights"], t["aircraft"])


def overlapping_plane_flights(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return schedule.overlapping_plane_flights(t["flights"])


def plane_location_breaks(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return schedule.plane_location_breaks(t["flights"])


def connection_opportunities(spark: SparkSession, path: str, min_connect_minutes: int = 45,
                             max_connect_minutes: int = 360) -> DataFrame:
    t = read_tables(spark, path)
    return schedule.connection_opportunities(t["flights"], min_connect_minutes,
                                             max_connect_minutes)


def busiest_airports(spark: SparkSession, path: str, t1: TimeLike = WINDOW_START,
                     t2: TimeLike = WINDOW_END, k: int = 10) -> DataFrame:
    t = read_tables(spark, path)
    return schedule.busiest_airports(t["flights"], t["airports"], t1, t2, k)


def order_unit_price(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.order_unit_price(t["parts_orders"])


def service_request_turnaround(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.service_request_turnaround(t["service_requests"])


def maintenance_backlog_by_level(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.maintenance_backlog_by_level(t["service_requests"], t["mechanics"])


def repair_costs_by_month(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.repair_costs_by_month(t["service_requests"], t["parts_orders"])


def parts_spend_by_vendor(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.parts_spend_by_vendor(t["parts_orders"])


def parts_spend_by_part(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.parts_spend_by_part(t["parts_orders"], t["stock_parts"])


def vendor_unit_price_spread(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.vendor_unit_price_spread(t["parts_orders"])


def request_parts_cost(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.request_parts_cost(t["service_requests"], t["parts_orders"])


def mechanics_by_home_airport(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return employees.mechanics_by_home_airport(t["mechanics"], t["employee_changes"])


def employee_tenure(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return employees.employee_tenure(t["employee_changes"], as_of)


def employee_history(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return employees.employee_history(t["employee_changes"])


def airport_points(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return network.airport_points(t["airports"])


def airport_distance_matrix(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return network.airport_distance_matrix(t["airports"])


def nearest_airports(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    t = read_tables(spark, path)
    return network.nearest_airports(t["airports"], k)


def diversion_airports(spark: SparkSession, path: str, max_km: float = 300.0) -> DataFrame:
    t = read_tables(spark, path)
    return network.diversion_airports(t["flights"], t["airports"], max_km)


def airport_min_hops(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return network.airport_min_hops(t["flights"])


def route_network_components(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return network.route_network_components(t["airports"], t["flights"])


def earliest_arrival_times(spark: SparkSession, path: str, source: str | None = None,
                           t0: TimeLike = SNAPSHOT_AS_OF, min_connect_minutes: int = 30) -> DataFrame:
    """Without ``source``, journeys start at the airport with the most departures."""
    t = read_tables(spark, path)
    src = source if source is not None else network.busiest_airport(t["flights"])
    return network.earliest_arrival_times(t["flights"], src or "", t0, min_connect_minutes)


def route_fare_quantiles(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return approx.route_fare_quantiles(t["tickets"], t["flights"])


def approx_customers_per_route(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return approx.approx_customers_per_route(t["tickets"], t["flights"], t["bookings"])


def predict_request_level(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return levels.predict_request_level(t["service_requests"])


def crew_license_gaps(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return crew.crew_license_gaps(t["crew_duties"], t["flights"], t["aircraft"], t["licenses"])


def mechanic_level_gaps(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.mechanic_level_gaps(t["maintenance_tasks"], t["mechanics"], t["service_requests"])


def flight_readiness(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return planning.flight_readiness(t["flights"], t["aircraft"], t["crew_duties"], t["licenses"],
                                     t["tickets"], t["service_requests"], as_of)


def knock_on_delays(spark: SparkSession, path: str, turnaround_minutes: int = 30) -> DataFrame:
    t = read_tables(spark, path)
    return planning.knock_on_delays(t["flights"], turnaround_minutes)


def crew_peak_flight_time(spark: SparkSession, path: str, period_days: int = 28) -> DataFrame:
    t = read_tables(spark, path)
    return planning.crew_peak_flight_time(t["crew_duties"], t["flights"], period_days)


def maintenance_logbook(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return maintenance.maintenance_logbook(t["service_requests"], t["maintenance_tasks"],
                                           t["parts_orders"], t["parts_sellers"])


def aircraft_monthly_result(spark: SparkSession, path: str, as_of: TimeLike = SNAPSHOT_AS_OF) -> DataFrame:
    t = read_tables(spark, path)
    return revenue.aircraft_monthly_result(t["aircraft"], t["flights"], t["tickets"],
                                           t["service_requests"], t["parts_orders"], as_of)
