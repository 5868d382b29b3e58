"""Building blocks shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flightops.functions.keys import code_key
from flightops.functions.timecalc import minute_boundaries
from flightops.schema import MONEY_SUM


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """Ticket rows as a set: identical repeated rows once, while rows that share
    a ticket number but differ elsewhere all stay."""
    return tickets.distinct()


def ticket_totals(tickets: DataFrame, by: str) -> DataFrame:
    """Count and price sum of distinct ticket rows per ``by``.

    Identical rows share ``by``, so one shuffle on it serves both steps.  Use it
    for a column that no value dominates, such as the flight, whose tickets its
    seats bound.
    """
    return (distinct_tickets(tickets.repartition(by))
            .groupBy(by)
            .agg(F.count(F.lit(1)).alias("tickets_sold"),
                 F.sum("price").cast(MONEY_SUM).alias("revenue")))


def zero_money() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def with_duration(flights: DataFrame, out: str = "duration") -> DataFrame:
    """Add the scheduled duration in minute boundaries crossed."""
    return flights.withColumn(out, minute_boundaries("departure_ts", "arrival_ts"))


def aircraft_keys(aircraft: DataFrame) -> DataFrame:
    """Aircraft with the normal form of the registration in ``plane_key``."""
    return aircraft.withColumn("plane_key", code_key("registration_number"))
