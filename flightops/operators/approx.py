"""Approximate route statistics: fare quantiles and distinct customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flightops.functions.keys import code_key
from flightops.operators.common import distinct_tickets
from flightops.schema import MONEY

# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Log2 of the number of buckets of the distinct-count sketch: about 0.8%
# relative standard error, and exact while a group is small.
SKETCH_LG_K = 14


def _route_tickets(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    routes = flights.select("flight_number", code_key("origin").alias("origin"),
                            code_key("destination").alias("destination"))
    return distinct_tickets(tickets).join(routes, "flight_number")


def route_fare_quantiles(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Exact ticket count and approximate median and 90th percentile price per
    route; the quantiles are prices that occur on the route."""
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (_route_tickets(tickets, flights)
            .groupBy("origin", "destination")
            .agg(F.count(F.lit(1)).alias("tickets"), q.alias("q"))
            .select("origin", "destination", "tickets",
                    F.col("q")[0].cast(MONEY).alias("p50"),
                    F.col("q")[1].cast(MONEY).alias("p90")))


def approx_customers_per_route(tickets: DataFrame, flights: DataFrame,
                               bookings: DataFrame) -> DataFrame:
    """Exact count of reserved ticket rows and estimated distinct booking
    customers per route.

    A mergeable HyperLogLog sketch per route is built map-side and merged
    after the shuffle; it counts small groups exactly.  Tickets are counted per
    route and reservation first, so a block booking meets the bookings table
    once per route.
    """
    books = bookings.select("reservation_id", "customer_id")
    rows = (_route_tickets(tickets, flights).where(F.col("reservation_id").isNotNull())
            .groupBy("origin", "destination", "reservation_id").agg(F.count(F.lit(1)).alias("n"))
            .join(books, "reservation_id"))
    est = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_LG_K))
    return (rows.groupBy("origin", "destination")
            .agg(F.sum("n").alias("reserved_tickets"), est.alias("est"))
            .select("origin", "destination", "reserved_tickets",
                    F.least(F.greatest("est", F.lit(1)), "reserved_tickets")
                    .cast("bigint").alias("customers")))
