"""Graph, matrix, sketch and model jobs against brute-force computations."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
import pytest

from flightops.operators import approx, levels
from flightops.sources.tables import read_tables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small(spark):
    return read_tables(spark, os.path.join(data_root(), "sf0.001"))


def _codes(s):
    return s.rstrip(" ").upper() if s is not None else None


def test_quantiles_and_distinct_estimates(spark, small):
    path = os.path.join(data_root(), "sf0.01")
    t = read_tables(spark, path)
    con = duckdb.connect()
    for name in ("tickets", "flights", "bookings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    prices = collections.defaultdict(list)
    for o, d, p in con.execute("""
        SELECT upper(rtrim(f.origin)), upper(rtrim(f.destination)), t.price
        FROM (SELECT DISTINCT * FROM tickets) t JOIN flights f USING (flight_number)""").fetchall():
        prices[(o, d)].append(p)
    for r in approx.route_fare_quantiles(t["tickets"], t["flights"]).collect():
        ps = sorted(prices[(r.origin, r.destination)])
        n = len(ps)
        assert r.tickets == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(ps) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    exact = dict(((o, d), (n, c)) for o, d, n, c in con.execute("""
        SELECT upper(rtrim(f.origin)), upper(rtrim(f.destination)), count(*),
               count(DISTINCT b.customer_id)
        FROM (SELECT DISTINCT * FROM tickets) t JOIN flights f USING (flight_number)
        JOIN bookings b USING (reservation_id) GROUP BY 1, 2""").fetchall())
    got = approx.approx_customers_per_route(t["tickets"], t["flights"], t["bookings"]).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[(r.origin, r.destination)]
        assert r.reserved_tickets == n and 1 <= r.customers <= n
        assert abs(r.customers - c) <= 0.05 * c


def test_predicted_levels_beat_majority_and_repeat(spark):
    path = os.path.join(data_root(), "sf0.01")
    requests = read_tables(spark, path)["service_requests"]
    first = {r.request_number: r.predicted_level
             for r in levels.predict_request_level(requests).collect()}
    second = {r.request_number: r.predicted_level
              for r in levels.predict_request_level(requests).collect()}
    assert first == second and all(1 <= v <= 5 for v in first.values())
    rows = requests.select("request_number", "maintenance_level").collect()
    train = [r.maintenance_level for r in rows
             if 1 <= r.maintenance_level <= 5 and r.request_number % 5 != 0]
    held = [r for r in rows if 1 <= r.maintenance_level <= 5 and r.request_number % 5 == 0]
    majority = collections.Counter(train).most_common(1)[0][0]
    base = sum(r.maintenance_level == majority for r in held) / len(held)
    acc = sum(first[r.request_number] == r.maintenance_level for r in held) / len(held)
    assert acc >= base + 0.10, (acc, base)


def test_distances_can_be_filtered(spark, sf0001):
    from flightops.plans import jobs
    for job, column in ((jobs.route_revenue, "route_km"), (jobs.airport_distance_matrix, "distance_km")):
        rows = job(spark, sf0001).where(f"{column} < 500").collect()
        assert rows and all(r[column] < 500 for r in rows)
