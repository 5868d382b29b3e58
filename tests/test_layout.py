"""Files of the layout by departure and arrival cover narrow ranges of both."""

from __future__ import annotations

import datetime as dt
import glob
import random

import pyarrow.parquet as pq

from flightops.schema import SCHEMAS
from flightops.sources import layout


def interleaved(a: int, b: int) -> int:
    return sum(((a >> i & 1) << 2 * i + 1) | ((b >> i & 1) << 2 * i) for i in range(31))


def test_layout_by_both_times(spark, tmp_dir):
    """Half of the invented trips last for months, so neither time tells the other."""
    pick = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(4000):
        leaves = start + dt.timedelta(minutes=pick.randrange(500_000))
        lands = leaves + dt.timedelta(minutes=pick.randrange(500_000 if i % 2 else 600))
        rows.append((i, "N1", "AAA", leaves, None, None, "BBB", lands, None, None))
    rows += [rows[0], (9001, "N1", "AAA", None, None, None, "BBB", start, None, None),
             (9002, "N1", "AAA", dt.datetime(1969, 5, 1), None, None, "BBB", None, None, None)]
    flights = spark.createDataFrame(rows, SCHEMAS["flights"])
    minutes = lambda t: 0 if t is None else (t - dt.datetime(1970, 1, 1)) // dt.timedelta(minutes=1) + (1 << 30)
    for r in flights.select("*", layout.curve_place("departure_ts", "arrival_ts").alias("place")).take(20):
        assert r.place == interleaved(minutes(r.departure_ts), minutes(r.arrival_ts))

    layout.cluster_flights_by_both_times(flights, f"{tmp_dir}/f", files=64)
    t1, t2 = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 8)
    found = layout.flights_in_the_air(spark, f"{tmp_dir}/f", t1, t2).collect()
    assert sorted(r.flight_number for r in found) == sorted(
        r[0] for r in rows if r[3] and r[7] and r[3] < t2 and r[7] > t1)
    assert layout.read_clustered_flights(spark, f"{tmp_dir}/f").count() == len(rows)

    files = glob.glob(f"{tmp_dir}/f/*.parquet")
    assert len(files) > 50
    for column in ("departure_ts", "arrival_ts"):
        ranges = []
        for file in files:
            values = [v for v in pq.read_table(file, columns=[column])[column].to_pylist() if v]
            ranges.append((min(values), max(values)))
        assert sum(low < t2 and high >= t1 for low, high in ranges) < len(files) / 3
