"""The SQL surface agrees with the DataFrame jobs."""

from __future__ import annotations

import os

import pytest

from flightops.plans import jobs, sql_surface
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def path(spark):
    p = os.path.join(data_root(), "sf0.001")
    sql_surface.register_sql(spark, p)
    return p


def test_fleet_status_via_sql(spark, path):
    assert_same_rows(spark_rows(sql_surface.fleet_status_via_sql(spark, path)),
                     spark_rows(jobs.fleet_status(spark, path)), "fleet_status_via_sql")


def test_scalar_functions_with_defaults(spark, path):
    got = spark_rows(spark.sql(
        "SELECT registration_number, km_flown(registration_number), "
        "repair_costs(registration_number) FROM aircraft"))
    km = {r[0]: r[1] for r in spark_rows(jobs.km_flown(spark, path))}
    cost = {r[0]: r[1] for r in spark_rows(jobs.repair_costs(spark, path))}
    assert_same_rows(got, [(k, km[k], cost[k]) for k in km], "functions")


def test_table_functions(spark, path):
    manifest = spark_rows(spark.sql("SELECT * FROM flight_manifest(2)"))
    want = spark_rows(jobs.flight_manifest(spark, path, flight_number=2)
                      .select("ticket_number", "first_name", "last_name"))
    assert_same_rows(manifest, want, "manifest")
    res = spark_rows(spark.sql("SELECT * FROM customer_reservations(2)"))
    want = spark_rows(jobs.customer_reservations(spark, path, customer_id=2).drop("customer_id"))
    assert_same_rows(res, want, "reservations")
    duty = spark_rows(spark.sql("SELECT * FROM crew_assignments(2)"))
    want = spark_rows(jobs.crew_assignments(spark, path, crew_id=2).drop("crew_id"))
    assert_same_rows(duty, want, "assignments")
    lengths = spark_rows(spark.sql("SELECT flight_length_km(1), flight_length_km(-1)"))
    assert lengths[0][1] is None
