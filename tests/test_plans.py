"""Physical plans: built-in expressions only, no all-pairs joins, pushdown
and column pruning at the scans."""

from __future__ import annotations

import contextlib
import inspect
import io
import os
import re

import pytest

from flightops.plans import jobs
from tests.conftest import data_root

REPORTS = sorted(n for n, f in vars(jobs).items()
                 if inspect.isfunction(f) and f.__module__ == jobs.__name__)
# The distance matrix is every pair of airports by definition.
ALL_PAIRS = {"airport_distance_matrix"}


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def path():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_plans_stay_in_the_jvm_and_avoid_products(spark, path, name):
    if name == "predict_request_level":
        pytest.skip("a fitted model's transform is checked by its own test")
    plan = physical_plan(getattr(jobs, name)(spark, path))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "PythonUDF"):
        assert marker not in plan, name
    if name not in ALL_PAIRS:
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_time_filter_reaches_the_scan(spark, path):
    plan = physical_plan(jobs.flight_revenue(spark, path))
    assert "PushedFilters: [IsNotNull(arrival_ts), LessThan(arrival_ts," in plan


def test_scans_read_only_needed_columns(spark, path):
    plan = physical_plan(jobs.flight_duration(spark, path))
    assert "ReadSchema: struct<flight_number:bigint,departure_ts:timestamp_ntz," \
           "arrival_ts:timestamp_ntz>" in plan


def test_block_booking_is_aggregated_before_the_shuffle(spark, path):
    plan = physical_plan(jobs.customer_activity(spark, path))
    assert "partial_count" in plan and "partial_sum" in plan
