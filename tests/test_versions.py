"""Table stores and the jobs that change several tables at once."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from flightops.operators.changes import apply_changes, table_changes
from flightops.plans import writes
from flightops.schema import SCHEMAS
from flightops.sources import archive, erasure, imports
from flightops.sources.tables import read_table
from flightops.sources.versions import TableStore

NUMBER = "n long"


def rows(df):
    return sorted(map(str, df.collect()))


def test_versions_change_as_a_whole(spark, tmp_dir):
    store = TableStore(spark, f"{tmp_dir}/store")
    one, two = spark.range(3).toDF("n"), spark.range(5).toDF("n")
    assert store.latest() == 0 and store.read("a", one.schema).count() == 0
    assert store.commit({"a": [store.stage("a", one)], "b": [store.stage("b", one)]}, 0) == 1
    # Staged rows are invisible until they are committed.
    staged = store.stage("a", two)
    assert store.read("a", one.schema).count() == 3
    assert store.commit({"a": [staged, *store.folders()["a"]]}, 1) == 2
    assert [store.read(t, one.schema, v).count() for t, v in (("a", None), ("b", 2), ("a", 1))] == [8, 3, 3]
    # Two jobs that start from one version cannot both publish.
    with pytest.raises(Exception, match="[Ee]xist"):
        store.commit({"a": []}, 1)
    assert store.latest() == 2 and store.read("a", one.schema).count() == 8


@pytest.fixture
def live(spark, sf0001, tmp_dir):
    """A store with flights, tickets and duties, some rows repeated or pointing nowhere."""
    store = TableStore(spark, f"{tmp_dir}/live")
    tables = {t: read_table(spark, sf0001, t) for t in archive.TABLES}
    lost = tables["tickets"].limit(3).withColumn("flight_number", F.lit(None).cast("long"))
    tables["tickets"] = tables["tickets"].unionAll(tables["tickets"].limit(50)).unionAll(lost)
    store.commit({t: [store.stage(t, df)] for t, df in tables.items()}, 0)
    return store


def everything(store, table):
    moved = store.read(archive.archive_name(table), archive.archive_schema(table)).drop("month")
    return rows(store.read(table, SCHEMAS[table]).unionAll(moved))


def test_archive_keeps_every_row_and_reference(spark, live):
    before = {t: rows(live.read(t, SCHEMAS[t])) for t in archive.TABLES}
    assert archive.archive_flights(live, "2024-01-01") == 2
    assert {t: everything(live, t) for t in archive.TABLES} == before
    moved = live.read("flights_archive", archive.archive_schema("flights"))
    assert moved.count() > 0 and moved.where("arrival_ts >= '2024-01-01'").count() == 0
    assert moved.where("month <> trunc(arrival_ts, 'MM')").count() == 0
    for table in archive.TABLES:
        assert live.read(table, SCHEMAS[table]).join(moved, "flight_number", "left_semi").count() == 0
    # A second run finds nothing; a later cutoff adds to the archive.
    summary = rows(archive.archived_rows(live))
    assert archive.archive_flights(live, "2024-01-01") == 2 and rows(archive.archived_rows(live)) == summary
    assert archive.archive_flights(live, "2024-03-01") == 3
    assert {t: everything(live, t) for t in archive.TABLES} == before
    # With everything archived, the live tables keep only what refers to no flight.
    archive.archive_flights(live, "2100-01-01")
    assert live.read("flights", SCHEMAS["flights"]).count() == 0
    assert {t: everything(live, t) for t in archive.TABLES} == before


@pytest.mark.parametrize("calls", range(3))
def test_a_stop_while_archiving_changes_nothing(live, monkeypatch, calls):
    before = {t: rows(live.read(t, SCHEMAS[t])) for t in archive.TABLES}
    stage = live.stage
    left = [calls]

    def stop(*args):
        if not left[0]:
            raise InterruptedError
        left[0] -= 1
        return stage(*args)

    monkeypatch.setattr(live, "stage", stop)
    with pytest.raises(InterruptedError):
        archive.archive_flights(live, "2024-01-01")
    assert live.latest() == 1 and {t: rows(live.read(t, SCHEMAS[t])) for t in archive.TABLES} == before
    assert archive.archived_rows(live).count() == 0


def test_a_damaged_employee_version_fails_the_merge(spark, sf0001, tmp_dir):
    changes = read_table(spark, sf0001, "employee_changes")
    writes.merge_into_employee_table(spark, changes, f"{tmp_dir}/employees")
    [folder] = TableStore(spark, f"{tmp_dir}/employees").folders()["employees"]
    for name in os.listdir(folder):
        with open(f"{folder}/{name}", "w") as f:
            f.write("damaged on purpose")
    with pytest.raises(Exception, match="not a Parquet file"):
        writes.merge_into_employee_table(spark, changes, f"{tmp_dir}/employees")
    assert TableStore(spark, f"{tmp_dir}/employees").latest() == 1


def defect_reports(spark):
    """An invented batch with the sender's numbers."""
    day = dt.date(2024, 5, 5)
    requests = spark.createDataFrame(
        [(70, "N1", 1, 2, "loud pump", None), (7, "N2", 1, 2, "dim lamp", day), (9, "N3", 3, 1, "worn tyre", None),
         (7, "N2", 1, 2, "dim lamp", day)],
        "request_number long, plane string, priority short, maintenance_level short, description string, "
        "resolution_date date")
    price = decimal.Decimal("5.0000")
    orders = spark.createDataFrame([(3, 11, 1, 70, 1, price), (2, 12, 1, 7, 1, price), (8, 13, 1, 70, 2, price)],
                                   SCHEMAS["parts_orders"])
    return requests, orders


@pytest.mark.parametrize("parts", [1, 8])
def test_imported_orders_follow_their_reports(spark, tmp_dir, parts):
    store = TableStore(spark, f"{tmp_dir}/reports")
    requests, orders = defect_reports(spark)
    if parts == 8:
        old = spark.createDataFrame([(100, "N9", 1, 1, "old", dt.date(2020, 1, 1), None)], SCHEMAS["service_requests"])
        store.commit({"service_requests": [store.stage("service_requests", old)]}, 0)
    first = 100 if parts == 8 else 0
    got = imports.import_defect_reports(store, requests.repartition(parts), orders.repartition(parts), "2025-06-01 09:00")
    day = dt.date(2025, 6, 1)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (7, 2, first + 1, 1, day), (9, None, first + 2, None, day),
        (70, 3, first + 3, 2, day), (70, 8, first + 3, 3, day)], key=str)
    stored = store.read("parts_orders", SCHEMAS["parts_orders"])
    assert {(r.order_id, r.service_request) for r in stored.collect()} == {(1, first + 1), (2, first + 3), (3, first + 3)}
    assert store.read("service_requests", SCHEMAS["service_requests"]).count() == 3 + (parts == 8)


def test_changes_lead_from_one_version_to_the_other(spark):
    schema = "id long, name string, code string"
    old = spark.createDataFrame([(1, "A", None), (2, "B", "x"), (3, "C", "x"), (4, None, None)], schema)
    new = spark.createDataFrame([(1, "A", None), (2, "b", "x "), (4, None, "y"), (5, None, None)], schema)
    found = table_changes(old, new, "id", ["name", "code"])
    assert sorted(map(tuple, found.collect())) == [
        (2, "updated", ["name", "code"], "b", "x "), (3, "deleted", [], "C", "x"),
        (4, "updated", ["code"], None, "y"), (5, "inserted", [], None, None)]
    assert rows(apply_changes(old, found, "id")) == rows(new)
    back = table_changes(new, old, "id", ["name", "code"])
    assert rows(apply_changes(new, back, "id")) == rows(old)
    kinds = lambda df, kind: {r.id for r in df.where(F.col("change") == kind).collect()}
    assert kinds(back, "inserted") == kinds(found, "deleted") and kinds(back, "deleted") == kinds(found, "inserted")
    assert table_changes(old, old, "id", ["name", "code"]).count() == 0
    assert table_changes(old.limit(0), new.limit(0), "id", ["name"]).count() == 0


def test_erasing_changes_personal_data_only(spark, sf0001, tmp_dir):
    before = {t: read_table(spark, sf0001, t) for t in erasure.TABLES}
    found = writes.erase_expired_personal_data(spark, sf0001, store=f"{tmp_dir}/people")
    store = TableStore(spark, f"{tmp_dir}/people")
    after = {t: store.read(t, SCHEMAS[t]) for t in erasure.TABLES}
    for table, key, personal in (("tickets", "ticket_number", ["first_name", "last_name", "birth_date"]),
                                 ("account_holders", "customer_id", ["first_name", "last_name", "email",
                                                                     "phone_country_code", "phone_number"])):
        assert rows(before[table].drop(*personal)) == rows(after[table].drop(*personal))
        gone = found.where(F.col("table_name") == table).select(F.col("row_key").alias(key))
        assert gone.count() == after[table].where("first_name = 'erased'").select(key).distinct().count() > 0
        if table == "account_holders":
            assert rows(before[table].join(gone, key, "left_anti")) == rows(after[table].join(gone, key, "left_anti"))
    erasure.erase_expired(store, writes.ARCHIVE_BEFORE)
    assert all(rows(store.read(t, SCHEMAS[t])) == rows(after[t]) for t in erasure.TABLES)
