"""Write paths: validation, quarantine, clean-up, layouts, encryption,
identity keys, the employee table, the roster and the streaming totals."""

from __future__ import annotations

import datetime as dt
import decimal
import io
import os
import contextlib
import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flightops.functions.crypto import read_key
from flightops.operators import employees, encryption, identity
from flightops.plans import writes
from flightops.schema import DETAIL_SCHEMAS, SCHEMAS
from flightops.sources import layout
from flightops.sources.tables import read_tables
from flightops.streaming import roster as roster_stream
from tests.conftest import data_root

D = decimal.Decimal


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


@pytest.fixture(scope="module")
def small_path():
    return os.path.join(data_root(), "sf0.001")


def test_quarantine_counts_reconcile(spark, small_path):
    counts = writes.quarantine_invalid_rows(spark, small_path).collect()
    assert len(counts) == 12
    for r in counts:
        assert r.kept_rows + r.quarantined_rows == r.distinct_rows


def tickets_of_one_booking(spark, booking):
    tickets = [(n, 1, D("1.0000"), "A", "B", dt.date(1990, 1, 1), booking) for n in range(400)]
    flight = (1, "N1", "AAA", dt.datetime(2024, 1, 1), None, None, "BBB", dt.datetime(2024, 1, 2), None, None)
    return {"tickets": frame(spark, "tickets", tickets), "flights": frame(spark, "flights", [flight]),
            "bookings": frame(spark, "bookings", [(10, 1)])}


def test_load_publishes_nothing_on_violation(spark, small_path, tmp_dir):
    violations = writes.load_airline_tables(spark, small_path, database="airline_test_reject",
                                            location=f"{tmp_dir}/db")
    assert violations.count() > 0
    assert not os.path.exists(f"{tmp_dir}/db")
    # The report is kept: reading it checks no table again.
    assert "parquet" not in plan_text(violations).lower()


def test_details_publish_together_or_not_at_all(spark, tmp_dir):
    def extracts(folder, level):
        rows = {"parts_sellers": [(1, "Vendor", "Town", None, None, "X")], "licenses": [(5, 7, "M", "A")] * 2,
                "maintenance_tasks": [(3, 7, 9, "Changed a lamp", 10)]}
        for name, found in rows.items():
            spark.createDataFrame(found, DETAIL_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
        frame(spark, "mechanics", [(7, level)]).write.parquet(f"{folder}/mechanics.parquet")
        frame(spark, "employee_changes", [(1, None, 7, "AAA", "A", "B", "2020-1-1", "M")]).write.parquet(
            f"{folder}/employee_changes.parquet")
        frame(spark, "service_requests", [(9, "N1", 1, 1, "x", None, None)]).write.parquet(
            f"{folder}/service_requests.parquet")
        frame(spark, "parts_orders", [(1, None, 1, None, None, None)]).write.parquet(f"{folder}/parts_orders.parquet")

    extracts(f"{tmp_dir}/in", 1)
    load = lambda folder: writes.load_vendors_licenses_tasks(spark, folder, "details_test", f"{tmp_dir}/db")
    assert load(f"{tmp_dir}/in").count() == 0
    assert [spark.table(f"details_test.{t}").count() for t in DETAIL_SCHEMAS] == [1, 1, 1]
    # One missing vendor leaves all published tables as they were; a mended batch replaces them.
    frame(spark, "parts_orders", [(2, None, 4, None, None, None)]).write.mode("append").parquet(
        f"{tmp_dir}/in/parts_orders.parquet")
    spark.createDataFrame([(6, 7, "M", "A")], DETAIL_SCHEMAS["licenses"]).write.mode("append").parquet(
        f"{tmp_dir}/in/licenses.parquet")
    [fault] = load(f"{tmp_dir}/in").collect()
    assert tuple(fault) == ("parts_orders", "foreign_key", "vendor_id", "2", "4")
    assert spark.table("details_test.licenses").count() == 1
    spark.createDataFrame([(4, "Late", "Town", None, None, "X")], DETAIL_SCHEMAS["parts_sellers"]).write.mode(
        "append").parquet(f"{tmp_dir}/in/parts_sellers.parquet")
    assert load(f"{tmp_dir}/in").count() == 0
    assert [spark.table(f"details_test.{t}").count() for t in ("parts_sellers", "licenses")] == [2, 2]


def test_identity_keys_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, f"n{i % 5}", None if i % 11 == 0 else i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a long, b string, c long")
    one = identity.assign_identity(df.coalesce(1), ["a", "b", "c"], after=10, partitions=1)
    eight = identity.assign_identity(df.repartition(8), ["a", "b", "c"], after=10, partitions=8)
    k1 = sorted((r.new_key, r.a, r.b, r.c) for r in one.collect())
    k8 = sorted((r.new_key, r.a, r.b, r.c) for r in eight.collect())
    assert [k[0] for k in k1] == list(range(11, 311))
    assert k1 == k8
    ordered = sorted(rows, key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))
    assert [k[1:] for k in k1] == ordered
    stored = spark.createDataFrame([(5,), (42,)], "ticket_number long")
    cont = identity.assign_identity(df, ["a", "b", "c"], existing=stored,
                                    existing_key="ticket_number")
    assert min(r.new_key for r in cont.collect()) == 43


def test_encryption_round_trip_and_clean_plans(spark, tmp_dir):
    # Keys made up for the test.
    for name in ("k1", "k2"):
        with open(f"{tmp_dir}/{name}.key", "wb") as f:
            f.write(os.urandom(32))
    k1, k2 = read_key(spark, f"{tmp_dir}/k1.key"), read_key(spark, f"{tmp_dir}/k2.key")
    tickets = frame(spark, "tickets", [
        (1, 1, D("1.0000"), "A", "B", dt.date(1990, 1, 1), None),
        (2, 1, D("1.0000"), "C", "D", dt.date(1990, 1, 1), None)])
    migrated = encryption.encrypt_birth_dates(tickets, k1)
    assert "birth_date" not in migrated.columns
    migrated.write.parquet(f"{tmp_dir}/m")
    stored = spark.read.parquet(f"{tmp_dir}/m")
    blobs = [r.encrypted_dob for r in stored.collect()]
    assert blobs[0] != blobs[1] and all(len(b) <= 128 for b in blobs)
    dec = encryption.decrypt_birth_dates(stored, k1)
    assert {r.decrypted_dob for r in dec.collect()} == {dt.date(1990, 1, 1)}
    assert {r.decrypted_dob for r in encryption.decrypt_birth_dates(stored, k2).collect()} == {None}
    key_hex = open(f"{tmp_dir}/k1.key", "rb").read().hex()
    assert key_hex not in plan_text(dec).lower()
    rotated = encryption.rotate_birth_date_key(stored, k1, k2)
    assert {r.decrypted_dob for r in encryption.decrypt_birth_dates(rotated, k2).collect()} \
        == {dt.date(1990, 1, 1)}
    assert {r.decrypted_dob for r in encryption.decrypt_birth_dates(rotated, k1).collect()} == {None}
    with pytest.raises(PySparkException):
        encryption.rotate_birth_date_key(stored, k2, k1).collect()


def test_time_layout_prunes_partitions(spark, small_path, tmp_dir):
    flights = read_tables(spark, small_path)["flights"]
    layout.cluster_flights_by_time(flights, f"{tmp_dir}/f")
    window = layout.flights_in_time_window(spark, f"{tmp_dir}/f", "2024-03-01", "2024-03-08")
    text = plan_text(window)
    assert "PartitionFilters: [isnotnull(arrival_month" in text
    want = flights.where((F.col("arrival_ts") >= "2024-03-01")
                         & (F.col("arrival_ts") < "2024-03-08")).count()
    assert window.count() == want
    assert writes.flights_in_time_window(spark, small_path, "2024-03-01", "2024-03-01").count() == 0


def test_bucketed_tickets_need_no_exchange(spark, small_path):
    tickets = writes.bucket_tickets_by_flight(spark, small_path, buckets=4)
    per_flight = tickets.groupBy("flight_number").count()
    assert "Exchange" not in plan_text(per_flight).split("== Physical Plan ==")[1]
    assert tickets.count() == read_tables(spark, small_path)["tickets"].count()


def test_merge_is_idempotent_in_any_split(spark, small_path, tmp_dir):
    changes = read_tables(spark, small_path)["employee_changes"]
    whole = {tuple(r) for r in employees.merge_employee_changes(changes).collect()}
    table = f"{tmp_dir}/emp"
    writes.merge_into_employee_table(spark, changes.where("change_seq % 2 = 1"), table)
    writes.merge_into_employee_table(spark, changes.where("change_seq % 2 = 0"), table)
    again = writes.merge_into_employee_table(spark, changes, table)
    assert {tuple(r) for r in again.collect()} == whole


def test_roster_stream_enrols_every_change_and_replays_cleanly(spark, tmp_dir):
    roster_path, ckpt, feed = f"{tmp_dir}/roster", f"{tmp_dir}/ckpt", f"{tmp_dir}/feed"
    roster_stream.start_roster(frame(spark, "mechanics", [(4, 4)]), roster_path)
    changes = frame(spark, "employee_changes", [
        (1, dt.datetime(2024, 1, 1), 1, "AAA", "A", "B", "2020-1-1", "F"),
        (2, dt.datetime(2024, 1, 2), 1, "AAA", "A", "B", "2020-1-1", "m "),
        (3, dt.datetime(2024, 1, 3), 1, "AAA", "A", "B", "2020-1-1", "F"),
        (4, dt.datetime(2024, 1, 3), 4, "AAA", "A", "B", "2020-1-1", "M")])
    changes.write.parquet(f"{feed}/part1")
    q = roster_stream.sync_maintenance_workers(spark, f"{feed}/part1", roster_path, ckpt)
    q.awaitTermination()
    # Replaying the same change rows, in a batch and through the stream, adds nothing.
    roster_stream.enrol_changes(spark, changes, roster_path)
    q = roster_stream.sync_maintenance_workers(spark, f"{feed}/part1", roster_path, ckpt)
    q.awaitTermination()
    got = sorted(tuple(r) for r in roster_stream.read_roster(spark, roster_path).collect())
    assert got == [(1, 1), (4, 4)]


def test_flight_revenue_stream_restarts_without_double_counting(spark, tmp_dir):
    from flightops.streaming import totals
    feed, sink, ckpt = f"{tmp_dir}/feed", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt"
    row = (1, 1, D("2.0000"), "A", "B", dt.date(1990, 1, 1), None)
    frame(spark, "tickets", [row, row]).write.parquet(f"{feed}/a")
    totals.stream_flight_revenue(spark, f"{feed}/a", sink, ckpt).awaitTermination()
    frame(spark, "tickets", [row, (2, 1, D("3.0000"), "A", "B", dt.date(1990, 1, 1), None)]) \
        .coalesce(1).write.mode("append").parquet(f"{feed}/a")
    totals.stream_flight_revenue(spark, f"{feed}/a", sink, ckpt).awaitTermination()
    [r] = totals.read_totals(spark, sink, "flight_number").collect()
    assert (r.tickets_sold, r.revenue) == (2, D("5.0000"))


def test_completed_revenue_in_any_order(spark, tmp_dir):
    flight = lambda n, day: (n, "N1", "AAA", dt.datetime(2024, 1, 1), None, None, "BBB", dt.datetime(2024, 1, day), None, None)
    ticket = lambda n, f, price: (n, f, D(price), "A", "B", dt.date(1990, 1, 1), None)
    flights = [[flight(1, 5), flight(2, 20)], [flight(3, 6)], [flight(1, 5)]]
    tickets = [[ticket(1, 1, "2.0000"), ticket(2, 3, "1.0000")], [ticket(1, 1, "2.0000"), ticket(9, 99, "5.0000")],
               [ticket(3, 1, "4.0000"), ticket(1, 1, "3.0000"), ticket(4, 2, "7.0000")]]
    for order in (1, -1):
        folder = f"{tmp_dir}/{order}"
        for some_flights, some_tickets in list(zip(flights, tickets[::order]))[::order]:
            frame(spark, "flights", some_flights).coalesce(1).write.mode("append").parquet(f"{folder}/flights.parquet")
            frame(spark, "tickets", some_tickets).coalesce(1).write.mode("append").parquet(f"{folder}/tickets.parquet")
            # Each run restarts the stream where the last one ended.
            got = writes.stream_completed_revenue(spark, folder, "2024-01-10", f"{folder}/sink", f"{folder}/progress", 1)
        assert sorted((r.flight_number, r.tickets_sold, r.revenue) for r in got.collect()) == [
            (1, 3, D("9.0000")), (3, 1, D("1.0000"))]
    # A flight is published once the moment asked for lies behind its arrival.
    from flightops.streaming import totals
    assert totals.read_completed_revenue(spark, f"{folder}/sink", "2024-02-01").count() == 3


def test_birth_dates_are_found_by_token(spark, tmp_dir):
    # Keys made up for the test.
    for name in ("key", "search", "other"):
        with open(f"{tmp_dir}/{name}", "wb") as f:
            f.write(os.urandom(32))
    days = [dt.date(1990, 1, 1), dt.date(1991, 2, 3), dt.date(1990, 1, 1), None]
    frame(spark, "tickets", [(i, 1, D("1.0000"), "A", "B", d, None) for i, d in enumerate(days)]).write.parquet(
        f"{tmp_dir}/tickets.parquet")
    out = f"{tmp_dir}/encrypted"
    stored = writes.migrate_ticket_birth_dates(spark, tmp_dir, f"{tmp_dir}/key", out, f"{tmp_dir}/search")
    tokens = {r.ticket_number: r.dob_token for r in stored.collect()}
    assert tokens[0] == tokens[2] != tokens[1] and tokens[3] is None
    find = lambda key, dates: writes.find_passengers_by_birth_date(spark, out, f"{tmp_dir}/key", f"{tmp_dir}/{key}", dates)
    found = find("search", [days[0], days[0], None, dt.date(1800, 1, 1)])
    assert sorted((r.ticket_number, r.decrypted_dob) for r in found.collect()) == [(0, days[0]), (2, days[0])]
    assert find("search", []).count() == 0 and find("other", days).count() == 0
    text = plan_text(found).lower()
    physical = text.split("== physical plan ==")[1]
    assert not any(open(f"{tmp_dir}/{k}", "rb").read().hex() in text for k in ("key", "search"))
    # Only rows that were found are decrypted: the join comes first.
    assert physical.index("aesdecrypt") < physical.index("join")


def test_manifest_export_rerun_replaces_days(spark, small_path, tmp_dir):
    t = read_tables(spark, small_path)
    out = f"{tmp_dir}/manifests"
    layout.export_flight_manifests(t["tickets"], t["flights"], out)
    layout.export_flight_manifests(t["tickets"], t["flights"], out)
    got = layout.read_flight_manifests(spark, out)
    want = (t["tickets"].select("flight_number", "ticket_number", "first_name", "last_name")
            .distinct().join(t["flights"].select("flight_number"), "flight_number"))
    assert got.count() == want.count()
    assert got.where(F.to_date("departure_ts") != F.col("departure_day")).count() == 0


def test_text_extracts_convert_strictly(spark, tmp_dir):
    from flightops.sources.tables import read_text_table
    lines = ["flight_number,plane,origin,departure_ts,departure_terminal,departure_gate,"
             "destination,arrival_ts,arrival_terminal,arrival_gate",
             "1,N1,AAA,20240105 10:00:59,NULL,,BBB,2024-1-5 12:30:00,T2,7"]
    os.makedirs(f"{tmp_dir}/csv")
    with open(f"{tmp_dir}/csv/flights.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    [r] = read_text_table(spark, f"{tmp_dir}/csv", "flights").collect()
    assert r.departure_ts == dt.datetime(2024, 1, 5, 10, 0, 59)
    assert r.arrival_ts == dt.datetime(2024, 1, 5, 12, 30)
    assert r.departure_terminal == "NULL" and r.departure_gate is None
    with open(f"{tmp_dir}/bad.json", "w") as f:
        f.write('{"nsn": "12x", "description": "Bolt", "uom": "EA"}\n')
    with pytest.raises(PySparkException):
        read_text_table(spark, f"{tmp_dir}/bad.json", "stock_parts", fmt="json").collect()


def test_streams_read_a_table_of_several_files(spark, sf0001, tmp_dir):
    for name in ("tickets", "service_requests", "employee_changes", "mechanics"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    for job in (writes.stream_flight_revenue, writes.stream_service_backlog, writes.sync_maintenance_workers):
        whole, parts = job(spark, sf0001), job(spark, tmp_dir)
        assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))
        shutil.copytree(f"{tmp_dir}/mechanics.parquet", f"{tmp_dir}/alone/mechanics.parquet", dirs_exist_ok=True)
        with pytest.raises(FileNotFoundError):
            job(spark, f"{tmp_dir}/alone")


def test_csv_columns_bind_by_header(spark, tmp_dir):
    from flightops.sources.tables import read_text_table

    def read(lines, **options):
        with open(f"{tmp_dir}/parts.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
        return [r.asDict() for r in read_text_table(spark, f"{tmp_dir}/parts.csv", "stock_parts", **options).collect()]

    assert read(["nsn,uom,description", "1,EA,Bolt"]) == [{"nsn": 1, "description": "Bolt", "uom": "EA"}]
    assert read(["uom,description", "EA,Bolt"], omitted=["nsn"]) == [{"description": "Bolt", "uom": "EA"}]
    for header in ("uom,description", "nsn,uom,description,colour"):
        with pytest.raises(ValueError):
            read([header, "1,EA,Bolt,red"])


def test_unreadable_employee_table_fails_the_merge(spark, sf0001, tmp_dir):
    with open(f"{tmp_dir}/part-0.parquet", "w") as f:
        f.write("damaged on purpose")
    with pytest.raises(Exception, match="part-0.parquet"):
        writes.merge_employee_changes(spark, sf0001, tmp_dir)


def test_manifest_rerun_drops_days_without_flights(spark, tmp_dir):
    out = f"{tmp_dir}/manifests"
    tickets = spark.sql("SELECT 1L flight_number, 7L ticket_number, 'A' first_name, 'B' last_name")
    for day in ("2024-01-01", "2024-01-02"):
        flights = spark.sql(f"SELECT 1L flight_number, timestamp_ntz'{day} 10:00:00' departure_ts")
        layout.export_flight_manifests(tickets, flights, out)
    assert [str(r.departure_day) for r in layout.read_flight_manifests(spark, out).collect()] == ["2024-01-02"]


def test_employee_stream_ignores_replays_and_late_rows(spark, small_path, tmp_dir):
    changes = read_tables(spark, small_path)["employee_changes"]
    folder = f"{tmp_dir}/in/employee_changes.parquet"
    table, progress = f"{tmp_dir}/employees", f"{tmp_dir}/progress"
    want = sorted(map(str, writes.merge_employee_changes(spark, small_path).collect()))
    # Half of the changes, then the other half, then the whole log again.
    batches = changes.where("change_seq % 2 = 0"), changes.where("change_seq % 2 = 1"), changes
    for part in batches:
        part.coalesce(2).write.mode("append").parquet(folder)
        got = writes.stream_employee_table(spark, f"{tmp_dir}/in", table, progress, max_files_per_trigger=1)
    assert sorted(map(str, got.collect())) == want
