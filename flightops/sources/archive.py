"""Moving old flights, with all that refers to them, out of the live tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DateType, StructField, StructType

from flightops.functions.timecalc import TimeLike, month_start, ts_lit
from flightops.schema import SCHEMAS
from flightops.session import checkpoint_dir, path_exists
from flightops.sources.versions import TableStore

# Flights, and the tables that refer to them.
TABLES = ("flights", "tickets", "crew_duties")


def archive_name(table: str) -> str:
    return f"{table}_archive"


def archive_schema(table: str) -> StructType:
    """Archived rows also carry ``month``, the first day of their flight's arrival month."""
    return StructType([*SCHEMAS[table].fields, StructField("month", DateType())])


def archive_flights(store: TableStore, cutoff: TimeLike) -> int:
    """Move flights that arrived before ``cutoff``, and all rows that refer to them, from
    the live tables of ``store`` into archive tables partitioned by arrival month.

    Every table is split into new folders first and its rows are counted; then all
    tables change at once.  Returns the version that holds the result: the current one
    if there was nothing to move.  If a flight number occurs with several arrivals, the
    latest decides for all its rows, so no live row refers to an archived flight.
    """
    checkpoint_dir(store.spark)
    version = store.latest()
    months = (store.read("flights", SCHEMAS["flights"], version)
              .groupBy("flight_number").agg(F.max("arrival_ts").alias("arrival"))
              .where(F.col("arrival") < ts_lit(cutoff))
              .select("flight_number", month_start("arrival").alias("month")).checkpoint())
    if months.isEmpty():
        return version
    folders, changes = store.folders(version), {}
    for table in TABLES:
        rows = store.read(table, SCHEMAS[table], version)
        split = (rows.join(months, "flight_number", "left")
                 .select(*rows.columns, F.col("month").isNotNull().alias("archived"), "month"))
        # Rows of a month go to few files, while the many live ones are spread.
        staged = store.stage(table, split.hint("rebalance", "archived", "month"), ["archived", "month"])
        before, after = rows.count(), store.spark.read.parquet(staged).count()
        if before != after:
            raise RuntimeError(f"{table}: {after} of {before} rows were staged; nothing has changed")
        live, old = [[f for f in [f"{staged}/archived={kind}"] if path_exists(store.spark, f)]
                     for kind in ("false", "true")]
        changes |= {table: live, archive_name(table): [*folders.get(archive_name(table), []), *old]}
    return store.commit(changes, version)


def archived_rows(store: TableStore, version: int | None = None) -> DataFrame:
    """``(table_name, month, archived_rows)`` over the whole archive."""
    return reduce(DataFrame.unionAll, [
        store.read(archive_name(table), archive_schema(table), version).groupBy("month")
        .agg(F.count("*").alias("archived_rows"))
        .select(F.lit(table).alias("table_name"), "month", "archived_rows") for table in TABLES])


# DuckDB SQL of the archive after flights before 2024 have moved.
ARCHIVED_ROWS_SQL = """
WITH old AS (SELECT flight_number, CAST(date_trunc('month', arrival_ts) AS DATE) AS month
             FROM flights WHERE arrival_ts < TIMESTAMP '2024-01-01 00:00:00')
SELECT 'flights' AS table_name, month, count(*) AS archived_rows FROM old GROUP BY month
UNION ALL
SELECT 'tickets', month, count(*) FROM tickets JOIN old USING (flight_number) GROUP BY month
UNION ALL
SELECT 'crew_duties', month, count(*) FROM crew_duties JOIN old USING (flight_number) GROUP BY month
"""
