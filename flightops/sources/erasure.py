"""Erasing personal data that is no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flightops.functions.timecalc import TimeLike, date_lit, ts_lit
from flightops.schema import SCHEMAS
from flightops.session import checkpoint_dir
from flightops.sources.versions import TableStore

TABLES = ("flights", "bookings", "tickets", "account_holders")
ERASED = "erased"
NO_DATE = "1900-01-01"


def erase_expired(store: TableStore, cutoff: TimeLike) -> DataFrame:
    """Erase passengers of flights that arrived before ``cutoff``, and account holders all
    of whose tickets are such; return ``(table_name, row_key)`` of every erased record.

    Both tables change in one step.  Rows keep their keys, prices and references, and
    repeated rows stay.  Tickets of unknown flights and holders without tickets stay as
    they are.  A second run changes no value.
    """
    checkpoint_dir(store.spark)
    version = store.latest()
    flights, bookings, tickets, holders = (store.read(t, SCHEMAS[t], version) for t in TABLES)
    old = (flights.groupBy("flight_number").agg(F.max("arrival_ts").alias("arrival"))
           .where(F.col("arrival") < ts_lit(cutoff)).select("flight_number", F.lit(True).alias("expired")))
    marked = (tickets.join(old, "flight_number", "left")
              .withColumn("expired", F.coalesce("expired", F.lit(False))).checkpoint())
    # One row per reservation before the join, so a block booking is no hot key.
    last = (marked.groupBy("reservation_id").agg(F.every("expired").alias("expired"))
            .join(bookings.select("reservation_id", "customer_id").distinct(), "reservation_id")
            .groupBy("customer_id").agg(F.every("expired").alias("expired")))
    people = (holders.join(last, "customer_id", "left")
              .withColumn("expired", F.coalesce("expired", F.lit(False))).checkpoint())

    def erased(rows: DataFrame, table: str, values: dict) -> DataFrame:
        return rows.select(*[F.when(F.col("expired"), values[c]).otherwise(F.col(c)).alias(c) if c in values
                             else F.col(c) for c in SCHEMAS[table].names])

    names = {"first_name": F.lit(ERASED), "last_name": F.lit(ERASED)}
    email = F.concat(F.lit(f"{ERASED}-"), F.col("customer_id").cast("string"), F.lit(f"@{ERASED}.invalid"))
    store.commit({
        "tickets": [store.stage("tickets", erased(marked, "tickets", names | {"birth_date": date_lit(NO_DATE)}))],
        "account_holders": [store.stage("account_holders", erased(people, "account_holders", names | {
            "email": email, "phone_country_code": F.lit(None), "phone_number": F.lit(None)}))]}, version)
    keys = [rows.where("expired").select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"))
            for rows, table, key in ((marked, "tickets", "ticket_number"), (people, "account_holders", "customer_id"))]
    return keys[0].unionAll(keys[1]).distinct()


# DuckDB SQL of the records that expire with flights before 2024.
ERASED_RECORDS_SQL = """
WITH t AS (SELECT tickets.*, coalesce(arrival_ts < TIMESTAMP '2024-01-01 00:00:00', false) AS expired
           FROM tickets LEFT JOIN flights USING (flight_number))
SELECT DISTINCT 'tickets' AS table_name, ticket_number AS row_key FROM t WHERE expired
UNION ALL
SELECT 'account_holders', customer_id FROM account_holders WHERE customer_id IN (
  SELECT customer_id FROM bookings JOIN t USING (reservation_id) GROUP BY 1 HAVING bool_and(expired))
"""
