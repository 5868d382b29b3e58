"""Importing rows that arrive with their sender's keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from flightops.functions.timecalc import TimeLike
from flightops.operators.identity import assign_identity
from flightops.schema import SCHEMAS
from flightops.session import checkpoint_dir
from flightops.sources.publish import apply_defaults
from flightops.sources.versions import TableStore


def renumbered(batch: DataFrame, key: str, existing: DataFrame) -> DataFrame:
    """The distinct rows of ``batch`` with ``key`` numbered on from the largest of
    ``existing``, in the order of the sender's keys, which move to ``sender_key``.
    Rows that share a key follow each other in the order of their other columns."""
    rows = batch.withColumnRenamed(key, "sender_key").distinct()
    order = ["sender_key", *[c for c in rows.columns if c != "sender_key"]]
    return assign_identity(rows, order, key=key, existing=existing, existing_key=key)


def import_defect_reports(store: TableStore, requests: DataFrame, orders: DataFrame,
                          as_of: TimeLike) -> DataFrame:
    """Append service ``requests`` and their parts ``orders`` to the tables of ``store``
    under our own keys, both or neither.

    Orders follow their request to its new number; if several requests share a sender's
    number, the first one gets the orders.  A column that the batch omits takes its
    default, which for ``creation_date`` is the day of ``as_of``; an explicit NULL stays.
    Orders of requests outside the batch fail the job.  Returns ``(sender_request,
    sender_order, request_number, order_id, creation_date)``: one row per order, and one
    for each request without any.
    """
    checkpoint_dir(store.spark)
    version = store.latest()
    stored = {name: store.read(name, SCHEMAS[name], version) for name in ("service_requests", "parts_orders")}
    new_requests = apply_defaults(renumbered(requests, "request_number", stored["service_requests"]),
                                  "service_requests", as_of).checkpoint()
    numbers = new_requests.groupBy(F.col("sender_key").alias("service_request")).agg(
        F.min("request_number").alias("request_number"))
    new_orders = (renumbered(orders, "order_id", stored["parts_orders"]).join(numbers, "service_request", "left")
                  .withColumn("service_request", F.coalesce("request_number", F.raise_error(F.concat(
                      F.lit("order of a request that is not in the batch: "),
                      F.coalesce(F.col("service_request").cast("string"), F.lit("NULL")))).cast("long")))
                  .drop("request_number").checkpoint())
    folders, added = store.folders(version), {"service_requests": new_requests, "parts_orders": new_orders}
    store.commit({name: [*folders.get(name, []), store.stage(name, rows.select(*SCHEMAS[name].names))]
                  for name, rows in added.items()}, version)
    ordered = new_orders.select(F.col("service_request").alias("request_number"), "order_id",
                                F.col("sender_key").alias("sender_order"))
    return (new_requests.withColumnRenamed("sender_key", "sender_request")
            .join(ordered, "request_number", "left")
            .select("sender_request", "sender_order", "request_number", "order_id", "creation_date"))
