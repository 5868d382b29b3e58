"""Maintenance reports: parts orders, spending, turnaround and backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flightops.functions.money import truncated_unit_price
from flightops.functions.timecalc import month_start
from flightops.schema import MONEY_SUM


def order_unit_price(parts_orders: DataFrame) -> DataFrame:
    """Unit price of every parts order, truncated to four decimal places."""
    return parts_orders.select("order_id", "qty", "total_price",
                               truncated_unit_price("total_price", "qty").alias("unit_price"))


def service_request_turnaround(service_requests: DataFrame) -> DataFrame:
    """Count, mean and largest days to resolution per priority."""
    days = F.datediff("resolution_date", "creation_date")
    return (service_requests.where(F.col("resolution_date").isNotNull())
            .groupBy("priority")
            .agg(F.count(F.lit(1)).alias("resolved"),
                 F.avg(days).alias("mean_days"),
                 F.max(days).cast("int").alias("max_days")))


def maintenance_backlog_by_level(service_requests: DataFrame, roster: DataFrame) -> DataFrame:
    """Open requests per maintenance level against mechanics qualified for it
    (roster level at least the request's level)."""
    open_by_level = (service_requests.where(F.col("resolution_date").isNull())
                     .groupBy("maintenance_level")
                     .agg(F.count(F.lit(1)).alias("open_requests")))
    per_level = roster.groupBy("maintenance_level").agg(F.count(F.lit(1)).alias("m"))
    # One row per distinct level value: a cumulative count from the top.
    levels = (open_by_level.select("maintenance_level")
              .unionByName(per_level.select("maintenance_level")).distinct()
              .join(per_level, "maintenance_level", "left"))
    w = (Window.orderBy(F.col("maintenance_level").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    qualified = levels.select("maintenance_level",
                              F.sum(F.coalesce("m", F.lit(0))).over(w).alias("qualified_mechanics"))
    return (open_by_level.join(qualified, "maintenance_level")
            .select("maintenance_level", "open_requests",
                    F.col("qualified_mechanics").cast("bigint").alias("qualified_mechanics"),
                    F.when(F.col("qualified_mechanics") == 0, F.lit(None).cast("double"))
                    .otherwise(F.col("open_requests") / F.col("qualified_mechanics"))
                    .alias("ratio")))


def maintenance_logbook(service_requests: DataFrame, maintenance_tasks: DataFrame,
                        parts_orders: DataFrame, parts_sellers: DataFrame) -> DataFrame:
    """Every service request with its tasks, mechanics and minutes, and its parts
    orders, their cost and the names of their vendors.

    Tasks and orders are summed per request before they meet, so neither
    multiplies the other.
    """
    work = maintenance_tasks.groupBy(F.col("service_request").alias("request_number")).agg(
        F.count(F.lit(1)).alias("tasks"), F.countDistinct("mechanic_id").alias("mechanics"),
        F.sum("minutes_spent").alias("minutes"))
    vendors = parts_sellers.select("vendor_id", F.rtrim("name").alias("vendor"))
    parts = (parts_orders.join(vendors, "vendor_id", "left")
             .groupBy(F.col("service_request").alias("request_number"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(MONEY_SUM).alias("parts_cost"),
                  F.array_sort(F.collect_set("vendor")).alias("vendor_names")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
    return (service_requests.select("request_number", "plane", "creation_date", "resolution_date")
            .join(work, "request_number", "left").join(parts, "request_number", "left")
            .select("request_number", "plane", "creation_date", "resolution_date",
                    *map(count, ("tasks", "mechanics", "minutes", "orders")),
                    F.coalesce("parts_cost", F.lit(0).cast(MONEY_SUM)).alias("parts_cost"),
                    F.coalesce("vendor_names", F.array().cast("array<string>")).alias("vendor_names")))


def repair_costs_by_month(service_requests: DataFrame, parts_orders: DataFrame) -> DataFrame:
    """Parts spending on resolved requests per month of resolution."""
    resolved = (service_requests.where(F.col("resolution_date").isNotNull())
                .select(F.col("request_number").alias("service_request"),
                        month_start("resolution_date").alias("month")))
    return (parts_orders.select("service_request", "total_price")
            .join(resolved, "service_request")
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.countDistinct("service_request").alias("requests"),
                 F.sum("total_price").cast(MONEY_SUM).alias("parts_cost")))


def parts_spend_by_vendor(parts_orders: DataFrame) -> DataFrame:
    """Orders, units and money spent per vendor."""
    return (parts_orders.groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("qty").cast("bigint").alias("units"),
                 F.sum("total_price").cast(MONEY_SUM).alias("spend")))


def parts_spend_by_part(parts_orders: DataFrame, stock_parts: DataFrame) -> DataFrame:
    """Orders, vendors, units and spending per ordered part number, with the
    stock description and unit when the part is stocked."""
    per_part = (parts_orders.groupBy(F.col("part_nsn").alias("nsn"))
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.countDistinct("vendor_id").alias("vendors"),
                     F.sum("qty").cast("bigint").alias("units"),
                     F.sum("total_price").cast(MONEY_SUM).alias("spend")))
    return (per_part.join(stock_parts.select("nsn", "description", "uom"), "nsn", "left")
            .select("nsn", "description", "uom", "orders", "vendors", "units", "spend"))


def vendor_unit_price_spread(parts_orders: DataFrame) -> DataFrame:
    """Lowest and highest truncated unit price paid per part, and by how many
    vendors."""
    priced = parts_orders.select("part_nsn", "vendor_id",
                                 truncated_unit_price("total_price", "qty").alias("unit_price"))
    return (priced.groupBy(F.col("part_nsn").alias("nsn"))
            .agg(F.countDistinct("vendor_id").alias("vendors"),
                 F.min("unit_price").alias("min_unit_price"),
                 F.max("unit_price").alias("max_unit_price"))
            .withColumn("spread", (F.col("max_unit_price") - F.col("min_unit_price"))
                        .cast("decimal(20,4)")))


def request_parts_cost(service_requests: DataFrame, parts_orders: DataFrame) -> DataFrame:
    """Orders, units and parts cost of every request that ordered parts."""
    per_request = (parts_orders.groupBy(F.col("service_request").alias("request_number"))
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.sum("qty").cast("bigint").alias("units"),
                        F.sum("total_price").cast(MONEY_SUM).alias("parts_cost")))
    return (service_requests.select("request_number", "plane", "priority",
                                    F.col("resolution_date").isNotNull().alias("resolved"))
            .join(per_request, "request_number")
            .select("request_number", "plane", "priority", "resolved", "orders", "units",
                    "parts_cost"))


def mechanic_level_gaps(maintenance_tasks: DataFrame, mechanics: DataFrame,
                        service_requests: DataFrame) -> DataFrame:
    """Tasks done by mechanics below the level their service request needs."""
    levels = mechanics.select(F.col("employee_id").alias("mechanic_id"),
                              F.col("maintenance_level").alias("mechanic_level"))
    needed = service_requests.select(F.col("request_number").alias("service_request"), "plane",
                                     F.col("maintenance_level").alias("required_level"))
    return (maintenance_tasks.select("task_id", "mechanic_id", "service_request")
            .join(levels, "mechanic_id").join(needed, "service_request")
            .where("mechanic_level < required_level")
            .select("task_id", "mechanic_id", "service_request", "plane", "mechanic_level",
                    "required_level"))



# DuckDB SQL stating what the maintenance reports return, over the raw tables.
# A money quotient truncated toward zero to four places, on integer
# ten-thousandths.
_UNIT_PRICE = """CAST(CASE WHEN (CAST(total_price * 10000 AS HUGEINT) >= 0) = (qty > 0)
        THEN abs(CAST(total_price * 10000 AS HUGEINT)) // abs(qty)
        ELSE -(abs(CAST(total_price * 10000 AS HUGEINT)) // abs(qty)) END
   * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(19, 4))"""

ORDER_UNIT_PRICE_SQL = f"""
SELECT order_id, qty, total_price, {_UNIT_PRICE} AS unit_price FROM parts_orders
"""

SERVICE_REQUEST_TURNAROUND_SQL = """
SELECT priority, count(*) AS resolved,
       avg(date_diff('day', creation_date, resolution_date)) AS mean_days,
       CAST(max(date_diff('day', creation_date, resolution_date)) AS INTEGER) AS max_days
FROM service_requests WHERE resolution_date IS NOT NULL GROUP BY priority
"""

MAINTENANCE_BACKLOG_BY_LEVEL_SQL = """
WITH o AS (
  SELECT maintenance_level, count(*) AS open_requests FROM service_requests
  WHERE resolution_date IS NULL GROUP BY 1),
q AS (
  SELECT o.maintenance_level, o.open_requests,
         (SELECT count(*) FROM mechanics m WHERE m.maintenance_level >= o.maintenance_level)
           AS qualified_mechanics
  FROM o)
SELECT maintenance_level, open_requests, qualified_mechanics,
       CASE WHEN qualified_mechanics = 0 THEN NULL
            ELSE open_requests / qualified_mechanics END AS ratio
FROM q
"""

REPAIR_COSTS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', s.resolution_date) AS DATE) AS month, count(*) AS orders,
       count(DISTINCT s.request_number) AS requests,
       CAST(sum(o.total_price) AS DECIMAL(29, 4)) AS parts_cost
FROM parts_orders o JOIN service_requests s ON s.request_number = o.service_request
WHERE s.resolution_date IS NOT NULL
GROUP BY 1
"""

PARTS_SPEND_BY_VENDOR_SQL = """
SELECT vendor_id, count(*) AS orders, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(29, 4)) AS spend
FROM parts_orders GROUP BY vendor_id
"""

PARTS_SPEND_BY_PART_SQL = """
SELECT o.part_nsn AS nsn, p.description, p.uom, count(*) AS orders,
       count(DISTINCT o.vendor_id) AS vendors, CAST(sum(o.qty) AS BIGINT) AS units,
       CAST(sum(o.total_price) AS DECIMAL(29, 4)) AS spend
FROM parts_orders o LEFT JOIN stock_parts p ON p.nsn = o.part_nsn
GROUP BY o.part_nsn, p.description, p.uom
"""

VENDOR_UNIT_PRICE_SPREAD_SQL = f"""
WITH priced AS (SELECT part_nsn, vendor_id, {_UNIT_PRICE} AS unit_price FROM parts_orders)
SELECT part_nsn AS nsn, count(DISTINCT vendor_id) AS vendors,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       CAST(max(unit_price) - min(unit_price) AS DECIMAL(20, 4)) AS spread
FROM priced GROUP BY part_nsn
"""

REQUEST_PARTS_COST_SQL = """
SELECT s.request_number, s.plane, s.priority, s.resolution_date IS NOT NULL AS resolved,
       count(*) AS orders, CAST(sum(o.qty) AS BIGINT) AS units,
       CAST(sum(o.total_price) AS DECIMAL(29, 4)) AS parts_cost
FROM service_requests s JOIN parts_orders o ON o.service_request = s.request_number
GROUP BY s.request_number, s.plane, s.priority, s.resolution_date
"""

MECHANIC_LEVEL_GAPS_SQL = """
SELECT t.task_id, t.mechanic_id, t.service_request, r.plane, m.maintenance_level AS mechanic_level,
       r.maintenance_level AS required_level
FROM maintenance_tasks t JOIN mechanics m ON m.employee_id = t.mechanic_id
JOIN service_requests r ON r.request_number = t.service_request
WHERE m.maintenance_level < r.maintenance_level
"""

MAINTENANCE_LOGBOOK_SQL = """
WITH work AS (
  SELECT service_request AS n, count(*) AS tasks, count(DISTINCT mechanic_id) AS mechanics,
         CAST(sum(minutes_spent) AS BIGINT) AS minutes
  FROM maintenance_tasks GROUP BY 1),
parts AS (
  SELECT o.service_request AS n, count(*) AS orders, sum(o.total_price) AS cost,
         list_sort(list(DISTINCT rtrim(v.name)) FILTER (WHERE v.name IS NOT NULL)) AS names
  FROM parts_orders o LEFT JOIN parts_sellers v ON v.vendor_id = o.vendor_id GROUP BY 1)
SELECT r.request_number, r.plane, r.creation_date, r.resolution_date, coalesce(w.tasks, 0),
       coalesce(w.mechanics, 0), coalesce(w.minutes, 0), coalesce(p.orders, 0), coalesce(p.cost, 0),
       coalesce(p.names, [])
FROM service_requests r LEFT JOIN work w ON w.n = r.request_number
LEFT JOIN parts p ON p.n = r.request_number
"""
