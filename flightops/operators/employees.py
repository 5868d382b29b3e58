"""Employee records kept from a change log: current state, history, tenure
and the maintenance roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from flightops.functions.keys import code_key
from flightops.functions.timecalc import TimeLike, month_boundaries, parse_text_date, date_lit
from flightops.operators.sequence import with_next
from flightops.schema import SCHEMAS

EMPLOYEE_COLUMNS = ("employee_id", "home_airport", "first_name", "last_name", "start_date",
                    "job_code")
# The employee table that change rows are merged into.
EMPLOYEE_TABLE = StructType([
    *[SCHEMAS["employee_changes"][c] for c in EMPLOYEE_COLUMNS],
    StructField("last_change_seq", LongType()), StructField("last_changed_at", TimestampNTZType())])
# Chunk width of the change sequence when ordering versions of one employee.
HISTORY_CHUNK = 1_000_000


def current_employees(changes: DataFrame) -> DataFrame:
    """Each employee's record with the largest change sequence number.

    A partial aggregate of the maximum (change_seq, record) struct, so the
    versions of one employee never have to meet in one task; late arrivals
    and replays cannot win over a larger sequence number.
    """
    rec = F.struct("change_seq", "changed_at", *[c for c in EMPLOYEE_COLUMNS if c != "employee_id"])
    latest = changes.groupBy("employee_id").agg(F.max(rec).alias("r"))
    return latest.select("employee_id", *[F.col("r")[c].alias(c) for c in EMPLOYEE_COLUMNS
                                          if c != "employee_id"],
                         F.col("r.change_seq").alias("change_seq"),
                         F.col("r.changed_at").alias("changed_at"))


def merge_employee_changes(changes: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert a batch of change rows into the current employees table.

    ``current`` has this function's output columns.  New employees are
    inserted, and an employee's row is replaced only by a change with a larger
    sequence number, so applying a log in any split into batches, or twice,
    gives the same table.
    """
    incoming = changes.select(*EMPLOYEE_COLUMNS, "change_seq", "changed_at")
    if current is not None:
        incoming = incoming.unionByName(current.select(
            *EMPLOYEE_COLUMNS, F.col("last_change_seq").alias("change_seq"),
            F.col("last_changed_at").alias("changed_at")))
    merged = current_employees(incoming)
    return merged.select(*EMPLOYEE_COLUMNS, F.col("change_seq").alias("last_change_seq"),
                         F.col("changed_at").alias("last_changed_at"))


def employee_history(changes: DataFrame) -> DataFrame:
    """Every version of every employee with its validity interval.

    Versions are ordered by change sequence; a version is valid from its own
    change time to the next version's, and the last one is current.
    """
    versions = changes.dropDuplicates(["change_seq"])
    chunk = F.floor(F.col("change_seq") / HISTORY_CHUNK)
    linked = with_next(versions, "employee_id", chunk, order=["change_seq"], carry=["changed_at"])
    return linked.select(
        "employee_id", "change_seq", "home_airport", "first_name", "last_name", "start_date",
        "job_code", F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        F.col("next_change_seq").isNull().alias("is_current"))


def employee_tenure(changes: DataFrame, as_of: TimeLike) -> DataFrame:
    """Start date and tenure in month boundaries crossed at ``as_of`` of every
    current employee; an unreadable start date fails the job."""
    cur = current_employees(changes)
    start = parse_text_date("start_date", "start date")
    return cur.select("employee_id", start.alias("start_date")).withColumn(
        "tenure", month_boundaries("start_date", date_lit(as_of)))


def is_maintenance(job_code: str = "job_code") -> F.Column:
    """True for job code M, compared without case and trailing spaces."""
    return code_key(job_code) == F.lit("M")


def missing_maintenance_workers(current: DataFrame, roster: DataFrame) -> DataFrame:
    """(employee_id, level 1) for current maintenance employees not on the roster."""
    return (current.where(is_maintenance())
            .select("employee_id").distinct()
            .join(roster.select("employee_id"), "employee_id", "left_anti")
            .select("employee_id", F.lit(1).cast("smallint").alias("maintenance_level")))


def backfill_maintenance_workers(changes: DataFrame, roster: DataFrame) -> DataFrame:
    """The roster after enrolling every current maintenance employee missing
    from it at level 1; nobody is removed and levels are kept."""
    new = missing_maintenance_workers(current_employees(changes), roster)
    return roster.select("employee_id", "maintenance_level").unionByName(new)


def mechanics_by_home_airport(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Roster members per current home airport and skill level; members with
    no employee record fall under a NULL airport."""
    homes = current_employees(changes).select("employee_id",
                                              code_key("home_airport").alias("home_airport"))
    return (roster.join(homes, "employee_id", "left")
            .groupBy("home_airport", "maintenance_level")
            .agg(F.count(F.lit(1)).alias("mechanics")))


# DuckDB SQL stating what the employee jobs return, over the raw tables.

_CURRENT = """
  SELECT * FROM employee_changes e
  WHERE e.change_seq = (SELECT max(change_seq) FROM employee_changes x
                        WHERE x.employee_id = e.employee_id)"""

MERGE_EMPLOYEE_CHANGES_SQL = f"""
SELECT DISTINCT employee_id, home_airport, first_name, last_name, start_date, job_code,
       change_seq AS last_change_seq, changed_at AS last_changed_at
FROM ({_CURRENT}) c
"""

EMPLOYEE_TENURE_SQL = f"""
WITH c AS (SELECT DISTINCT employee_id, start_date FROM ({_CURRENT}) x),
d AS (SELECT employee_id,
             CAST(coalesce(try_strptime(start_date, '%Y-%m-%d'),
                           try_strptime(start_date, '%Y%m%d')) AS DATE) AS start_date
      FROM c)
SELECT employee_id, start_date,
       CAST(date_diff('month', start_date, DATE '2025-06-01') AS INTEGER) AS tenure
FROM d
"""

EMPLOYEE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM employee_changes)
SELECT employee_id, change_seq, home_airport, first_name, last_name, start_date, job_code,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY employee_id ORDER BY change_seq) AS valid_to,
       lead(change_seq) OVER (PARTITION BY employee_id ORDER BY change_seq) IS NULL AS is_current
FROM v
"""

MECHANICS_BY_HOME_AIRPORT_SQL = f"""
WITH c AS (SELECT DISTINCT employee_id, upper(rtrim(home_airport)) AS home_airport
           FROM ({_CURRENT}) x)
SELECT c.home_airport, m.maintenance_level, count(*) AS mechanics
FROM mechanics m LEFT JOIN c ON c.employee_id = m.employee_id
GROUP BY 1, 2
"""

BACKFILL_MAINTENANCE_WORKERS_SQL = f"""
SELECT employee_id, maintenance_level FROM mechanics
UNION ALL
SELECT DISTINCT employee_id, CAST(1 AS SMALLINT)
FROM ({_CURRENT}) c
WHERE upper(rtrim(job_code)) = 'M'
  AND employee_id NOT IN (SELECT employee_id FROM mechanics)
"""

SYNC_MAINTENANCE_WORKERS_SQL = """
SELECT employee_id, maintenance_level FROM mechanics
UNION ALL
SELECT DISTINCT employee_id, CAST(1 AS SMALLINT) FROM employee_changes
WHERE upper(rtrim(job_code)) = 'M'
  AND employee_id NOT IN (SELECT employee_id FROM mechanics)
"""
