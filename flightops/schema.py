"""Declared schemas of the raw extracts and the integrity rules of the schema.

Every table is read with the schema below, never inferred.  The rule metadata
(required columns, text lengths, keys and references) drives the validation
jobs in ``flightops.operators.integrity``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(29, 4)

# Units of measure a stocked part may use.
UNITS_OF_MEASURE = ("EA", "GAL", "L", "FT", "M", "LB", "KG")
# Job codes: F flight crew, M maintenance; NULL means any other job.
JOB_CODES = ("F", "M")
# Inclusive ranges of maintenance levels and request priorities.
LEVEL_RANGE = (1, 5)
PRIORITY_RANGE = (1, 3)
# Shape an email must have: 1+ characters, '@', 2+ characters, '.', 2+ characters.
EMAIL_PATTERN = "%_@__%.__%"


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


SCHEMAS: dict[str, T.StructType] = {
    "airports": T.StructType([
        _f("iata_code", T.StringType()), _f("name", T.StringType()),
        _f("street", T.StringType()), _f("city", T.StringType()),
        _f("state", T.StringType()), _f("postal_code", T.StringType()),
        _f("country", T.StringType()), _f("lat", T.DoubleType()), _f("lon", T.DoubleType()),
    ]),
    "stock_parts": T.StructType([
        _f("nsn", T.LongType()), _f("description", T.StringType()), _f("uom", T.StringType()),
    ]),
    "aircraft": T.StructType([
        _f("registration_number", T.StringType()), _f("manufacturer", T.StringType()),
        _f("model", T.StringType()), _f("capacity", T.ShortType()),
    ]),
    "account_holders": T.StructType([
        _f("customer_id", T.LongType()), _f("first_name", T.StringType()),
        _f("last_name", T.StringType()), _f("email", T.StringType()),
        _f("phone_country_code", T.ShortType()), _f("phone_number", T.LongType()),
    ]),
    "bookings": T.StructType([
        _f("reservation_id", T.LongType()), _f("customer_id", T.LongType()),
    ]),
    "flights": T.StructType([
        _f("flight_number", T.LongType()), _f("plane", T.StringType()),
        _f("origin", T.StringType()), _f("departure_ts", T.TimestampNTZType()),
        _f("departure_terminal", T.StringType()), _f("departure_gate", T.StringType()),
        _f("destination", T.StringType()), _f("arrival_ts", T.TimestampNTZType()),
        _f("arrival_terminal", T.StringType()), _f("arrival_gate", T.StringType()),
    ]),
    "tickets": T.StructType([
        _f("ticket_number", T.LongType()), _f("flight_number", T.LongType()),
        _f("price", MONEY), _f("first_name", T.StringType()), _f("last_name", T.StringType()),
        _f("birth_date", T.DateType()), _f("reservation_id", T.LongType()),
    ]),
    "employee_changes": T.StructType([
        _f("change_seq", T.LongType()), _f("changed_at", T.TimestampNTZType()),
        _f("employee_id", T.LongType()), _f("home_airport", T.StringType()),
        _f("first_name", T.StringType()), _f("last_name", T.StringType()),
        _f("start_date", T.StringType()), _f("job_code", T.StringType()),
    ]),
    "mechanics": T.StructType([
        _f("employee_id", T.LongType()), _f("maintenance_level", T.ShortType()),
    ]),
    "service_requests": T.StructType([
        _f("request_number", T.LongType()), _f("plane", T.StringType()),
        _f("priority", T.ShortType()), _f("maintenance_level", T.ShortType()),
        _f("description", T.StringType()), _f("creation_date", T.DateType()),
        _f("resolution_date", T.DateType()),
    ]),
    "parts_orders": T.StructType([
        _f("order_id", T.LongType()), _f("part_nsn", T.LongType()), _f("vendor_id", T.LongType()),
        _f("service_request", T.LongType()), _f("qty", T.IntegerType()),
        _f("total_price", MONEY),
    ]),
    "crew_duties": T.StructType([
        _f("crew_id", T.LongType()), _f("flight_number", T.LongType()),
        _f("pilot", T.BooleanType()),
    ]),
}

# Tables in an order where every parent precedes its children.
LOAD_ORDER = (
    "airports", "stock_parts", "aircraft", "account_holders", "employee_changes",
    "bookings", "flights", "service_requests", "mechanics", "tickets",
    "parts_orders", "crew_duties",
)


# SQL of the values for columns that an extract or batch omits; ``{as_of}`` is the
# moment that the job is given.
DEFAULTS = {
    "crew_duties": {"pilot": "false"},
    "mechanics": {"maintenance_level": "1"},
    "service_requests": {"creation_date": "DATE'{as_of:%Y-%m-%d}'"},
}

# Vendors, pilot licences and maintenance tasks, which load by themselves.
DETAIL_SCHEMAS: dict[str, T.StructType] = {
    "licenses": T.StructType([
        _f("license_number", T.LongType()), _f("pilot_id", T.LongType()),
        _f("manufacturer", T.StringType()), _f("model", T.StringType()),
    ]),
    "parts_sellers": T.StructType([
        _f("vendor_id", T.LongType()), _f("name", T.StringType()), _f("city", T.StringType()),
        _f("state", T.StringType()), _f("postal_code", T.StringType()),
        _f("country", T.StringType())]),
    "maintenance_tasks": T.StructType([
        _f("task_id", T.LongType()), _f("mechanic_id", T.LongType()),
        _f("service_request", T.LongType()), _f("description", T.StringType()),
        _f("minutes_spent", T.IntegerType()),
    ]),
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child refers to ``parent_column`` of ``parent``."""

    column: str
    parent: str
    parent_column: str
    text: bool = False


@dataclass(frozen=True)
class TableRules:
    """Integrity rules of one table."""

    key: tuple[str, ...]
    nullable: frozenset[str]
    lengths: dict[str, int]
    references: tuple[Reference, ...] = ()
    text_key: bool = False
    has_primary_key: bool = True
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    email: str | None = None
    unit: str | None = None
    job_code: str | None = None


def _lengths(**limits: int) -> dict[str, int]:
    return dict(limits)


RULES: dict[str, TableRules] = {
    "airports": TableRules(
        key=("iata_code",), text_key=True,
        nullable=frozenset({"street", "city", "state", "postal_code"}),
        lengths=_lengths(iata_code=3, name=50, street=50, city=50, state=50,
                         postal_code=50, country=50),
    ),
    "stock_parts": TableRules(
        key=("nsn",), nullable=frozenset(),
        lengths=_lengths(description=50, uom=10), unit="uom",
    ),
    "aircraft": TableRules(
        key=("registration_number",), text_key=True, nullable=frozenset(),
        lengths=_lengths(registration_number=50, manufacturer=50, model=50),
    ),
    "account_holders": TableRules(
        key=("customer_id",), nullable=frozenset({"phone_country_code", "phone_number"}),
        lengths=_lengths(first_name=50, last_name=50, email=50), email="email",
    ),
    "bookings": TableRules(
        key=("reservation_id",), nullable=frozenset(), lengths={},
        references=(Reference("customer_id", "account_holders", "customer_id"),),
    ),
    "flights": TableRules(
        key=("flight_number",),
        nullable=frozenset({"departure_terminal", "departure_gate", "arrival_terminal",
                            "arrival_gate"}),
        lengths=_lengths(plane=50, origin=3, destination=3, departure_terminal=20,
                         departure_gate=20, arrival_terminal=20, arrival_gate=20),
        references=(
            Reference("plane", "aircraft", "registration_number", text=True),
            Reference("origin", "airports", "iata_code", text=True),
            Reference("destination", "airports", "iata_code", text=True),
        ),
    ),
    "tickets": TableRules(
        key=("ticket_number",), nullable=frozenset({"reservation_id"}),
        lengths=_lengths(first_name=50, last_name=50),
        references=(
            Reference("flight_number", "flights", "flight_number"),
            Reference("reservation_id", "bookings", "reservation_id"),
        ),
    ),
    "employee_changes": TableRules(
        key=("change_seq",), has_primary_key=False, nullable=frozenset({"job_code"}),
        lengths=_lengths(home_airport=3, first_name=50, last_name=50, start_date=50,
                         job_code=1),
        references=(Reference("home_airport", "airports", "iata_code", text=True),),
        job_code="job_code",
    ),
    "mechanics": TableRules(
        key=("employee_id",), nullable=frozenset(), lengths={},
        references=(Reference("employee_id", "employee_changes", "employee_id"),),
        ranges={"maintenance_level": LEVEL_RANGE},
    ),
    "service_requests": TableRules(
        key=("request_number",), nullable=frozenset({"resolution_date"}),
        lengths=_lengths(plane=50, description=255),
        references=(Reference("plane", "aircraft", "registration_number", text=True),),
        ranges={"priority": PRIORITY_RANGE, "maintenance_level": LEVEL_RANGE},
    ),
    "parts_orders": TableRules(
        key=("order_id",), nullable=frozenset(), lengths={},
        references=(
            Reference("part_nsn", "stock_parts", "nsn"),
            Reference("service_request", "service_requests", "request_number"),
        ),
    ),
    "crew_duties": TableRules(
        key=("crew_id", "flight_number"), nullable=frozenset({"pilot"}), lengths={},
        references=(
            Reference("crew_id", "employee_changes", "employee_id"),
            Reference("flight_number", "flights", "flight_number"),
        ),
    ),
}

# Rules of the tables that load by themselves, and of the orders that refer to them.
DETAIL_RULES: dict[str, TableRules] = {
    "parts_sellers": TableRules(
        key=("vendor_id",), nullable=frozenset({"state", "postal_code"}),
        lengths=_lengths(name=50, city=50, state=50, postal_code=50, country=50),
    ),
    "licenses": TableRules(
        key=("license_number",), nullable=frozenset(), lengths=_lengths(manufacturer=50, model=50),
        references=(Reference("pilot_id", "employee_changes", "employee_id"),),
    ),
    "maintenance_tasks": TableRules(
        key=("task_id",), nullable=frozenset(), lengths=_lengths(description=255),
        references=(
            Reference("mechanic_id", "mechanics", "employee_id"),
            Reference("service_request", "service_requests", "request_number"),
        ),
    ),
    "parts_orders": TableRules(
        key=("order_id",), has_primary_key=False, nullable=frozenset(SCHEMAS["parts_orders"].names), lengths={},
        references=(Reference("vendor_id", "parts_sellers", "vendor_id"),),
    ),
}
