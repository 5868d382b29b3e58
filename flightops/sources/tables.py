"""Reading the raw extracts with their declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flightops.schema import DEFAULTS, DETAIL_SCHEMAS, SCHEMAS
from flightops.session import path_exists


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` in the extract folder ``path``."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one extract with its declared schema; the schema is never inferred."""
    schema = SCHEMAS[name] if name in SCHEMAS else DETAIL_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(path, name))


def stream_table(spark: SparkSession, name: str, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of table ``name``'s Parquet files arriving in the folder ``path``,
    which may also be a single file.  A path that does not exist fails."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only a pattern, not a plain path, may name a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


class Tables(Mapping[str, DataFrame]):
    """Lazily read extracts of one folder, each read at most once per job."""

    def __init__(self, spark: SparkSession, path: str, names: Iterable[str] | None = None):
        self.spark = spark
        self.path = path
        self._names = tuple(names) if names is not None else (*SCHEMAS, *DETAIL_SCHEMAS)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name)
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_tables(spark: SparkSession, path: str, names: Iterable[str] | None = None) -> Tables:
    """All (or the named) extracts under ``path`` as a lazy mapping of DataFrames."""
    return Tables(spark, path, names)


class PublishedTables(Mapping[str, DataFrame]):
    """Tables published to a database by the loading job, read from the catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        return self.spark.table(f"`{self.database}`.`{name}`")

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def source_tables(spark: SparkSession, path: str | None = None,
                  database: str | None = None) -> Mapping[str, DataFrame]:
    """The published tables of ``database`` when given, else the extracts under ``path``."""
    if database:
        return PublishedTables(spark, database)
    if path is None:
        raise ValueError("give an extract folder or a database")
    return read_tables(spark, path)


def _typed(column: str, dtype: T.DataType) -> Column:
    """Strict conversion of a text column: a value that is not empty and does
    not convert fails the job.  Dates accept yyyy-M-d and yyyyMMdd, timestamps
    yyyy-M-d H:m:s and yyyyMMdd HH:mm:ss; the text 'NULL' stays text."""
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        parsed = F.coalesce(F.try_to_date(c, "yyyy-M-d"), F.try_to_date(c, "yyyyMMdd"))
    elif isinstance(dtype, T.TimestampNTZType):
        # Parsed straight to wall-clock time, so no session zone applies; the
        # shape is checked first so only well-formed text reaches the parser.
        forms = [(r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "yyyy-M-d H:m:s"),
                 (r"^\d{8} \d{2}:\d{2}:\d{2}$", "yyyyMMdd HH:mm:ss"),
                 (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d")]
        parsed = F.lit(None).cast(T.TimestampNTZType())
        for pattern, fmt in reversed(forms):
            parsed = F.when(c.rlike(pattern), F.to_timestamp_ntz(c, F.lit(fmt))).otherwise(parsed)
    elif isinstance(dtype, T.BooleanType):
        parsed = (F.when(F.lower(c).isin("1", "true"), F.lit(True))
                  .when(F.lower(c).isin("0", "false"), F.lit(False)))
    else:
        parsed = c.try_cast(dtype)
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast(dtype))
            .when(parsed.isNotNull(), parsed.cast(dtype))
            .otherwise(F.raise_error(F.concat(F.lit(f"bad value in {column}: "), c)).cast(dtype))
            .alias(column))


def read_text_table(spark: SparkSession, path: str, name: str, fmt: str = "csv",
                    header: bool = True, omitted: Collection[str] = ()) -> DataFrame:
    """Read one extract from CSV or JSON text with the declared types; every
    value is converted strictly (see ``_typed``).

    CSV columns are bound by the names in the header, in any order; an unknown
    column fails, and so does a missing one, unless it has a default (which
    ``apply_defaults`` adds) or is named in ``omitted``, such as a key still to
    be numbered.  Without a header, columns are bound by position.
    """
    schema = SCHEMAS[name]
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    reader = spark.read.option("mode", "FAILFAST")
    if fmt == "csv" and header:
        raw = reader.option("header", "true").csv(path)
        optional = {*omitted, *DEFAULTS.get(name, {})}
        wrong = {*raw.columns} ^ {*schema.names}
        if wrong - ({*schema.names} & optional):
            raise ValueError(f"{name}: unknown or missing columns {sorted(wrong)}")
    elif fmt == "csv":
        raw = reader.schema(text_schema).csv(path)
    elif fmt == "json":
        raw = reader.schema(text_schema).json(path)
    else:
        raise ValueError(f"unsupported text format {fmt!r}")
    return raw.select(*[_typed(f.name, f.dataType) for f in schema.fields if f.name in raw.columns])
