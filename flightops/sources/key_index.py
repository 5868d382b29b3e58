"""Checking a batch against stored keys without reading the stored tables.

Beside a table, a store can hold an index: only its keys, spread over buckets by a hash.
A batch touches few buckets, or at worst all keys once, but never the rows themselves.
Table and index change in one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from flightops.functions.keys import code_key
from flightops.functions.timecalc import TimeLike
from flightops.operators.integrity import table_violations
from flightops.schema import RULES, SCHEMAS
from flightops.session import checkpoint_dir
from flightops.sources.publish import apply_defaults
from flightops.sources.versions import TableStore

BUCKETS = 64


def _index(table: str, columns: Sequence[str]) -> tuple[str, StructType]:
    """Name and schema of the index of ``table`` by ``columns``."""
    return f"{table}_by_{'_'.join(columns)}", StructType(
        [*[SCHEMAS[table][c] for c in columns], StructField("bucket", IntegerType())])


def _bucket(columns: Sequence[str], text: bool) -> Column:
    keys = [code_key(c) if text else F.col(c).cast("string") for c in columns]
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def _stage(store: TableStore, table: str, columns: Sequence[str], rows: DataFrame) -> str:
    """Write the keys of distinct ``rows``, one for each, without NULLs."""
    name, _ = _index(table, columns)
    text = RULES[table].text_key and tuple(columns) == RULES[table].key
    keys = rows.select(*columns).dropna().withColumn("bucket", _bucket(columns, text))
    return store.stage(name, keys.repartition("bucket"), ["bucket"])


def build_index(store: TableStore, table: str, columns: Sequence[str] | None = None) -> int:
    """Index the newest version of ``table`` by ``columns``, by default its key."""
    columns, version = columns or RULES[table].key, store.latest()
    rows = store.read(table, SCHEMAS[table], version).distinct()
    return store.commit({_index(table, columns)[0]: [_stage(store, table, columns, rows)]}, version)


def keys_near(store: TableStore, table: str, columns: Sequence[str], batch: DataFrame,
              batch_columns: Sequence[str], text: bool = False) -> DataFrame:
    """The stored keys in all buckets in which those of ``batch`` would lie."""
    name, schema = _index(table, columns)
    version = store.latest()
    if name not in store.folders(version):
        raise ValueError(f"{table} has no index by {', '.join(columns)}")
    # At most ``BUCKETS`` numbers.
    touched = [r.bucket for r in batch.select(_bucket(batch_columns, text).alias("bucket")).distinct().collect()]
    return store.read(name, schema, version).where(F.col("bucket").isin(touched)).drop("bucket")


def append_indexed(store: TableStore, batch: DataFrame, table: str, as_of: TimeLike | None = None) -> DataFrame:
    """Append ``batch`` to ``table`` and its index only if every row meets every rule;
    return the violations.  ``table`` must be indexed by its key, and every table that it
    refers to by the column referred to."""
    checkpoint_dir(store.spark)
    rules, version = RULES[table], store.latest()
    batch = apply_defaults(batch, table, as_of).select(*SCHEMAS[table].names).checkpoint()
    parents: dict[str, DataFrame] = {}
    for ref in rules.references:
        found = keys_near(store, ref.parent, [ref.parent_column], batch, [ref.column], ref.text)
        parents[ref.parent] = parents[ref.parent].unionByName(found) if ref.parent in parents else found
    stored = keys_near(store, table, rules.key, batch, rules.key, rules.text_key)
    violations = table_violations(table, batch, parents, existing_keys=stored).checkpoint()
    if violations.isEmpty():
        folders = store.folders(version)
        name = _index(table, rules.key)[0]
        store.commit({table: [*folders.get(table, []), store.stage(table, batch)],
                      name: [*folders[name], _stage(store, table, rules.key, batch.distinct())]}, version)
    return violations
