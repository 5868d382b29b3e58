"""What changed between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, change, changed_columns, *columns)`` for every key whose row differs.

    ``change`` is ``inserted``, ``deleted`` or ``updated``.  Values compare exactly as
    stored, and NULL equals NULL; ``changed_columns`` names those that differ in an
    updated row and is empty otherwise.  The columns hold the new values, for deleted
    rows the old ones.  Both versions must have unique keys.
    """
    rows = [version.select(key, F.struct(*columns).alias(name))
            for name, version in (("old__row", old), ("new__row", new))]
    before, after = F.col("old__row"), F.col("new__row")
    differing = F.filter(F.array(*[F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in columns]),
                         lambda c: c.isNotNull())
    change = (F.when(before.isNull(), "inserted").when(after.isNull(), "deleted").otherwise("updated"))
    return (rows[0].join(rows[1], key, "full").where(~before.eqNullSafe(after))
            .select(key, change.alias("change"),
                    F.when(before.isNull() | after.isNull(), F.array().cast("array<string>"))
                    .otherwise(differing).alias("changed_columns"),
                    F.coalesce(after, before).alias("row"))
            .select(key, "change", "changed_columns", *[F.col("row")[c].alias(c) for c in columns]))


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The newer version, from the older one and its ``table_changes``."""
    kept = old.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.where("change <> 'deleted'").select(*old.columns))
