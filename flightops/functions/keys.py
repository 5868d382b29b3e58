"""Normal forms of text keys.

Codes, registrations and units carry no declared collation in the source
schema; the data treats them as case-insensitive and ignores trailing spaces.
Every comparison of such values goes through one of these helpers, so the rule
lives in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def code_key(col: str | Column) -> Column:
    """Normal form of an airport code, registration, unit or job code: trailing
    spaces dropped, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def email_key(col: str | Column) -> Column:
    """Normal form of an email: trailing spaces dropped, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))
