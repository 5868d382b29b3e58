"""Money arithmetic: decimal(19,4) values whose division truncates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from flightops.schema import MONEY


def truncated_unit_price(total: str | Column, qty: str | Column) -> Column:
    """``total / qty`` truncated toward zero to four decimal places.

    787.03 / 26 is 30.2703 and -2 / 3 is -0.6666.  A zero quantity fails the
    job, whatever the session's ANSI setting.  Decimal division keeps at least
    fifteen places, and a quotient by a 32-bit integer cannot carry into the
    fourth place, so the truncation is exact.
    """
    t = F.col(total) if isinstance(total, str) else total
    q = F.col(qty) if isinstance(qty, str) else qty
    quotient = t / q.cast("decimal(10,0)")
    truncated = F.when(quotient >= 0, F.floor(quotient, 4)).otherwise(F.ceil(quotient, 4))
    return (F.when(q == 0, F.raise_error(F.lit("parts order with quantity 0")))
            .otherwise(truncated)
            .cast(MONEY))
