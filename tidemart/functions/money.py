"""Exact money arithmetic on decimals; never doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemart.functions.columns import ColumnOrName, col

_LIMIT_18_2 = 10**16


def to_money(value: ColumnOrName, what: str = "amount") -> Column:
    """Stores a decimal as decimal(18,2); a value that does not fit fails the job.

    The overflow test does not depend on the session's ANSI setting.
    """
    c = col(value)
    fits = F.abs(c) < F.lit(_LIMIT_18_2).cast("decimal(38,0)")
    return F.when(c.isNull() | fits, c.cast("decimal(18,2)")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit decimal(18,2): "), c.cast("string")))
    )


def total_price(price: ColumnOrName = "price", freight: ColumnOrName = "freight_value") -> Column:
    """price + freight, exact, as decimal(19,2)."""
    return col(price) + col(freight)


def profit_margin(price: ColumnOrName = "price", freight: ColumnOrName = "freight_value") -> Column:
    """price - freight: an amount (may be negative), not a ratio, as decimal(19,2)."""
    return col(price) - col(freight)
