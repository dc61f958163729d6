"""Exact monetary arithmetic. Amounts are decimals or integer cents and are never cast to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

TOTAL_TYPE = "decimal(38,2)"


def total(amount: Column | str) -> Column:
    """Return the sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def zero_fill_columns(*names: str) -> list[Column]:
    """Return the named columns with nulls replaced by 0, for use after an outer join."""
    return [expr(f"coalesce({name}, 0) AS {name}") for name in names]


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_cents(cents: Column, data_type: str = TOTAL_TYPE) -> Column:
    return (cents.cast("decimal(19,0)") * expr("0.01")).cast(data_type)


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for an exact quotient, rounded once, half away from zero. Null if the divisor is 0.

    Decimal division rounds implicitly, and double rounding can make the last digit wrong.
    To avoid this, the quotient is first truncated to ``scale + 1`` decimal places.
    """
    numerator = f"CAST(({dividend}) * {10 ** (scale + 1)} AS decimal(36,2))"
    denominator = f"nullif(CAST({divisor} AS decimal(36,2)), 0)"
    truncated = f"CAST(({numerator} - {numerator} % {denominator}) / {denominator} AS decimal(28,0))"
    return f"round({truncated} * 0.{'0' * scale}1, {scale})"
