"""Exact money arithmetic in integer cents.

Amounts are ``decimal(18,2)``.  Products of two amounts can exceed a long,
so intermediate values are ``decimal(38,0)`` cents and only the final share is
brought back to a long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(38,0)"


def int_div(numerator: Column, denominator: Column) -> Column:
    """Exact integer quotient, truncated (SQL ``div``); no rounding of a decimal quotient."""
    return F.call_function("div", numerator, denominator)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast(CENTS)


def from_cents(cents: Column, dtype: str = "decimal(18,2)") -> Column:
    return (cents.cast("decimal(38,0)") / 100).cast(dtype)


def line_gross_cents(price: Column, quantity: Column) -> Column:
    """Line value in cents: unit price times quantity."""
    return (to_cents(price) * quantity.cast(CENTS)).cast(CENTS)


def share_cents(gross_c: Column, final_c: Column, original_c: Column) -> Column:
    """``gross * final / original`` rounded half away from zero to the cent; 0 when original is 0."""
    num = (gross_c * final_c).cast(CENTS)
    den = original_c.cast(CENTS)
    mag = int_div((F.abs(num) * 2 + F.abs(den)).cast(CENTS), (F.abs(den) * 2).cast(CENTS))
    signed = F.when((num < 0) != (den < 0), -mag).otherwise(mag)
    return F.when(den == 0, F.lit(0).cast(CENTS)).otherwise(signed.cast(CENTS))
