"""Money helpers. Money stays in decimals end to end; nothing goes through doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div0(numerator: Column, denominator: Column) -> Column:
    """Division that gives 0 for a zero divisor; a null operand still gives null."""
    return (F.when(numerator.isNotNull() & (denominator == 0), F.lit(0))
            .otherwise(F.try_divide(numerator, denominator)))


def cents_to_dollars(cents: Column, scale: int = 2) -> Column:
    """Whole cents to dollars as ``DECIMAL(18, scale)``, computed in decimal."""
    return (cents.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast(f"decimal(18,{scale})")


def dollars_to_cents(dollars: Column) -> Column:
    """Dollars to whole cents, rounded half away from zero, as a bigint."""
    return F.round(dollars.cast("decimal(20,4)") * F.lit(100), 0).cast("long")
