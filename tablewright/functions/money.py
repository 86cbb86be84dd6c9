"""Exact money arithmetic and number formatting.

Prices are stored as INT hundredths. Dividing in floating point or multiplying two INTs loses cents
or overflows, so every amount is computed as a decimal: products are taken in BIGINT (an INT times an
INT always fits) and then scaled by an exact hundredth into ``decimal(24,4)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,4)"



def hundredth() -> Column:
    """One hundredth as an exact decimal literal.

    Scaling by multiplication keeps the per-row work to a decimal multiply; a decimal division
    costs several times more per row.
    """
    return F.lit(Decimal("0.01"))


def cents_to_units(cents: Column) -> Column:
    """Hundredths to currency units, exactly: 599000 gives 5990.0000."""
    return (cents.cast("decimal(20,0)") * hundredth()).cast(MONEY)


def line_amount(quantity: Column, cents: Column) -> Column:
    """``quantity * cents / 100`` as an exact decimal; NULL if either operand is NULL.

    The product of two INTs always fits a BIGINT, so it is taken there before scaling.
    """
    product = quantity.cast("bigint") * cents.cast("bigint")
    return (product.cast("decimal(20,0)") * hundredth()).cast(MONEY)


def total_amount(quantity_total: Column, cents: Column) -> Column:
    """``quantity_total * cents / 100`` for a summed (BIGINT) quantity, in 38-digit decimals."""
    product = quantity_total.cast("decimal(20,0)") * cents.cast("decimal(18,0)")
    return (product * hundredth()).cast(MONEY)


def exact_mean_units(cents_sum: Column, count: Column, places: int) -> Column:
    """Mean of hundredths in currency units, rounded half away from zero to ``places`` decimals.

    ``cents_sum / count`` is a decimal division carried to 14 places, so the single rounding that
    follows is exact for any count below 10**12. NULL when nothing was counted.
    """
    mean_cents = cents_sum.cast("decimal(24,0)") / F.nullif(count, F.lit(0)).cast("decimal(18,0)")
    return F.round(mean_cents * hundredth(), places).cast(MONEY)


# Grouping rules for a plain digit string: the Indian system puts a comma before the last three
# digits and then between every two digits further left; the international one every three digits.
_INDIAN_GROUPS = r"(\d)(?=(\d\d)*\d{3}$)"
_THOUSANDS_GROUPS = r"(\d)(?=(\d{3})+$)"


def _grouped(cents: Column, pattern: str) -> Column:
    magnitude = F.abs(cents.cast("bigint"))
    whole = F.regexp_replace((magnitude / F.lit(100)).cast("bigint").cast("string"), pattern, "$1,")
    fraction = F.lpad((magnitude % F.lit(100)).cast("string"), 2, "0")
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole, F.lit("."), fraction)


def format_indian(cents: Column) -> Column:
    """Hundredths as units with two decimals and Indian grouping: 12345678 gives '1,23,456.78'."""
    return _grouped(cents, _INDIAN_GROUPS)


def format_thousands(cents: Column) -> Column:
    """Hundredths as units with two decimals and a comma every three digits: '12,345.60'."""
    return _grouped(cents, _THOUSANDS_GROUPS)


def units_to_cents(units: Column) -> Column:
    """A decimal amount already rounded to two places, back to exact hundredths."""
    return (units * F.lit(100)).cast("bigint")
