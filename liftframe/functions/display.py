"""Rounding and string formatting for reported metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftframe.functions.columns import ColumnOrName, to_column


def decimal_ratio(amount: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Return ``amount / count`` as a decimal, rounded half away from zero; null if ``count`` is 0.

    Decimal division represents ties exactly, whereas floating-point error could round them either
    way. The operand types give the quotient a scale of 16.
    """
    amount = to_column(amount).cast("decimal(24,2)")
    count = to_column(count).cast("decimal(14,0)")
    return F.round(F.try_divide(amount, count), places)


def rounded_ratio(amount: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Return :func:`decimal_ratio` cast to double."""
    return decimal_ratio(amount, count, places).cast("double")


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage with two decimal places; null if the denominator is 0."""
    return rounded_ratio(to_column(numerator) * 100, denominator)


def format_count(count: ColumnOrName) -> Column:
    """Format an integer with thousands separators: ``12,345``."""
    return F.format_number(count, 0)


def format_percent(percent: Column) -> Column:
    """Format a percentage with two decimal places: ``7.50%``."""
    return F.concat(percent.cast("decimal(24,2)").cast("string"), F.lit("%"))


def format_whole_dollars(amount: ColumnOrName) -> Column:
    """Format a decimal as whole dollars, rounding ties toward +infinity: ``$1,234`` or ``$-3``."""
    return F.concat(
        F.lit("$"), format_count(F.floor(to_column(amount) + Decimal("0.5")))
    )


def format_currency(amount: Column) -> Column:
    """Format an amount with two decimal places and no thousands separators: ``$1234.50``."""
    return F.concat(F.lit("$"), amount.cast("decimal(24,2)").cast("string"))


def capitalize_first(text: ColumnOrName) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))
