"""Numeric parsing and exact integer division."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullif, pmod, when

_DECIMAL = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, ignoring surrounding whitespace; null if invalid."""
    # Convert empty strings to null first: they are common, and failed casts are slow.
    return nullif(text, lit("")).try_cast("int")


def parse_double(text: Column) -> Column:
    """Parse a double, ignoring surrounding whitespace; null for decimal commas, 'NaN', etc."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def truncated_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward zero: -3 divided by 2 is -1."""
    return call_function("div", value, lit(divisor))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity: -3 divided by 2 is -2."""
    return truncated_div(floor_to_multiple(value, divisor), divisor)
