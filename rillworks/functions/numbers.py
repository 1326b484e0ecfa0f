"""Strict parsers for numeric strings. Invalid input becomes null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, greatest, lit, log2, pmod, when

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_YEAR_PATTERN = r"\A[0-9]{4}\z"
_MONTH_PATTERN = r"\A(?:0?[1-9]|1[0-2])\z"

# The precision of a double in bits, and the base-2 exponent of the smallest positive double.
_DOUBLE_SIGNIFICAND_BITS = 53
_MIN_BINARY_EXPONENT = -1074


def is_finite_number(text: Column) -> Column:
    """Check for a finite decimal with optional sign, fraction, exponent and surrounding spaces.

    A cast alone would also accept ``NaN``, ``Infinity`` and ``1d``; either of the first two would
    permanently corrupt a running total.
    """
    return text.rlike(_DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) < math.inf)


def is_year(text: Column) -> Column:
    """Check whether text is exactly four ASCII digits."""
    return text.rlike(_YEAR_PATTERN)


def is_month(text: Column) -> Column:
    """Check whether text is a number from 1 to 12, with or without a leading zero."""
    return text.rlike(_MONTH_PATTERN)


def parse_finite_number(text: Column) -> Column:
    return when(is_finite_number(text), text.try_cast("double"))


def parse_year(text: Column) -> Column:
    return when(is_year(text), text.try_cast("int"))


def parse_month(text: Column) -> Column:
    return when(is_month(text), text.try_cast("int"))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def decompose_double(value: Column) -> tuple[Column, Column]:
    """Split a finite double into integers such that it equals ``significand * 2 ** exponent``."""
    exponent = greatest(
        floor(log2(F.abs(value))) - _DOUBLE_SIGNIFICAND_BITS, lit(_MIN_BINARY_EXPONENT)
    )
    return (value / F.pow(2.0, exponent)).cast("long"), exponent
