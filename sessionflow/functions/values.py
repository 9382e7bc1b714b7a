"""Helpers for boolean and numeric columns."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, split, when


def holds(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def long_array(values: Iterable[int]) -> Column:
    """Build a non-empty ``array<long>`` literal as a single plan node, regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
