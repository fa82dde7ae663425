"""Numeric casts with the rounding rules the warehouse models use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions._cols import as_col
from tillstar.schemas import AMOUNT_TYPE


def integer_cast(c) -> Column:
    """Round half to even, then cast to int. Out of range raises (ANSI mode),
    it never turns into a null: 2.5 gives 2, 3.5 gives 4."""
    return F.rint(as_col(c)).cast(T.IntegerType())


def decimal_cast(c, precision: int, scale: int) -> Column:
    """Double to an exact decimal, rounding half away from zero."""
    return as_col(c).cast(T.DecimalType(precision, scale))


def line_amount(price, quantity) -> Column:
    """Unit price times the unrounded quantity, as a double; null if either is."""
    return as_col(price) * as_col(quantity)


def money(c) -> Column:
    """An amount as decimal(18,4), rounded half away from zero.

    Sums of these are exact, so totals do not depend on partitioning."""
    return as_col(c).cast(AMOUNT_TYPE)


def revenue(c="total_amount") -> Column:
    """Sum of amounts as decimal(28,4); nulls ignored, null over no rows."""
    return F.sum(money(c))
