"""Exact money arithmetic for order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def line_amount(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times unit price, exact to the cent; null when either is null.

    The price arrives as a double holding a two-place decimal; it is read as a
    decimal before multiplying so sums are exact and independent of order.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return (p.try_cast("decimal(18,2)") * q.cast("decimal(10,0)")).try_cast(AMOUNT_TYPE)


def total(amount: str | Column) -> Column:
    """Sum of non-null amounts as decimal(38,2), 0 when every amount is null."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(a), F.lit(0)).cast(TOTAL_TYPE)
