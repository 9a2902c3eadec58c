"""Money arithmetic with the source's exact decimal semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.contracts import MONEY_MAX


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity="quantity", price="price") -> Column:
    """quantity * price as decimal(10,2), the source's generated ``total`` column.

    The product is exact (decimal(21,2)); narrowing it to the money type raises
    under ANSI mode when it does not fit, so an overflow fails the job rather
    than being rounded, capped or nulled.
    """
    return (_col(quantity) * _col(price)).cast("decimal(10,2)")


def exact_line_total(quantity="quantity", price="price") -> Column:
    """quantity * price without narrowing, decimal(21,2)."""
    return _col(quantity) * _col(price)


def exceeds_money(value) -> Column:
    """True when a decimal value does not fit decimal(10,2)."""
    return F.abs(_col(value)) > F.lit(MONEY_MAX).cast("decimal(21,2)")
