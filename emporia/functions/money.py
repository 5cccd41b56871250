"""Typed reads of text cells: decimals, integers, longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(text) -> Column:
    """A JSON number or quoted number as ``DECIMAL(16,2)``; junk becomes null."""
    return _col(text).try_cast(MONEY)


def as_int(text) -> Column:
    return _col(text).try_cast("int")


def as_long(text) -> Column:
    return _col(text).try_cast("bigint")


def line_amount(sku_num, order_price) -> Column:
    """Quantity times unit price of an order line, exact, as ``DECIMAL(18,2)``."""
    return (_col(sku_num).try_cast(MONEY) * _col(order_price).try_cast(MONEY)).cast("decimal(18,2)")
