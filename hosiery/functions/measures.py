"""Per-sale money measures.

``sock.price`` is the unit cost the shop paid, ``price_per_pair`` the unit
selling price. All measures use the price embedded in the sale, so a later
price change does not restate old sales.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(price_per_pair: str | Column = "price_per_pair",
            quantity: str | Column = "quantity") -> Column:
    """Selling price times pairs sold."""
    return _col(price_per_pair) * _col(quantity)


def expense(unit_cost: str | Column = "unit_cost", quantity: str | Column = "quantity") -> Column:
    """Cost of the goods sold: unit cost times pairs sold."""
    return _col(unit_cost) * _col(quantity)


def profit(price_per_pair: str | Column = "price_per_pair", unit_cost: str | Column = "unit_cost",
           quantity: str | Column = "quantity") -> Column:
    """Revenue minus expense, computed from both products so that doubles
    round the same way as the separate figures."""
    return revenue(price_per_pair, quantity) - expense(unit_cost, quantity)


def spend_as_coded(unit_cost: str | Column = "unit_cost", quantity: str | Column = "quantity") -> Column:
    """The live job's 'amount spent': unit cost plus quantity (a sum, not a product)."""
    return _col(unit_cost) + _col(quantity)
