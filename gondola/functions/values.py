"""Null defaults, quantity-else-weight fallback, vendor-type decoding, price extension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_default(col: Column | str, zero_type: str | None = None) -> Column:
    """Replace null by zero, keeping the column's type (and so its scale)."""
    c = _c(col)
    zero = F.lit(0).cast(zero_type) if zero_type else F.lit(0)
    return F.coalesce(c, zero)


def case_fallback(quantity: Column | str, weight: Column | str) -> Column:
    """The quantity when set and non-zero, else the weight (which may be null)."""
    q = _c(quantity)
    return F.when(q.isNotNull() & (q != 0), q).otherwise(_c(weight))


def price_extension(price: Column | str, factor: Column | str) -> Column:
    """Stored unit price times the price factor, exact: decimal(14,4) x decimal(6,3) -> decimal(21,7)."""
    return (_c(price) * _c(factor)).cast("decimal(21,7)")


def purchase_value(received_qty, received_weight, free_qty, free_weight,
                   net_price, price_factor, vendor_type) -> Column:
    """Value of a receipt line for direct (1) and type-3 vendors, null for other types.

    ``(received - free) * net_price * price_factor`` where received and free each
    fall back from quantity to weight on their own; nulls propagate.
    """
    received = case_fallback(received_qty, received_weight)
    free = case_fallback(free_qty, free_weight)
    value = ((received - free) * _c(net_price) * _c(price_factor)).cast("decimal(35,10)")
    vt = _c(vendor_type)
    return F.when(vt.isin(1, 3), value).otherwise(F.lit(None).cast("decimal(35,10)"))
