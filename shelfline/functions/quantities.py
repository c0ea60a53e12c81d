"""Integer arithmetic for units, case sizes and minimum order quantities."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without the precision loss of casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def packs_needed(units: Column, pack_size: Column) -> Column:
    """Return the minimum number of packs that hold ``units``, which must be positive."""
    return integer_divide(units - 1, pack_size) + 1


def round_up_to_pack_size(units: Column, pack_size: Column) -> Column:
    """Round a positive number of ``units`` up to the nearest multiple of ``pack_size``."""
    return packs_needed(units, pack_size) * pack_size


def order_quantity(
    required_units: Column, case_size: Column, min_quantity: Column
) -> Column:
    """Round positive ``required_units`` up to whole cases, then apply ``min_quantity`` if set."""
    return F.greatest(
        round_up_to_pack_size(required_units, case_size), min_quantity.cast("bigint")
    )


def is_below_fraction(value: Column, baseline: Column, fraction: float) -> Column:
    """Return whether ``value < baseline * fraction``, using exact decimal arithmetic."""
    return value < baseline * F.lit(Decimal(str(fraction)))


def item_count(items: Column) -> Column:
    """Count an order's line items, returning 0 if the array is null."""
    return zero_if_null(F.array_size(items["quantity"]))


def item_units(items: Column) -> Column:
    """Sum an order's item quantities, treating null items, quantities and arrays as 0."""
    zero = F.lit(0).cast("bigint")
    return zero_if_null(
        F.aggregate(items["quantity"], zero, lambda acc, qty: acc + zero_if_null(qty))
    )
