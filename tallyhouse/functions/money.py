"""Exact decimal arithmetic: amounts are summed unrounded and rounded once, at the end."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

MONEY_TYPE = "decimal(38,2)"
UNROUNDED_MONEY_TYPE = "decimal(37,8)"


def sales_measures(
    quantity: Column, price: Column, discount_rate: Column
) -> dict[str, Column]:
    """Return the unrounded gross, discount and net amounts of an order line."""
    gross = quantity * price
    return {
        "gross_sales_amount": gross,
        "discount_amount": gross * discount_rate,
        "net_sales_amount": gross * (1 - discount_rate),
    }


def round_money(amount: Column | str) -> Column:
    """Round to cents, with ties rounded away from zero (HALF_UP)."""
    return F.round(amount, 2).cast(MONEY_TYPE)


def total_money(amount: Column | str) -> Column:
    """Sum the amounts exactly, then round to cents."""
    return round_money(F.sum(amount))


def exact_difference(total: Column, part: Column) -> Column:
    """Return ``total - part`` at scale 8. Spark would reduce the scale on max-precision sums."""
    return total.cast(UNROUNDED_MONEY_TYPE) - part.cast(UNROUNDED_MONEY_TYPE)


def mean_money(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to cents.

    Decimal division rounds at the eighth place, so a value just under half a cent could be rounded
    up twice. Subtracting the remainder first truncates the quotient to exactly three places.
    """
    remainder = total % (count * lit(Decimal("0.001")))
    return round_money((total - remainder) / count)


def prorate(
    amount: Column, weight: Column, cumulative_weight: Column, total_weight: Column
) -> Column:
    """Allocate a non-negative ``amount`` across rows by weight, preserving the exact total.

    ``cumulative_weight`` includes this row's ``weight``. The cumulative allocation is rounded down
    to four decimal places, so each row is accurate to 0.0001 and no rounding error accumulates.
    """

    def to_scaled_integer(value: Column) -> Column:
        return (value * 10_000).cast("decimal(38,0)")

    def allocate_up_to(running_weight: Column) -> Column:
        return call_function(
            "div",
            to_scaled_integer(amount) * to_scaled_integer(running_weight),
            to_scaled_integer(total_weight),
        )

    scaled_allocation = allocate_up_to(cumulative_weight) - allocate_up_to(
        cumulative_weight - weight
    )
    return (scaled_allocation * lit(Decimal("0.0001"))).cast("decimal(19,4)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator isn't positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with zero."""
    return coalesce(value, lit(0))
