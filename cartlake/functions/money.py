"""Exact decimal arithmetic. Monetary amounts are never converted to floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif

from cartlake.functions.values import map_lookup
from cartlake.model.business import SHIPPING_FEES, TAX_RATE

TOTAL_AMOUNT_TYPE = "decimal(38,2)"


def total_or_zero(amount: Column | str) -> Column:
    """Cast a summed amount to the widest money type, replacing null (an empty sum) with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_AMOUNT_TYPE)


def sales_tax(subtotal: Column, rate: Decimal = TAX_RATE) -> Column:
    """Compute the tax on a subtotal, rounded half up to cents."""
    return F.round(subtotal * lit(rate), 2)


def shipping_fee(option: Column) -> Column:
    """Look up the fee for a shipping option, returning null for an unknown option."""
    return map_lookup(SHIPPING_FEES, option)


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers and round half up, returning null if the denominator is 0.

    Decimal division already rounds, and double rounding can change the last digit. Integer division truncates
    instead, keeping exactly the one extra digit needed to round correctly.
    """
    scale_factor = 10 ** (decimals + 1)
    truncated = call_function(
        "div",
        numerator.cast("decimal(20,0)") * scale_factor,
        nullif(denominator, lit(0)),
    )
    return F.round(truncated * lit(1 / Decimal(scale_factor)), decimals)
