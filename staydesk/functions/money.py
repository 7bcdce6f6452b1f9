"""Money rules: tier discounts, payment and refund fees, cash rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Discount rate per tier name (trimmed, lower-cased); any other tier pays full price.
TIER_RATES = {"gold": Decimal("0.20"), "silver": Decimal("0.10")}


def tier_rate(tier: Column) -> Column:
    """Discount rate of a normalised tier name."""
    expr = F.lit(Decimal("0")).cast("decimal(3,2)")
    for name, rate in TIER_RATES.items():
        expr = F.when(tier == name, F.lit(rate).cast("decimal(3,2)")).otherwise(expr)
    return expr


def payment_fee(amount: Column) -> Column:
    """Flat 2 below 100, else 2% of the amount."""
    return F.when(amount < 100, F.lit(Decimal("2"))).otherwise(amount * F.lit(Decimal("0.02")))


def refund_fee(amount: Column) -> Column:
    """3% of the amount."""
    return amount * F.lit(Decimal("0.03"))


def cash_round(x: Column, step: Decimal) -> Column:
    """Round to a multiple of step with halves up (also for negatives), then to 2 places.

    Spark's round() rounds halves away from zero, so -2.5 steps would become -3;
    floor(x / step + 0.5) gives -2 as required.
    """
    steps = F.floor(x / F.lit(step) + F.lit(Decimal("0.5")))
    return F.round(steps * F.lit(step), 2).cast("decimal(38,2)")
