"""Exact decimal arithmetic on prices and totals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

MONEY_TOTAL = "decimal(38,2)"
ONE_CENT = Decimal("0.01")


def item_spend() -> Column:
    """Return a line item's price times its quantity; null if either is null."""
    return expr("final_price * quantity_purchased")


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts; null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def differs_beyond_tolerance(
    reported: str, calculated: str, tolerance: Decimal
) -> Column:
    """Check whether two amounts differ by more than ``tolerance``; null if either is null."""
    return expr(f"abs({reported} - {calculated})") > lit(tolerance)
