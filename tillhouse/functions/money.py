"""Arithmetic on monetary amounts.

Amounts are stored as doubles, but floating-point sums depend on partitioning. Each amount is therefore interpreted as
its printed decimal value, and the exact decimal sum is converted to the nearest double. That conversion round-trips
for up to 15 significant digits, so totals can be re-aggregated in the same way.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import clip, nan_to_null, null_to_zero, round_even

# Discount cap when deriving a gross amount from net revenue. A discount of 1 would cause division by zero.
MAX_REVERSIBLE_DISCOUNT = 0.9999

# Twelve decimal places for amounts below 1e13. Beyond that, doubles no longer represent cents reliably.
_DECIMAL = "decimal(25,12)"


def exact_sum(amount: Column | str, weight: Column | int = 1) -> Column:
    """Sum amounts with integer weights, ignoring NaN. Return null if there are no values.

    Amounts are summed as integers scaled by 1e12. Anything that does not fit (extra decimal places, very large amounts
    or infinities) is summed separately in floating point, so no value is dropped or overflows.
    """
    amount = nan_to_null(amount)
    cents = F.rint(amount * 100)
    decimal = amount.try_cast(_DECIMAL)
    # Fast path for whole cents: avoid the string conversion in a double-to-decimal cast.
    is_whole_cents = (cents / 100 == amount) & (F.abs(amount) < 1e13)
    scaled_cents = cents.cast("bigint").cast("decimal(15,0)") * 10**10
    scaled_amount = F.when(is_whole_cents, scaled_cents).otherwise(
        (decimal * 10**12).cast("decimal(25,0)")
    )
    remainder = F.when(is_whole_cents, 0.0).otherwise(
        amount - null_to_zero(decimal.cast("double"))
    )
    exact_total = F.concat(
        F.sum(scaled_amount * weight).cast("string"), F.lit("e-12")
    ).cast("double")
    return null_to_zero(exact_total) + F.sum(
        F.when(F.lit(weight) != 0, remainder * weight)
    )


def count_amounts(amount: Column, weight: Column | int = 1) -> Column:
    """Return the weighted count of the values included in ``exact_sum``."""
    return null_to_zero(F.sum(F.when(nan_to_null(amount).isNotNull(), weight)))


def _apply_decimal_arithmetic(
    formula: Callable[..., Column], *amounts: Column
) -> Column:
    """Evaluate the formula on decimals if all amounts cast losslessly, otherwise fall back to floating point."""
    casts = [amount.try_cast(_DECIMAL) for amount in amounts]
    decimals = (
        F.when(cast.cast("double") == amount, cast)
        for cast, amount in zip(casts, amounts)
    )
    return F.coalesce(formula(*decimals).cast("double"), formula(*amounts))


def exact_difference(left: Column, right: Column) -> Column:
    return _apply_decimal_arithmetic(lambda a, b: a - b, left, right)


def exact_multiply(amount: Column, factor: Column | int) -> Column:
    """Multiply an amount by an integer factor."""
    return F.coalesce(
        _apply_decimal_arithmetic(
            lambda a: a * F.lit(factor).try_cast("decimal(12,0)"), amount
        ),
        amount * factor,
    )


def round_to_cents(total: Column | str) -> Column:
    """Round a total to cents, with ties rounded away from zero."""
    return F.round(total, 2)


def rounded_mean(total: Column, count: Column) -> Column:
    """Round ``total / count`` to cents; null if the count is 0. Dividing in cents keeps ties exact as doubles."""
    return F.round(F.try_divide(exact_multiply(total, 100), count)) / 100


def margin_pct(sell_price: Column, cost_price: Column) -> Column:
    """Return the margin as a percentage of the selling price; negative when a product sells below cost."""
    return round_even(F.try_divide(sell_price - cost_price, sell_price) * 100)


def discount_amount(net_revenue: Column, discount_rate: Column) -> Column:
    """Calculate the discount amount from the post-discount revenue and the discount rate."""
    return round_even(
        net_revenue
        / (1 - clip(discount_rate, 0.0, MAX_REVERSIBLE_DISCOUNT))
        * discount_rate
    )
