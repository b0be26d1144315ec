"""Token pricing and arithmetic helpers that preserve precision until the final result."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, when

MONEY_TYPE = "decimal(18,6)"
MONEY_TOTAL_TYPE = "decimal(28,6)"
MONEY_FRACTION_TYPE = "decimal(6,6)"


@dataclass(frozen=True)
class TokenPrices:
    """Input and output prices in dollars per million tokens."""

    input: Decimal = Decimal(3)
    output: Decimal = Decimal(15)


LIST_PRICES = TokenPrices()


def compute_cost(
    input_tokens: Column, output_tokens: Column, prices: TokenPrices = LIST_PRICES
) -> Column:
    """Compute the cost of a model call in dollars, to six decimal places."""
    input_rate, output_rate = (
        Decimal(price).scaleb(-6) for price in (prices.input, prices.output)
    )
    return (input_tokens * lit(input_rate) + output_tokens * lit(output_rate)).cast(
        MONEY_TYPE
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the denominator is 0.

    Regular division would cause double rounding, which can change results near a tie. Integer
    division instead truncates after one extra digit, the only one needed to round correctly.
    """
    scale = 10 ** (decimal_places + 1)
    scaled = numerator.cast("decimal(30,6)") * scale
    quotient = when(denominator != 0, call_function("div", scaled, denominator))
    return F.round(quotient, -1) / scale


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return rounded_ratio(part * 100, total, 2)


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow, for comparing ratios by cross-multiplication."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
