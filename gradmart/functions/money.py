"""Currency conversion, salary and course cost calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

USD = "USD"

_LONG_LIMIT = float(2**63)


def currency_or_usd(code: Column) -> Column:
    """Return the currency code, defaulting to USD if it is null."""
    return F.coalesce(code, F.lit(USD))


def coerce_rate(rate: Column) -> Column:
    """Cast an exchange rate to double, using 1 if null, NaN or unparseable. Zero and negative rates pass through."""
    return F.coalesce(F.nanvl(rate.try_cast("double"), F.lit(1.0)), F.lit(1.0))


def to_usd(amount: Column, rate: Column) -> Column:
    """Convert a local currency amount to whole USD at ``rate`` units per dollar, truncating toward zero.

    Returns 0, the warehouse's placeholder for an unknown salary, if the amount is null, the rate is zero or the
    result overflows 64 bits.
    """
    amount_usd = F.try_divide(amount, rate)
    return F.when(
        (amount_usd >= -_LONG_LIMIT) & (amount_usd < _LONG_LIMIT),
        amount_usd.cast("long"),
    ).otherwise(0)


def salary_midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two whole-dollar bounds truncated toward zero, or the positive bound if the other is 0."""
    # (low & high) + ((low ^ high) >> 1) gives the floor of the mean without an intermediate sum that could overflow.
    xor_bits = low.bitwiseXOR(high)
    floor_mean = low.bitwiseAND(high) + F.shiftright(xor_bits, 1)
    return (
        F.when(F.least(low, high) == 0, F.greatest(low, high))
        .when(floor_mean < 0, floor_mean + xor_bits.bitwiseAND(1))
        .otherwise(floor_mean)
    )


def positive_or_null(column_name: str) -> Column:
    """Replace non-positive values with null so that aggregates skip placeholders."""
    return F.when(F.col(column_name) > 0, F.col(column_name))


def has_salary() -> Column:
    """Check whether a posting has at least one positive salary bound."""
    return (F.col("salary_min") > 0) | (F.col("salary_max") > 0)


def total_course_cost() -> Column:
    """Compute the total course cost in USD; null unless duration is positive and all four amounts are non-negative."""
    years, tuition, rent, insurance, visa = map(
        F.col,
        ("duration_years", "tuition_usd", "rent_usd", "insurance_usd", "visa_fee_usd"),
    )
    is_valid = (
        (years > 0) & (tuition >= 0) & (rent >= 0) & (insurance >= 0) & (visa >= 0)
    )
    return F.when(is_valid, years * (tuition + 12 * rent + insurance) + visa)
