"""Percentages, decimal and binary rounding, and lenient number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    log1p,
    pmod,
    rint,
    signum,
    try_divide,
    try_mod,
    when,
)

from tallywatch.functions import ColumnOrName, as_column

# Data type for sums of payment amounts.
MONEY_TOTAL = "decimal(28,4)"

_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
_NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def pct(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the unrounded percentage, or null if ``total`` is 0."""
    return try_divide(
        as_column(part).cast("double") * 100, as_column(total).cast("double")
    )


def pct_or_null(part: ColumnOrName, total: ColumnOrName, decimals: int) -> Column:
    """Return the exact percentage rounded half away from zero, or null if ``total`` is 0.

    Spark keeps only six decimal places when dividing high-precision decimals, and double rounding
    can be off by one in the last digit. The unscaled result is therefore computed by subtracting
    the remainder first, which makes the division exact.
    """
    part = as_column(part).cast(MONEY_TOTAL)
    total = as_column(total).cast(MONEY_TOTAL)
    divisor = F.abs(total) * 2
    dividend = F.abs(part) * (200 * 10**decimals) + F.abs(total)
    unscaled = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return _normalize_negative_zero(
        signum(part) * signum(total) * unscaled.cast("double") / 10**decimals
    )


def pct_or_zero(part: ColumnOrName, total: ColumnOrName, decimals: int) -> Column:
    """Return ``part / total * 100`` as a double rounded with ``round_binary``; 0 if undefined."""
    ratio = try_divide(as_column(part).cast("double"), as_column(total).cast("double"))
    return coalesce(round_binary(ratio * 100, decimals), lit(0.0))


def round_binary(value: Column, decimals: int) -> Column:
    """Round a double half to even based on its exact binary value, like Python's ``round``.

    Scaling can introduce a false tie. The rounding error of the product, computed by splitting the
    value into high and low parts (Dekker, 1971), determines the correct rounding direction.
    """
    scale = float(10**decimals)
    scaled = value * scale
    split_product = value * float(2**27 + 1)
    high_part = split_product - (split_product - value)
    error = (high_part * scale - scaled) + (value - high_part) * scale
    tie_correction = when(F.abs(scaled % 1) == 0.5, signum(error) / 4).otherwise(0.0)
    return _normalize_negative_zero(rint(scaled + tie_correction) / scale)


def round_to_dollars(amount: ColumnOrName) -> Column:
    """Round a decimal amount half away from zero and cast it to ``bigint``."""
    return F.round(amount, 0).cast("bigint")


def log_abs_amount(amount: ColumnOrName) -> Column:
    """Return ``ln(1 + |amount|)``, a log transform suited to long-tailed payment amounts."""
    return log1p(F.abs(as_column(amount).cast("double")))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def bit_mask(position: Column) -> Column:
    """Return a ``bigint`` with only the bit at the zero-based ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def parse_integer_or_default(text: ColumnOrName, default: int = 0) -> Column:
    """Parse a number, truncating toward zero; ``default`` if null, non-numeric or out of range."""
    text = as_column(text)
    return coalesce(
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")),
        when(text.rlike(_NUMERIC_PATTERN), text.try_cast("double").try_cast("bigint")),
        lit(default),
    )


def _normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return value + 0.0
