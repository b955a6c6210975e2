"""Expressions for parsing numbers and computing and formatting means. Invalid text yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, format_string, octet_length, try_divide, when

# Spark's integer cast strips this control character as if it were whitespace.
_DEL_CHAR = "\x7f"
_PADDED_TEMPLATE = r"\A[\x00-\x20]*+(?:{})[\x00-\x20]*+\z"
_COUNT_PATTERN = _PADDED_TEMPLATE.format(r"[0-9]{1,10}")
_DECIMAL_PATTERN = _PADDED_TEMPLATE.format(
    r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)

# The low-order bits of a floating-point sum depend on row order; this many decimals are stable.
STABLE_DECIMALS = 9
# Dividing by a power of two is exact and prevents overflow when summing very large doubles.
_OVERFLOW_SCALE = 2.0**64


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer: an optional sign and ASCII digits, ignoring whitespace padding."""
    # A failed cast costs as much as parsing dozens of lines, so skip it for words and decimals.
    is_candidate = (text < ":") & ~text.contains(".") & ~text.contains(_DEL_CHAR)
    return when(is_candidate, text.try_cast("int"))


def parse_count(text: Column) -> Column:
    """Parse an unsigned count of one to ten ASCII digits, ignoring whitespace padding."""
    # Skip the regex for short text with no leading sign or whitespace; the cast validates it.
    can_skip_regex = (
        (octet_length(text) <= 10) & (text >= "0") & ~text.contains(_DEL_CHAR)
    )
    return when(can_skip_regex | text.rlike(_COUNT_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double in plain or scientific notation. `NaN`, `4,5` and `4.5f` yield null."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def finite_mean(value: Column) -> Column:
    """Compute the mean like `avg`, but without overflowing on any finite doubles."""
    return avg(value / _OVERFLOW_SCALE) * _OVERFLOW_SCALE


def weighted_mean(mean: Column, count: Column) -> Column:
    """Combine per-group means and counts into the overall `finite_mean`."""
    return F.sum(mean / _OVERFLOW_SCALE * count) / F.sum(count) * _OVERFLOW_SCALE


def round_mean(mean: Column) -> Column:
    """Round off floating-point error so that equal means compare as equal."""
    return F.round(mean, STABLE_DECIMALS)


def format_mean(mean: Column, decimals: int) -> Column:
    """Format a floating-point mean with exactly `decimals` decimal places, rounding half up."""
    rounded = F.round(round_mean(mean), decimals)
    return when(mean.isNotNull(), format_string(f"%.{decimals}f", rounded))


def format_ratio(total: Column, count: Column, decimals: int) -> Column:
    """Format the exact quotient of two integers, rounding half up. Return null if `count` is 0."""
    quotient = try_divide(total.cast("decimal(19,0)"), count.cast("decimal(19,0)"))
    return F.round(quotient, decimals).cast("string")
