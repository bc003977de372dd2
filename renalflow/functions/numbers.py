"""Column functions for parsing, validating and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    java_method,
    length,
    lit,
    overlay,
    raise_error,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    transform,
    when,
)

from renalflow.functions.columns import ColumnOrName, as_column

# A number in decimal or scientific notation, with no surrounding characters.
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Before Java 19, casting to string can emit more digits than needed. Jackson, which ships with
# Spark, always emits the shortest representation.
_SHORTEST_PRINTER = "com.fasterxml.jackson.core.io.NumberOutput"


def null_if_not_finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), as_column(number))


def null_if_out_of_range(number: ColumnOrName, low: float, high: float) -> Column:
    """Replace values outside the inclusive range [`low`, `high`] with null."""
    number = as_column(number)
    return when(number.between(low, high), number)


def clamp(number: ColumnOrName, low: float, high: float) -> Column:
    """Clamp values to the range [`low`, `high`], preserving nulls."""
    number = as_column(number)
    return when(number < low, low).when(number > high, high).otherwise(number)


def stored_number(text: ColumnOrName) -> Column:
    """Parse a string like '0.5' or '9E-05' as a double. Padding, commas and 'NaN' yield null."""
    text = as_column(text)
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def keep_digits_and_dots(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9.]+", "")


def numeric_from_text(text: ColumnOrName, strict: bool = False) -> Column:
    """Extract a number from free text by keeping only digits and dots: 'Na 140.0' becomes 140.

    Text with no digits or dots yields null. Malformed numbers yield null, or raise if `strict`.
    """
    number = null_if_not_finite(keep_digits_and_dots(text).try_cast("double"))
    if not strict:
        return number
    error_message = concat(lit("malformed number: "), keep_digits_and_dots(text))
    return when(is_malformed_number(text), raise_error(error_message)).otherwise(number)


def is_malformed_number(text: ColumnOrName) -> Column:
    """Check for digits or dots that do not form a valid number, e.g. '13.8.0'. Never null."""
    has_digits_or_dots = coalesce(keep_digits_and_dots(text) != "", lit(False))
    return has_digits_or_dots & numeric_from_text(text).isNull()


def number_text(number: ColumnOrName) -> Column:
    """Format a score for the predictions table. Null and non-finite values yield null.

    The value is cast to float, back to double, and formatted as the shortest plain decimal that
    round-trips: 1.0 becomes '1' and 0.1 becomes '0.10000000149011612'.
    """
    value = null_if_not_finite(as_column(number).cast("float").cast("double"))
    formatted = java_method(lit(_SHORTEST_PRINTER), lit("toString"), value, lit(True))
    return when(
        value.isNotNull(), transform(array(formatted), _expand_scientific_notation)[0]
    )


def _expand_scientific_notation(text: Column) -> Column:
    """Convert a numeric string to plain decimal notation: '1.25E-4' becomes '0.000125'."""
    digits = regexp_replace(text, r"[-.]|0*E.*", "")
    decimal_pos = substring_index(text, "E", -1).try_cast("int") + 1
    unsigned = (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
    return (
        when(text.endswith(".0"), substring_index(text, ".", 1))
        .when(~text.contains("E"), text)
        .otherwise(concat(regexp_extract(text, "^-?", 0), unsigned))
    )
