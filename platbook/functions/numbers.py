"""Numeric parsing, and arithmetic that handles nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platbook.functions.text import drop_commas, is_full_match, extract_full_match
from platbook.schema import MONEY

_INTEGER = r"[+-]?[0-9]++"
_NUMERAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Digits with an optional sign and at most one decimal point. Dollar signs and commas may appear anywhere.
_AMOUNT = r"(?=[^0-9]*+[0-9])[$,]*+[+-]?[0-9$,]*+\.?[0-9$,]*+"


def parse_amount(text: Column | str, decimal_type: str = MONEY) -> Column:
    """Parse an amount such as ``1,234.50`` or ``-$5`` as an exact decimal, or null if it is invalid or overflows."""
    # Fast path: nearly all amounts contain only digits, commas and a decimal point, which a much cheaper regex matches.
    fast_path = F.when(F.rlike(text, F.lit(r"\A[0-9][0-9,.]*+\z")), drop_commas(text))
    return fast_path.when(
        is_full_match(text, _AMOUNT), F.regexp_replace(text, r"(?U)[\s$,]", "")
    ).try_cast(decimal_type)


def is_numeral(text: Column | str) -> Column:
    """Return whether the text is a decimal number. A sign, decimal point and exponent are allowed; commas are not."""
    return is_full_match(text, _NUMERAL)


def parse_numeral(text: Column | str) -> Column:
    """Parse a decimal number as a double, or return null if it is invalid."""
    return extract_full_match(text, _NUMERAL).try_cast("double")


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or return null on failure."""
    return extract_full_match(text, _INTEGER).try_cast("bigint")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null when ``denominator`` is zero or null."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def total(amount: Column | str) -> Column:
    """Return a sum aggregate that defaults to zero when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))
