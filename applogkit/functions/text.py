"""Text cleaning expressions: blank tests, strict integers and zero padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole text that is an optional sign and ASCII digits. ``\z`` anchors at the
# very end, so a trailing line break does not pass (``$`` would let it through).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A JSON number, or a string holding one: sign, digits with an optional
# fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# The same without an exponent, whose integer part is what stands before the point.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def is_blank(c: Column) -> Column:
    """True for null, empty, or only U+0020 spaces; a tab is not blank."""
    return c.isNull() | (F.replace(c, F.lit(" "), F.lit("")) == F.lit(""))


def strict_long(c: Column) -> Column:
    """The 64-bit integer a text spells exactly (sign and digits only), else null.

    Surrounding spaces, fractions and values outside the 64-bit range give null.
    """
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def truncated_long(c: Column) -> Column:
    """A number's text cut toward zero to a 64-bit integer, else null.

    ``'1487520686542.5'`` gives 1487520686542 and ``'-2.9'`` gives -2; text that is
    not a number, or does not fit, gives null.
    """
    plain = F.when(c.rlike(PLAIN_NUMBER_PATTERN), F.substring_index(c, ".", 1))
    whole = F.when(plain.isin("", "+", "-"), F.lit(0)).otherwise(plain.try_cast("bigint"))
    # Only numbers with an exponent go through a decimal.
    power = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("decimal(38,9)").try_cast("bigint"))
    return F.when(plain.isNull(), power).otherwise(whole)


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters, never cutting a longer text."""
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")
