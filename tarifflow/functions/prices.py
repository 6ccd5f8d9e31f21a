"""Reading price texts as exact decimal numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,6)"

_PRICE = r"^\s*+\$?([0-9]*+)(?:[.,]([0-9]{0,7}+)[0-9]*+)?\s*$|^[\s\S]*$"


def price_number(text: Column) -> Column:
    """Price text to decimal(18,6), rounded half-up; NULL when unreadable.

    Trim white space, drop one leading '$', read a lone ',' (with no '.') as
    the decimal point; what remains must be digits with at most one '.' and
    at least one digit. Exponents, signs, 'N/A' and '-' give NULL. Half-up
    rounding to six places depends only on the seventh decimal, so the
    fraction is cut to seven digits before the exact decimal cast.

    The text is used once: Spark repeats an expression at each of its uses,
    with all that it is made from. Other texts become '.', which is no number.
    """
    plain = F.regexp_replace(text, _PRICE, "$1.$2")
    return F.round(plain.try_cast("decimal(38,7)"), 6).try_cast(PRICE_TYPE)
