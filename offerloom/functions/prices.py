"""Parsing and validation of monetary amounts."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from offerloom.functions.text import is_full_match

_AMOUNT = r"\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+"


def is_finite(price: Column | str) -> Column:
    """Return whether a price is neither NaN nor infinite, as a range check to allow pushdown."""
    price = col(price) if isinstance(price, str) else price
    return price.between(-sys.float_info.max, sys.float_info.max)


def parse_amount(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null.

    A plain cast would also accept ``10d``, ``NaN`` and ``Infinity``.
    """
    amount = text.try_cast("double")
    return when(
        is_full_match(text, _AMOUNT) & (F.abs(amount) <= sys.float_info.max), amount
    )
