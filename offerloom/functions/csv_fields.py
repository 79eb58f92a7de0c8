"""Strict field parsing for a single CSV record.

Spark's CSV reader tolerates stray and unclosed quotes, which shifts values into the wrong
columns. These expressions are strict so that malformed records can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from offerloom.functions.text import is_full_match

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",]*+'


def split_record(record: Column | str) -> Column:
    """Split a record into fields, preserving quotes. Return null on a stray or unclosed quote."""
    terminated = concat(record, lit(","))
    fields = regexp_extract_all(terminated, lit(f"({_FIELD}),"), 1)
    return when(is_full_match(terminated, f"(?:(?:{_FIELD}),)++"), fields)


def ends_within_quotes(text: Column | str) -> Column:
    """Return whether the text is a valid record prefix that ends inside a quoted field."""
    return is_full_match(text, f'(?:(?:{_FIELD}),)*+"{_QUOTED_TEXT}')


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
