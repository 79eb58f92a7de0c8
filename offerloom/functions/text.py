"""Text matching and tokenization. Whitespace always means ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    get,
    lit,
    lower,
    regexp_extract_all,
    rlike,
)


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the text fully matches ``pattern``. Unlike ``$``, allow no trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def extract_full_match_group(
    text: Column | str, pattern: str, group: int = 1
) -> Column:
    """Return a capture group if the text fully matches ``pattern``, otherwise null."""
    return get(regexp_extract_all(text, lit(rf"\A(?:{pattern})\z"), group), 0)


def has_content(text: Column) -> Column:
    """Return whether the text is non-blank. The check usually short-circuits on the first byte."""
    return (text >= "!") | text.rlike(r"\S")


def words(text: Column | str) -> Column:
    """Split on whitespace into distinct lowercase tokens, preserving punctuation and accents."""
    return array_distinct(_lowercase_tokens(text))


def plain_form(text: Column | str) -> Column:
    """Normalize text by lowercasing, trimming and collapsing whitespace to single spaces."""
    return array_join(_lowercase_tokens(text), " ")


def _lowercase_tokens(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)
