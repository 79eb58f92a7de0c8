"""Product code expressions: sentinel detection, validation and extraction from page text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    contains,
    equal_null,
    get,
    instr,
    isnotnull,
    length,
    lit,
    lpad,
    regexp_extract_all,
    reverse,
    substring,
    transform,
    translate,
    when,
)

from offerloom import sentinels
from offerloom.functions.text import extract_full_match_group, is_full_match

# Maps each output column to the label that precedes its code on a listing page.
CODE_LABELS = {"upc": "UPC", "ean": "EAN"}
# Number of characters to scan after a label.
LABEL_WINDOW = 20
MIN_CODE_DIGITS = 8
GTIN_DIGITS = 14


def is_valid_code(code: Column | str) -> Column:
    """Return whether the value consists of eight or more ASCII digits. False for null."""
    return isnotnull(code) & is_full_match(code, f"[0-9]{{{MIN_CODE_DIGITS},}}")


def is_pending(upc: Column | str = "upc") -> Column:
    """Return whether the listing's page has yet to be processed."""
    return equal_null(upc, lit(sentinels.NO_UPC))


def product_code(code: Column | str) -> Column:
    """Normalize a code by stripping leading zeros, so that its UPC and EAN forms match.

    Returns null for invalid or all-zero codes.
    """
    return when(is_valid_code(code), extract_full_match_group(code, "0*+([0-9]+)"))


def gtin(code: Column | str) -> Column:
    """Zero-pad the code to the GTIN-14 format."""
    return lpad(code, GTIN_DIGITS, "0")


def code_verdict(code: Column) -> Column:
    """Return the code's first validation failure, or ``ok`` if it passes every check."""
    return (
        when(code.isin(*sentinels.CODE_SENTINELS), "sentinel")
        .when(~is_full_match(code, "[0-9]+"), "not_digits")
        .when(~length(code).between(MIN_CODE_DIGITS, GTIN_DIGITS), "bad_length")
        .when(is_full_match(code, "0+"), "all_zeros")
        .when(_weighted_digit_sum(code) % 10 != 0, "bad_check_digit")
        .otherwise("ok")
    )


def extract_code_after_label(text: Column | str, label: str) -> Column:
    """Return the code in the 20 characters after the first ``label``, or an error sentinel.

    The window must contain only digits, ignoring colons, line feeds and surrounding whitespace.
    """
    window = substring(text, instr(text, label) + len(label), LABEL_WINDOW)
    digits = extract_full_match_group(translate(window, "\n:", ""), r"\s*([0-9]+)\s*")
    code = coalesce(digits, lit(sentinels.NOT_A_NUMBER))
    return when(contains(text, lit(label)), code).otherwise(sentinels.NOT_IN_TEXT)


def extract_first_labelled_code(text: Column | str, label: str) -> Column:
    """Return the first code of 8 to 14 digits that follows ``label`` (case-insensitive), or null.

    More lenient than :func:`extract_code_after_label`: labels without a code are skipped, and any
    text may follow the digits.
    """
    digits_pattern = f"[0-9]{{{MIN_CODE_DIGITS},{GTIN_DIGITS}}}"
    pattern = rf"(?i){label}[:\s\xA0]*+({digits_pattern})(?![0-9])"
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def _weighted_digit_sum(code: Column) -> Column:
    """Compute the GTIN checksum, weighting the digits 1, 3, 1, 3 and so on from the right."""
    digits = regexp_extract_all(reverse(code), lit("[0-9]"), 0)
    weighted = transform(
        digits, lambda digit, index: digit.cast("int") * (1 + index % 2 * 2)
    )
    return aggregate(weighted, lit(0), lambda acc, x: acc + x)
