"""Plain text extraction from the raw HTML bytes of a listing page."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    create_map,
    decode,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    try_validate_utf8,
    unhex,
    when,
)

from offerloom.functions.text import extract_full_match_group

# Named HTML entities supported by the decoder.
NAMED_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": "\N{NO-BREAK SPACE}",
    "copy": "\N{COPYRIGHT SIGN}",
    "middot": "\N{MIDDLE DOT}",
}

_COMMENT = r"!--.*?(?:-->|\z)"
_REST_OF_TAG = r"(?![^\s/>])[^>]*+>?"
_SCRIPT_OR_STYLE = rf"(script|style){_REST_OF_TAG}.*?(?:</\1{_REST_OF_TAG}|\z)"
_OTHER_TAG = r"[a-z/!?][^>]*+>?"
_MARKUP = rf"<(?is:{_COMMENT}|{_SCRIPT_OR_STYLE}|{_OTHER_TAG})"

_ENTITY_START = (
    f"&(?=(?:{'|'.join(NAMED_ENTITIES)}|#0*[0-9]{{1,7}}|#[xX]0*[0-9a-fA-F]{{1,6}});)"
)
# Eight hexadecimal digits up to 10FFFF, excluding surrogates.
_VALID_CODE_POINT = "((?!0000D[89A-F])00(?:0.|10)....)"

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
_ESCAPE = "\x01"


def html_to_text(html: Column) -> Column:
    """Convert HTML to text by dropping invalid bytes, stripping markup and decoding entities."""
    return decode_entities(strip_markup(decode_leniently(html)))


def decode_leniently(raw: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid sequences.

    Spark replaces invalid bytes with U+FFFD, so any existing U+FFFD is escaped to preserve it.
    """
    text = raw.cast("string")
    escaped = _apply_replacements(
        text, {_ESCAPE: _ESCAPE + "0", _REPLACEMENT_CHARACTER: _ESCAPE + "1"}
    )
    sanitized = _apply_replacements(
        make_valid_utf8(escaped),
        {
            _REPLACEMENT_CHARACTER: "",
            _ESCAPE + "1": _REPLACEMENT_CHARACTER,
            _ESCAPE + "0": _ESCAPE,
        },
    )
    return coalesce(try_validate_utf8(text), sanitized)


def strip_markup(html: Column) -> Column:
    """Remove comments, scripts, styles and tags. Unclosed ones extend to the end of the input."""
    return regexp_replace(html, _MARKUP, "")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities exactly once, so that ``&amp;amp;`` becomes ``&amp;``."""
    segments = transform(
        split(text, _ENTITY_START),
        lambda segment, index: when(index == 0, segment).otherwise(
            _decode_leading_entity(segment)
        ),
    )
    return array_join(segments, "")


def _decode_leading_entity(segment: Column) -> Column:
    """Decode the entity that starts a segment split on ``&``. Leave invalid code points as is."""
    name = substring_index(segment, ";", 1)
    entity_map = create_map(
        *(lit(text) for entry in NAMED_ENTITIES.items() for text in entry)
    )
    digits = btrim(name, lit("#xX"))
    is_hex = name.startswith("#x") | name.startswith("#X")
    hex_digits = when(is_hex, conv(digits, 16, 16)).otherwise(conv(digits, 10, 16))
    code_point = lpad(hex_digits, 8, "0")
    # Prepend a byte order mark (BOM) so the decoder does not consume a literal U+FEFF as the BOM.
    utf32 = unhex(
        concat(lit("0000FEFF"), extract_full_match_group(code_point, _VALID_CODE_POINT))
    )
    character = coalesce(entity_map[name], decode(utf32, "UTF-32"))
    suffix = substr(segment.cast("binary"), octet_length(name) + 2).cast("string")
    return coalesce(concat(character, suffix), concat(lit("&"), segment))


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
