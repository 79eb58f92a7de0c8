"""Code point conversion and Unicode character classification for batches of texts."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.llm.segments import from_strings, lengths_to_offsets, to_binaries

OTHER, LETTER, NUMBER, WHITE = range(4)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and each text's offset into it. Null is treated as empty."""
    data, _ = from_strings(texts)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def utf8_byte_offsets(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each code point in UTF-8 data, then the end offset."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def all_unicode_characters() -> pa.Array:
    """Return every code point as a string, for building lookup tables. Surrogates map to NUL."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    return to_binaries(data, utf8_byte_offsets(data)).cast(pa.string())


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to ``LETTER``, ``NUMBER``, ``WHITE`` or ``OTHER``."""
    characters = all_unicode_characters()
    classes = np.full(len(characters), OTHER, np.uint8)
    classes[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    classes[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    classes[_WHITE_SPACE] = WHITE
    return classes
