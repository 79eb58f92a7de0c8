"""Language-agnostic document statistics for text quality filtering, computed per batch."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.llm import segments
from offerloom.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    WHITE,
    utf8_byte_offsets,
    character_classes,
    to_code_points,
    all_unicode_characters,
)

# Sentence terminators and mid-sentence punctuation.
_SENTENCE_ENDS = ".!?…。！？؟।"
_INNER_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡，、،"
_UPPER, _SENTENCE_END, _PAUSE = range(4, 7)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return statistics keyed by name, with one value per text. All are 0 for an empty text."""
    code_points, offsets = to_code_points(texts)
    char_classes = _build_character_class_table().take(code_points)
    utf8_bytes, _ = segments.from_strings(pc.ascii_lower(texts))
    byte_offsets = utf8_byte_offsets(utf8_bytes)
    statistics = {
        "n_chars": np.diff(offsets),
        "lower_case_share": _segment_means(char_classes == LETTER, offsets),
        "upper_case_share": _segment_means(char_classes == _UPPER, offsets),
        "digit_share": _segment_means(char_classes == NUMBER, offsets),
        "white_space_share": _segment_means(char_classes == WHITE, offsets),
        "sentence_end_share": _segment_means(char_classes == _SENTENCE_END, offsets),
        "pause_share": _segment_means(char_classes == _PAUSE, offsets),
        "symbol_share": _segment_means(char_classes == OTHER, offsets),
    }
    for unit, mask in (
        ("word", char_classes != WHITE),
        ("line", code_points != ord("\n")),
    ):
        starts, ends, unit_offsets = segments.runs(mask, offsets)
        hashes = segments.hash_slices(
            utf8_bytes, byte_offsets[starts], byte_offsets[ends]
        )
        shape_stats = _shape_statistics(
            ends - starts, char_classes[starts], char_classes[ends - 1], unit_offsets
        )
        unit_stats = shape_stats | _repetition_statistics(hashes, unit_offsets)
        statistics |= {f"{unit}_{name}": values for name, values in unit_stats.items()}
    return statistics


def _shape_statistics(
    lengths: np.ndarray,
    first_class: np.ndarray,
    last_class: np.ndarray,
    offsets: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute length and first/last character statistics for each text's words or lines."""
    return {
        "count": np.diff(offsets),
        "mean_length": _segment_means(lengths, offsets),
        "max_length": segments.reduce_segments(lengths, offsets, combine=np.maximum),
        "short_share": _segment_means(lengths <= 3, offsets),
        "capital_start_share": _segment_means(first_class == _UPPER, offsets),
        "odd_start_share": _segment_means(
            (first_class != LETTER) & (first_class != _UPPER), offsets
        ),
        "sentence_end_share": _segment_means(last_class == _SENTENCE_END, offsets),
        "symbol_end_share": _segment_means(last_class == OTHER, offsets),
    }


def _repetition_statistics(
    hashes: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute unigram and bigram repetition statistics for each text's words or lines."""
    prev_hashes = np.append(np.uint64(0), hashes)
    prev_hashes[offsets] = 0
    n = np.maximum(np.diff(offsets), 1)
    _, counts, unigram_offsets = segments.count_values(hashes, offsets)
    _, _, bigram_offsets = segments.count_values(
        segments.splitmix64_mix(prev_hashes[:-1]) + hashes, offsets
    )
    return {
        "distinct_share": np.diff(unigram_offsets) / n,
        "distinct_pair_share": np.diff(bigram_offsets) / n,
        "top_share": segments.reduce_segments(
            counts, unigram_offsets, combine=np.maximum
        )
        / n,
        "stutter_share": _segment_means(hashes == prev_hashes[:-1], offsets),
    }


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segments.reduce_segments(values, offsets, np.int32) / np.maximum(
        np.diff(offsets), 1
    )


@cache
def _build_character_class_table() -> np.ndarray:
    """Extend the character class lookup table with uppercase and punctuation classes."""
    char_classes = character_classes().copy()
    char_classes[
        np.asarray(pc.utf8_is_upper(all_unicode_characters()))
        & (char_classes == LETTER)
    ] = _UPPER
    char_classes[list(map(ord, _SENTENCE_ENDS))] = _SENTENCE_END
    char_classes[list(map(ord, _INNER_PUNCTUATION))] = _PAUSE
    return char_classes
