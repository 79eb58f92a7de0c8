"""Build the set of word shingles (n-grams) for each text in a batch, as 64-bit hashes.

Texts are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
length produces a single shingle of all its words, and a text with no words produces none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.llm import segments

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    texts: pa.Array, n_words: int, sample_fraction: float = 1.0
) -> pa.Array:
    """Return each shingle set's full ``size`` and a hash-based sample of its ``shingles``.

    A shingle is sampled if it falls in the lowest ``sample_fraction`` of the hash space.
    """
    data, offsets = segments.from_strings(pc.ascii_lower(texts))
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends, word_offsets = segments.runs(~is_whitespace, offsets)
    word_counts = np.diff(word_offsets)

    # Zero-pad short texts to the length of one shingle.
    padded_offsets = segments.lengths_to_offsets(np.maximum(word_counts, n_words))
    word_hashes = np.zeros(padded_offsets[-1] + n_words, np.uint64)
    word_hashes[segments.concat_ranges(padded_offsets[:-1], word_counts)] = (
        segments.hash_slices(data, starts, ends)
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(n_words):
        window_hashes *= _MULTIPLIER
        window_hashes += word_hashes[position : position + len(window_hashes)]

    n_windows = np.maximum(word_counts - n_words + 1, word_counts > 0)
    hashes = segments.splitmix64_mix(
        window_hashes[segments.concat_ranges(padded_offsets[:-1], n_windows)]
    )
    hashes, _, set_offsets = segments.count_values(
        hashes, segments.lengths_to_offsets(n_windows)
    )
    sampled_idx = np.flatnonzero(hashes <= np.uint64(int(sample_fraction * 2**64) - 1))
    shingles = segments.to_lists(
        hashes[sampled_idx].view(np.int64), sampled_idx.searchsorted(set_offsets)
    )
    return segments.to_structs(size=np.diff(set_offsets), shingles=shingles)
