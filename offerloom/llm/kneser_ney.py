"""Character 4-gram language models with interpolated Kneser-Ney smoothing.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling".

Text is normalized to lowercase letters and combining marks, with a single space between words.
Each symbol takes 16 bits (code points outside the Basic Multilingual Plane map to the surrogate
range), so an n-gram packs into one integer with its last symbol in the high bits, and a right
shift drops its first symbol.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.llm import segments
from offerloom.llm.characters import (
    LETTER,
    character_classes,
    to_code_points,
    all_unicode_characters,
)

ORDER = 4
SYMBOL_BITS = 16
N_SYMBOLS = 2**SYMBOL_BITS

_SYMBOL_SHIFT = np.uint64(SYMBOL_BITS)


@dataclass(frozen=True)
class HashArray:
    """A lookup table sorted by key hash. The hash is bijective, so keys never collide."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = segments.splitmix64_mix(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an index for each hash and a mask of the hashes that were found."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return indices, self.hashes[indices] == hashes

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices, is_found = self.find(hashes)
        return np.where(is_found, self.values[indices], np.float32(default))


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context back-off weights for each order from 1 up."""

    shares: list[HashArray]
    backoffs: list[HashArray]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Estimate a model from 4-gram counts. Lower orders use continuation counts."""
        discounted_probs, backoffs = [], []
        for order in range(ORDER, 0, -1):
            n_once = (counts == 1).sum()
            n_twice = (counts == 2).sum()
            discount = (n_once + 1) / (n_once + 2 * n_twice + 2)
            contexts, context_idx, n_successors = np.unique(
                _ngram_context(ngrams, order), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts)
            discounted_probs.append(
                HashArray.of(ngrams, (counts - discount) / totals[context_idx])
            )
            backoffs.append(HashArray.of(contexts, discount * n_successors / totals))
            ngrams, counts = np.unique(ngrams >> _SYMBOL_SHIFT, return_counts=True)
        return cls(discounted_probs[::-1], backoffs[::-1])


def extract_character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-gram ending at each symbol and the text offsets, left-padding with spaces."""
    code_points, offsets = to_code_points(texts)
    symbols = _build_symbol_table().take(code_points)
    in_word = symbols != 0
    after_word = np.append(False, in_word)
    after_word[offsets] = False
    keep_mask = in_word | after_word[:-1]
    offsets = segments.lengths_to_offsets(segments.reduce_segments(keep_mask, offsets))

    padded = np.concatenate([np.zeros(ORDER - 1, "<u2"), symbols[keep_mask]])
    ngrams = np.ndarray(offsets[-1], "<u8", padded, strides=(2,)).copy()
    for position in range(ORDER - 1):
        padding_bits = _SYMBOL_SHIFT * np.uint64(ORDER - 1 - position)
        indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[indices] = ngrams[indices] >> padding_bits << padding_bits
    return ngrams, offsets


def iter_ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each 4-gram's last symbol given the first three."""
    # Unique, sorted hashes reduce lookups, improve memory locality and are reused across models.
    levels = []
    for order in range(ORDER, 0, -1):
        hashes, first_idx, inverse_idx = np.unique(
            segments.splitmix64_mix(ngrams), return_index=True, return_inverse=True
        )
        contexts = np.unique(
            segments.splitmix64_mix(_ngram_context(ngrams[first_idx], order)),
            return_inverse=True,
        )
        levels.insert(0, (hashes, *contexts, inverse_idx))
        ngrams = ngrams[first_idx] >> _SYMBOL_SHIFT
    for model in models:
        probs = np.float64(1 / N_SYMBOLS)
        for discounted_probs, backoffs, level in zip(
            model.shares, model.backoffs, levels
        ):
            hashes, contexts, context_idx, inverse_idx = level
            probs = (
                discounted_probs.get(hashes, 0)
                + backoffs.get(contexts, 1)[context_idx] * probs
            )
            probs = probs[inverse_idx]
        yield probs


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per symbol as a (texts, models) matrix, and each text's symbol count."""
    ngrams, offsets = extract_character_ngrams(texts)
    ngram_idx, unique_ngrams = pd.factorize(ngrams, size_hint=2**16)
    bits = np.zeros((len(texts), len(models)))
    for model_idx, probs in enumerate(iter_ngram_probabilities(models, unique_ngrams)):
        surprisals = (-np.log2(probs)).take(ngram_idx)
        bits[:, model_idx] = segments.reduce_segments(surprisals, offsets, np.float64)
    lengths = np.diff(offsets)
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _ngram_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(N_SYMBOLS ** (order - 1) - 1)


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol, using 0 (space) for all but letters and combining marks."""
    lowered, _ = to_code_points(pc.utf8_lower(all_unicode_characters()))
    symbols = np.where(lowered < N_SYMBOLS, lowered, 0xD800 + lowered % 0x800).astype(
        "<u2"
    )
    is_word_char = character_classes() == LETTER
    is_word_char[
        [p for p in range(N_SYMBOLS) if unicodedata.category(chr(p))[0] == "M"]
    ] = True
    return symbols * is_word_char
