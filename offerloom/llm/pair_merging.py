"""Byte-pair encoding (BPE): repeatedly merge the lowest-rank adjacent pair, leftmost on ties.

Cache lookups and merges are vectorized over a batch of pieces. Only long pieces are converted to
Python objects.
"""

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.llm import segments

# Maximum piece length in bytes for vectorized merging, and approximate cache capacity in pieces.
SHORT_PIECE, CACHED_PIECES = 32, 2**18

_NO_ID, _NO_PAIR = -1, 2**31 - 1
# Most pieces have at most this many bytes, and are bucketed separately to reduce padding.
_USUAL_PIECE = 12
# The cache budgets _IDS_PER_PIECE ids per piece, and its hash table has 2**_SLOT_BITS slots.
_IDS_PER_PIECE, _SLOT_BITS = 8, 20
# A cache key stores a piece shorter than this in full, with its length in the last byte.
# Row n of _KEY_MASKS keeps the first n bytes.
_KEY_BYTES = 16
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.int64)


class MergeResult(NamedTuple):
    """Token ids for a batch. Piece ``i`` maps to ``ids[starts[i] : starts[i] + counts[i]]``."""

    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class PairMerger:
    """Applies a vocabulary's BPE merge rules, caching the results for recently seen pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        # Each slot holds the two halves of a key, and the start and count of its cached ids.
        self._slots = np.zeros((2**_SLOT_BITS, 4), np.int64)
        self._cached_ids = np.empty(0, np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._pair_ranks = np.array([*merges.values(), _NO_PAIR])
        self._byte_pair_ranks = self._rank(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )
        tokens = pa.array(
            [token for token in ranks if len(token) <= SHORT_PIECE], pa.binary()
        )
        self._unmergeable_tokens = tokens.filter(
            self._merge_side_by_side(tokens).counts > 1
        )

    def merge(self, pieces: pa.Array) -> MergeResult:
        """Return the token ids of each piece. A piece in the vocabulary maps to a single token."""
        if len(self._cached_ids) > CACHED_PIECES * _IDS_PER_PIECE:
            self._slots.fill(0)
            self._cached_ids = self._cached_ids[:0]
        data, offsets = segments.from_strings(pieces)
        keys, slots = _compute_cache_keys_and_slots(data, offsets)
        key_prefixes, key_suffixes, starts, counts = (
            entries := self._slots.take(slots, axis=0)
        ).T
        misses = np.flatnonzero(
            (key_prefixes != keys[:, 0]) | (key_suffixes != keys[:, 1])
        )

        dict_encoded = pieces.take(misses).dictionary_encode()
        merged = self._merge_distinct(dict_encoded.dictionary)
        dict_indices = dict_encoded.indices.to_numpy()
        key_prefixes[misses], key_suffixes[misses] = keys.take(misses, axis=0).T
        starts[misses] = merged.starts.take(dict_indices) + len(self._cached_ids)
        counts[misses] = merged.counts.take(dict_indices)
        self._cached_ids = np.concatenate([self._cached_ids, merged.ids])
        cacheable = misses[offsets[misses + 1] - offsets[misses] < _KEY_BYTES]
        # Write each entry as a single value, so that a slot collision cannot mix two entries' fields.
        self._slots.view("V32").put(
            slots[cacheable], entries.view("V32").take(cacheable)
        )
        return MergeResult(self._cached_ids, starts, counts)

    def _merge_distinct(self, pieces: pa.Array) -> MergeResult:
        is_long = pc.binary_length(pieces).to_numpy() > SHORT_PIECE
        needs_fallback = is_long | np.asarray(
            pc.is_in(pieces, self._unmergeable_tokens)
        )
        vectorized = self._merge_side_by_side(pieces.filter(~needs_fallback))
        fallback_ids = [
            [self._ranks[piece]] if piece in self._ranks else self._merge_long(piece)
            for piece in pieces.filter(needs_fallback).to_pylist()
        ]
        ids, offsets = segments.from_lists(pa.array(fallback_ids, pa.list_(pa.int32())))
        starts, counts = np.empty((2, len(pieces)), np.int64)
        starts[~needs_fallback], counts[~needs_fallback] = (
            vectorized.starts,
            vectorized.counts,
        )
        starts[needs_fallback], counts[needs_fallback] = len(vectorized.ids) + offsets[
            :-1
        ], np.diff(offsets)
        return MergeResult(np.concatenate([vectorized.ids, ids]), starts, counts)

    def _merge_side_by_side(self, pieces: pa.Array) -> MergeResult:
        """Bucket pieces by length and merge each bucket as a matrix with one column per piece."""
        data, offsets = segments.from_strings(pieces)
        lengths = np.diff(offsets)
        starts, counts = np.empty((2, len(pieces)), np.int64)
        merged_ids = np.empty(0, np.int32)
        for bucket in map(
            np.flatnonzero, (lengths <= _USUAL_PIECE, lengths > _USUAL_PIECE)
        ):
            positions = np.arange(lengths[bucket].max(initial=1))[:, None]
            byte_matrix = data.take(offsets[bucket] + positions, mode="clip")
            ids = self._merge_columns(byte_matrix, positions < lengths[bucket])
            counts[bucket] = (is_token := ids != _NO_ID).sum(axis=0, dtype=np.int32)
            starts[bucket] = (
                len(merged_ids) + segments.lengths_to_offsets(counts[bucket])[:-1]
            )
            merged_ids = np.append(merged_ids, ids.T.compress(is_token.T.ravel()))
        return MergeResult(merged_ids, starts, counts)

    def _merge_columns(
        self, byte_matrix: np.ndarray, valid_mask: np.ndarray
    ) -> np.ndarray:
        """Apply one merge per column on each pass, storing each id at its token's start position."""
        length, width = byte_matrix.shape
        # Each column's tokens form a doubly linked list, with a _NO_ID sentinel at each end.
        id_matrix = np.full((length + 2, width), _NO_ID, np.int32)
        np.copyto(id_matrix[1:-1], self._byte_ids.take(byte_matrix), where=valid_mask)
        cells = np.arange(id_matrix.size, dtype=np.int32)
        prev_cell = cells - width
        next_cell = cells + width
        # Pack each pair as (rank << 32 | start cell), so the minimum is the next pair to merge.
        ranks = np.full(id_matrix.shape, _NO_PAIR)
        byte_pairs = byte_matrix[:-1].astype(np.uint16) << 8 | byte_matrix[1:]
        np.copyto(
            ranks[1:-2], self._byte_pair_ranks.take(byte_pairs), where=valid_mask[1:]
        )
        ids = id_matrix.ravel()
        pairs = ranks.ravel() << 32 | cells
        while True:
            best_pairs = pairs.reshape(id_matrix.shape)[1:-1].min(axis=0)
            best_pairs = best_pairs.compress(best_pairs < _NO_PAIR << 32)
            if not len(best_pairs):
                return id_matrix[1:-1]
            current = best_pairs & 0xFFFFFFFF
            removed = next_cell.take(current).astype(np.int64)
            successor = next_cell.take(removed).astype(np.int64)
            ids[current], next_cell[current], prev_cell[successor] = (
                best_pairs >> 32,
                successor,
                current,
            )
            ids[removed], pairs[removed] = _NO_ID, _NO_PAIR << 32
            left = np.append(prev_cell.take(current), current)
            right = np.append(current, successor)
            pairs[left] = self._rank(ids.take(left), ids.take(right)) << 32 | left

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks.take(
            self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge using a min-heap over a linked list, in O(n log n) time for n bytes."""
        ranks, size = self._ranks, len(piece)
        # The token starting at byte i ends at ends[i], which is 0 once merged into its predecessor.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start > 0:
                    push_candidate(prev_starts[start], end)
                if end < size:
                    push_candidate(start, ends[end])
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _compute_cache_keys_and_slots(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's cache key (two int64s) and slot. Truncated keys never match full ones."""
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_windows[offsets[:-1]].view(np.int64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    key_prefixes, key_suffixes = keys.view(np.uint64).T
    hashes = key_prefixes * np.uint64(0x9E3779B97F4A7C15)
    hashes += key_suffixes * np.uint64(0xBF58476D1CE4E5B9)
    hashes >>= np.uint64(64 - _SLOT_BITS)
    return keys, hashes.view(np.int64)
