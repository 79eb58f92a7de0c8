"""Vectorized NumPy operations on batches of variable-length values (ragged arrays).

A batch is one flat array with ``offsets``: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
This matches Arrow's memory layout for strings and lists, so conversions need little copying.
"""

import numpy as np
import pyarrow as pa

# Mask n selects the first n bytes of a little-endian word.
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    values: np.ndarray,
    offsets: np.ndarray,
    dtype: type = np.int64,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Reduce each segment with ``combine`` (sum by default). Empty segments yield 0."""
    results = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    results[is_nonempty] = combine.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return results


def runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of True within each segment; return their starts, ends and per-segment offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def count_values(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, their counts, and new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    first_idx = np.flatnonzero(is_first)
    return (
        values[first_idx[:-1]],
        np.diff(first_idx),
        np.searchsorted(first_idx, offsets),
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each ``data[start:end]``, in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        block = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return splitmix64_mix(splitmix64_mix(block) + remaining_bytes.astype(np.uint64))

    hashes = hash_blocks(starts, ends - starts)
    multi_block_idx = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[multi_block_idx] - starts[multi_block_idx] - 1) // 8
    positions = np.repeat(starts[multi_block_idx], n_extra_blocks) + 8 * concat_ranges(
        1, n_extra_blocks
    )
    extra_hashes = hash_blocks(
        positions, np.repeat(ends[multi_block_idx], n_extra_blocks) - positions
    )
    hashes[multi_block_idx] += reduce_segments(
        extra_hashes, lengths_to_offsets(n_extra_blocks), np.uint64
    )
    return hashes


def from_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array, treating nulls as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    values, offsets = from_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
