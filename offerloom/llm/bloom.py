"""Bloom filters over 64-bit hashes, built in shards so that no task holds a corpus-sized filter.

A dense partial filter per task would cost the task count times the filter size. Instead, each task
shuffles its raw hashes (eight bytes each) to the shard that owns them. Only the final filter is
collected to the driver. It is capped at ``max_bytes``, at the cost of a higher false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from offerloom.llm import segments
from offerloom.llm.columns import apply_in_batches, configure_session

MAX_FILTER_BYTES = 128 * 2**20
# Each hash sets five bits of one 64-bit word. Four hashes per word gives a 0.4% false positive rate.
BITS_SET, HASHES_PER_WORD = 5, 4
HASHES_PER_SHARD = 2**24


@dataclass(frozen=True)
class BloomFilter:
    """A sharded Bloom filter, broadcast as an array with one row of 64-bit words per shard."""

    shards: Broadcast

    def might_contain(self, hash_col: Column) -> Column:
        """Test the non-null ``hash_col`` for membership. False means definitely absent."""
        shards = self.shards

        def probe(batch: pa.Array) -> pa.Array:
            hashes = batch.to_numpy()
            n_shards, n_words = shards.value.shape
            word_indices, bitmasks = _slots(hashes, n_words)
            return pa.array(
                shards.value[hashes % n_shards, word_indices] & bitmasks == bitmasks
            )

        return apply_in_batches(probe, hash_col, "boolean")


def build_bloom_filter(
    df: DataFrame,
    hash_col: Column,
    repeated_only: bool = False,
    max_bytes: int = MAX_FILTER_BYTES,
) -> BloomFilter:
    """Build a Bloom filter over ``hash_col``. ``df`` is scanned twice and should be materialized.

    With ``repeated_only``, each shard checks its hashes against a filter of those already seen,
    and only possible duplicates are added to the result.
    """
    configure_session(df.sparkSession)
    sc = df.sparkSession.sparkContext
    n_hashes = df.count()
    n_shards = max(sc.defaultParallelism, -(-n_hashes // HASHES_PER_SHARD))
    n_seen_words = n_hashes // (n_shards * HASHES_PER_WORD) + 1
    n_words = max(1, min(n_seen_words, max_bytes // (8 * n_shards)))

    def group_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_hashes, counts = np.unique(batch[0].to_numpy(), return_counts=True)
            hashes = np.repeat(distinct_hashes, np.minimum(counts, 2))
            shard_ids, sizes = np.unique(hashes % n_shards, return_counts=True)
            hashes_by_shard = hashes[np.argsort(hashes % n_shards)]
            hash_lists = segments.to_lists(
                hashes_by_shard, segments.lengths_to_offsets(sizes)
            )
            yield pa.record_batch(
                {"shard": shard_ids.astype(np.int32), "hashes": hash_lists}
            )

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_filter = np.zeros(n_seen_words, np.int64)
        shard_filter = np.zeros(n_words, np.int64)
        shard_id = None
        for batch in batches:
            shard_id = batch["shard"][:1]
            hashes, counts = np.unique(
                batch["hashes"].flatten().to_numpy(), return_counts=True
            )
            if repeated_only:
                hashes = hashes[_test_and_set_bits(seen_filter, hashes) | (counts > 1)]
            _test_and_set_bits(shard_filter, hashes)
        if shard_id is not None:
            yield pa.record_batch(
                {"shard": shard_id, "words": [shard_filter.tobytes()]}
            )

    hashes_df = df.select(hash_col).mapInArrow(
        group_by_shard, "shard int, hashes array<long>"
    )
    shards_df = hashes_df.repartitionById(n_shards, "shard").mapInArrow(
        build_shard, "shard int, words binary"
    )
    shards = np.zeros((n_shards, n_words), np.int64)
    for shard_id, words in shards_df.collect():
        shards[shard_id] = np.frombuffer(words, np.int64)
    return BloomFilter(sc.broadcast(shards))


def _test_and_set_bits(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Set each hash's bits in place and return whether they were all set before this call."""
    word_indices, bitmasks = _slots(hashes, len(filter_words))
    already_set = filter_words[word_indices] & bitmasks == bitmasks
    np.bitwise_or.at(filter_words, word_indices, bitmasks)
    return already_set


def _slots(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index within its shard and its bitmask within that word."""
    word_hashes = segments.splitmix64_mix(hashes.view(np.uint64))
    bit_hashes = segments.splitmix64_mix(word_hashes).view(np.int64)
    bitmasks = np.bitwise_or.reduce(
        [1 << ((bit_hashes >> 6 * i) & 63) for i in range(BITS_SET)]
    )
    return word_hashes.view(np.int64) % n_words, bitmasks
