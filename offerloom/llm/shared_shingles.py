"""Find the shingles each text shares with other texts, using exact document frequencies.

Shuffling one row per shingle would cost far more than counting them, so shingles are packed into
binary values. Texts are stored in *chunks* and the hash space is partitioned into *shards*, both of
bounded size. Each chunk emits one row of distinct shingles per shard, and receives the global
counts of those that occur in at least two texts. Even a shingle present in every text is therefore
shuffled only once per chunk.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, spark_partition_id
from pyspark.sql.types import StructType

from offerloom.llm import segments
from offerloom.llm.shingles import build_shingle_sets
from offerloom.sources.scratch import materialize

# Approximate number of shingles held in memory at once. A text is never split across chunks.
SHINGLES_PER_CHUNK = 2**20
SHINGLES_PER_SHARD = 2**21

_COUNTS = "chunk long, shingles binary, counts binary"


class SharedShingles(NamedTuple):
    """Shared shingles for a batch of texts, sorted per text by ascending frequency, then hash."""

    tokens: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def store_shingles(df: DataFrame, n_words: int, share: float = 1.0) -> DataFrame:
    """Materialize ``df``, replacing ``text`` with the ``size`` of its shingle set.

    Shingles in the lowest ``share`` of the hash space are kept for
    :func:`with_shared_shingle_fields`, and ``n_stored`` holds their count.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_load = 0
        for batch in batches:
            sizes, shingle_lists = build_shingle_sets(
                batch["text"], n_words, share
            ).flatten()
            shingles, offsets = segments.from_lists(shingle_lists)
            # Add a per-row overhead; otherwise texts without shingles would never fill a chunk.
            cumulative_loads = total_load + offsets + 8 * np.arange(len(offsets))
            total_load = cumulative_loads[-1]
            yield _with_columns(
                batch.drop_columns("text"),
                size=sizes,
                chunk=pa.array(cumulative_loads[:-1] // SHINGLES_PER_CHUNK),
                n_stored=pa.array(np.diff(offsets)),
                shingles=_pack_segments(shingles, offsets),
            )

    schema = _extend_schema(
        df.drop("text"), "size long, chunk long, n_stored long, shingles binary"
    )
    chunk_id = shiftleft(spark_partition_id().cast("long"), 32) + col("chunk")
    return materialize(
        df.mapInArrow(shingle_batches, schema).withColumn("chunk", chunk_id)
    )


def with_shared_shingle_fields(
    sets: DataFrame,
    compute_fields: Callable[[pa.Table, SharedShingles], dict[str, pa.Array]],
    fields_ddl: str,
) -> DataFrame:
    """Add the ``fields_ddl`` columns, which ``compute_fields`` derives from the shared shingles."""
    n_shingles = sets.agg(F.sum("n_stored")).first()[0] or 0
    n_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, n_shingles // SHINGLES_PER_SHARD + 1)
    totals_df = (
        sets.select("chunk", "shingles")
        .mapInArrow(
            partial(_shard_shingle_counts, n_shards=n_shards), f"{_COUNTS}, shard long"
        )
        .groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _COUNTS)
    )

    def enrich_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        new_columns = compute_fields(chunk, _lookup_shared_shingles(chunk, totals))
        return _with_columns(chunk.drop_columns(internal_cols), **new_columns)

    internal_cols = ["chunk", "n_stored", "shingles"]
    cogrouped = sets.groupBy("chunk").cogroup(totals_df.groupBy("chunk"))
    return cogrouped.applyInArrow(
        enrich_chunk, _extend_schema(sets.drop(*internal_cols), fields_ddl)
    )


def _shard_shingle_counts(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct shingles and their partial document counts for each chunk and shard."""
    for chunk_id, parts in groupby(_iter_chunk_shingles(batches), itemgetter(0)):
        # Shard on the low bytes, which stay uniformly distributed whatever share of hashes is kept.
        swapped = (
            np.concatenate([shingles for _, shingles in parts])
            .byteswap()
            .view(np.uint64)
        )
        distinct, counts = np.unique(swapped, return_counts=True)
        shard_starts = np.arange(n_shards, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_shards
        )
        offsets = np.append(distinct.searchsorted(shard_starts), len(distinct))
        columns = {
            "chunk": np.full(n_shards, chunk_id),
            "shingles": _pack_segments(distinct.byteswap(), offsets),
            "counts": _pack_segments(counts.astype(np.int32), offsets),
            "shard": np.arange(n_shards),
        }
        yield pa.record_batch(columns).filter(np.diff(offsets) > 0)


def _iter_chunk_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        chunk_ids = batch["chunk"].to_numpy()
        shingles, offsets = _unpack_segments(batch["shingles"])
        for start, end in pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        ):
            yield chunk_ids[start], shingles[offsets[start] : offsets[end]]


def _aggregate_shard_counts(shard: pa.Table) -> pa.Table:
    """Sum a shard's partial counts and return each chunk's shared shingles with their totals."""
    shingles, offsets = _unpack_segments(shard["shingles"].combine_chunks())
    counts, _ = _unpack_segments(shard["counts"].combine_chunks(), np.int32)
    sorted_shingles = np.sort(shingles)
    duplicates = pd.unique(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    )
    group_ids = pd.Index(duplicates).get_indexer(shingles)
    totals = counts.astype(np.int64)
    duplicate_idx = np.flatnonzero(group_ids >= 0)
    totals[duplicate_idx] = np.bincount(
        group_ids[duplicate_idx], counts[duplicate_idx]
    ).take(group_ids[duplicate_idx])
    shared_idx = np.flatnonzero(totals > 1)
    offsets = shared_idx.searchsorted(offsets)
    columns = {
        "chunk": shard["chunk"],
        "shingles": _pack_segments(shingles.take(shared_idx), offsets),
        "counts": _pack_segments(totals.take(shared_idx), offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _lookup_shared_shingles(chunk: pa.Table, totals: pa.Table) -> SharedShingles:
    tokens, counts = (
        _unpack_segments(totals[name].combine_chunks())[0]
        for name in ("shingles", "counts")
    )
    # Deduplicate: a chunk read by multiple tasks may receive the same total more than once.
    tokens, first_idx = np.unique(tokens, return_index=True)
    order = np.argsort(counts[first_idx], kind="stable")
    tokens = tokens[order]
    counts = counts[first_idx[order]]

    shingles, offsets = _unpack_segments(chunk["shingles"].combine_chunks())
    ranks = pd.Index(tokens).get_indexer(shingles)
    shared_idx = np.flatnonzero(ranks >= 0)
    ranks, _, offsets = segments.count_values(
        ranks[shared_idx], shared_idx.searchsorted(offsets)
    )
    return SharedShingles(tokens[ranks], counts[ranks], offsets)


def _pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value to avoid per-element overhead in Spark."""
    return segments.to_binaries(values, offsets * values.itemsize)


def _unpack_segments(
    packed: pa.Array, dtype: type = np.int64
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = segments.from_strings(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _with_columns(
    table: pa.Table | pa.RecordBatch, **columns: pa.Array
) -> pa.Table | pa.RecordBatch:
    for name, values in columns.items():
        table = table.append_column(name, values)
    return table


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(fields_ddl).fields)
