"""Exact deduplication that shuffles only candidate duplicates.

The first pass hashes every text and builds a Bloom filter of possibly repeated digests. In the
second pass, rows not in the filter are guaranteed unique and skip the shuffle. The rest are
compared by full SHA-256 digest, so false positives cost time but do not affect the result.

Texts are compared byte for byte after ASCII lowercasing. Null is treated as empty, and all empty
texts are duplicates of each other. Texts are never truncated.
"""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    lit,
    lower,
    xxhash64,
)

from offerloom.llm import segments
from offerloom.llm.bloom import MAX_FILTER_BYTES, BloomFilter, build_bloom_filter
from offerloom.llm.columns import (
    apply_in_batches,
    configure_session,
    unique_column_name,
)
from offerloom.operators.keyed import lookup, top_per_key, with_column_evaluated_once
from offerloom.sources.scratch import materialize, release


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The largest id in each duplicate group is kept; a null id is kept only if the group has no other.
    Repeated rows are each counted and returned with the same result. Other columns are ignored.
    """
    digests_df, duplicate_filter = _build_digests_and_filter(
        docs, id_col, text_col, max_filter_bytes
    )
    is_candidate = duplicate_filter.might_contain(xxhash64("digest"))
    unique_df = digests_df.filter(~is_candidate).withColumns(
        {"keep_id": col("id"), "size": lit(1)}
    )
    candidates_df = digests_df.filter(is_candidate)
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("id").alias("keep_id"), count("*").alias("size")
    )
    return unique_df.unionByName(
        lookup(candidates_df, groups_df, ["digest"], "left")
    ).select(
        col("id").alias(id_col),
        "keep_id",
        col("size").alias("group_size"),
        equal_null("id", "keep_id").alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest id. Ties are broken arbitrarily."""
    digests_df, duplicate_filter = _build_digests_and_filter(
        docs, id_col, text_col, max_filter_bytes
    )
    release(digests_df)
    digest_col = unique_column_name(docs, "digest")
    rank_col = unique_column_name(docs, "rank")
    hashed_df = with_column_evaluated_once(docs, digest_col, text_digest(text_col))
    is_candidate = duplicate_filter.might_contain(xxhash64(digest_col))
    deduplicated_df = top_per_key(
        hashed_df.filter(is_candidate), [digest_col], [desc(id_col)], 1, rank_col
    )
    return (
        hashed_df.filter(~is_candidate)
        .union(deduplicated_df.drop(rank_col))
        .drop(digest_col)
    )


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the ASCII-lowercased text, treating null as empty."""
    return apply_in_batches(_sha256_batch, coalesce(text, lit("")), "binary")


def _sha256_batch(texts: pa.Array) -> pa.Array:
    data, offsets = segments.from_strings(pc.ascii_lower(texts))
    spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return pa.array(
        [hashlib.sha256(data[start:end]).digest() for start, end in spans], pa.binary()
    )


def _build_digests_and_filter(
    docs: DataFrame, id_col: str, text_col: str, max_filter_bytes: int
) -> tuple[DataFrame, BloomFilter]:
    """Materialize each row's ``id`` and ``digest``, and build a Bloom filter of repeated digests."""
    configure_session(docs.sparkSession)
    digests_df = materialize(
        docs.select(col(id_col).alias("id"), text_digest(text_col).alias("digest"))
    )
    digest_hash = xxhash64("digest")
    return digests_df, build_bloom_filter(
        digests_df, digest_hash, repeated_only=True, max_bytes=max_filter_bytes
    )
