"""Best-fit bin packing of documents into fixed-length training sequences, separating related ones.

A context window should not contain a text together with its duplicate or with another page from
the same site. Document pieces are hash-partitioned into shards of a fixed target size, which
distributes large sources and clusters evenly. Each shard holds thousands of pieces, so efficiency
is close to that of a global packing. A shard's largest source is packed first, since its pieces
each need a separate bin and existing bins would otherwise already be full. Beyond that, pieces are
packed in descending order of length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from offerloom.llm.columns import configure_session
from offerloom.operators.keyed import first_per_key, lookup
from offerloom.schemas import LONG, build_schema
from offerloom.sources.scratch import materialize

CAPACITY = 2048
PIECES_PER_SHARD = 4096

# Identical rows would hash to one shard, so they are salted in groups of at most this size.
_BUNDLE_SIZE = 64
_PACKING_SORT_KEYS = [
    ("n_tokens", "descending"),
    *((name, "ascending") for name in ("id", "token_start", "source", "cluster")),
]


class _Bin(NamedTuple):
    """An open bin. Bins sort by residual capacity."""

    residual: int
    number: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
    source_col: str | None = "source",
    cluster_col: str | None = "cluster_id",
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack all tokens into bins so that no two pieces in a bin share a source or duplicate cluster.

    Returns one row per piece: the document's id, ``token_start`` and ``n_tokens`` (its span in the
    document), ``bin_id`` and ``bin_offset`` (its bin assignment), ``source`` and ``cluster_id``.

    * Only documents longer than ``capacity`` are split, into full bins and one remainder.
    * A document with a null, zero or negative length yields a row with 0 tokens and a null bin.
    * A null source or cluster never conflicts; pass ``None`` to disable either constraint.
    * Every row is packed, including duplicates and rows with a null id. Other columns are ignored.
    * Ties go to the smaller id and the older bin. The result does not depend on the partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    configure_session(docs.sparkSession)
    null_string = lit(None).cast("string")
    doc_lengths = materialize(
        docs.select(
            col(id_col).alias("id"),
            greatest(col(length_col).cast("long"), lit(0)).alias("length"),
            (col(source_col) if source_col else null_string).alias("source"),
            (col(cluster_col) if cluster_col else null_string).alias("cluster"),
        )
    )
    n_pieces = doc_lengths.agg(
        F.sum(greatest(ceil(col("length") / capacity), lit(1)))
    ).first()[0]
    pieces = _assign_pieces_to_shards(
        doc_lengths, capacity, n_shards=(n_pieces or 0) // pieces_per_shard + 1
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_for_packing(shard)
        columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        bins, offsets = (
            pa.array(values, pa.int64())
            for values in zip(*pack_best_fit(*columns, capacity))
        )
        return shard.append_column("bin", bins).append_column("bin_offset", offsets)

    result_schema = StructType(
        pieces.schema.fields + build_schema(bin=LONG, bin_offset=LONG).fields
    )
    packed_df = pieces.groupBy("shard").applyInArrow(pack_shard, result_schema)
    return packed_df.select(
        col("id").alias(id_col),
        "token_start",
        "n_tokens",
        (shiftleft("shard", 32) + col("bin")).alias("bin_id"),
        "bin_offset",
        "source",
        col("cluster").alias("cluster_id"),
    )


def assemble_sequences(
    pieces: DataFrame,
    encoded: DataFrame,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
) -> DataFrame:
    """Fill the bins of :func:`pack_documents` with the ``token_ids`` of the ``encoded`` documents.

    Returns each ``bin_id`` with its unpadded ``token_ids``, and the ``doc_ids`` and ``bin_offsets``
    of its pieces, for building attention masks. Rows with the same id must have the same tokens.
    Documents are split before the join, so that no shuffled row is larger than a bin.
    """
    start = col("token_start")
    starts = sequence(
        lit(0), greatest(array_size("token_ids") - 1, lit(0)), lit(capacity)
    )
    spans = encoded.select(id_col, "token_ids", explode(starts).alias("token_start"))
    spans = spans.withColumn("token_ids", F.slice("token_ids", start + 1, capacity))
    join_keys = [id_col, "token_start"]
    joined_df = lookup(
        pieces.dropna(subset="bin_id"),
        first_per_key(spans, join_keys, [start]),
        join_keys,
        "left",
    )
    sorted_pieces = sort_array(collect_list(struct("bin_offset", id_col, "token_ids")))
    return joined_df.groupBy("bin_id").agg(
        flatten(sorted_pieces["token_ids"]).alias("token_ids"),
        sorted_pieces[id_col].alias("doc_ids"),
        sorted_pieces["bin_offset"].alias("bin_offsets"),
    )


def pack_best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int] | tuple[None, None]]:
    """Assign each piece, in order, to the best-fit compatible bin; return its bin and offset."""
    open_bins: list[_Bin] = []
    assignments, n_bins = [], 0
    for length, source_mask, cluster_mask in zip(
        lengths, _bits(sources), _bits(clusters)
    ):
        if length == 0:
            assignments.append((None, None))
            continue
        for i in range(bisect_left(open_bins, (length,)), len(open_bins)):
            target_bin = open_bins[i]
            if not (
                target_bin.sources & source_mask or target_bin.clusters & cluster_mask
            ):
                del open_bins[i]
                break
        else:
            target_bin = _Bin(capacity, n_bins)
            n_bins = n_bins + 1
        assignments.append((target_bin.number, capacity - target_bin.residual))
        if residual := target_bin.residual - length:
            bitmaps = (
                target_bin.sources | source_mask,
                target_bin.clusters | cluster_mask,
            )
            insort(open_bins, _Bin(residual, target_bin.number, *bitmaps))
    return assignments


def _sort_for_packing(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by(_PACKING_SORT_KEYS)
    sources = shard["source"].to_pylist()
    source_counts = Counter(source for source in sources if source is not None)
    largest_source = max(source_counts, key=source_counts.get, default=None)
    return shard.take(
        sorted(range(len(sources)), key=lambda i: sources[i] != largest_source)
    )


def _bits(groups: Sequence[Hashable]) -> list[int]:
    """Return each piece's group bitmask. Null and single-piece groups cannot conflict and get 0."""
    repeated_groups = [
        group for group, n in Counter(groups).items() if n > 1 and group is not None
    ]
    mask_by_group = {group: 1 << i for i, group in enumerate(repeated_groups)}
    return [mask_by_group.get(group, 0) for group in groups]


def _assign_pieces_to_shards(
    doc_lengths: DataFrame, capacity: int, n_shards: int
) -> DataFrame:
    count = col("count")
    length = col("length")
    zero = lit(0)
    salts = sequence(zero, count - 1, lit(_BUNDLE_SIZE))
    copy_numbers = sequence(lit(1), least(count - col("bundle"), lit(_BUNDLE_SIZE)))
    starts = sequence(zero, greatest(length - 1, zero), lit(capacity))
    shard_id = pmod(
        xxhash64(*doc_lengths.columns, "bundle", "token_start"), lit(n_shards)
    )
    n_tokens = least(length - col("token_start"), lit(capacity))
    return (
        doc_lengths.groupBy(*doc_lengths.columns)
        .count()
        .withColumn("bundle", explode(salts))
        .withColumn("copy", explode(copy_numbers))
        .withColumn("token_start", explode(starts))
        .withColumns({"shard": shard_id, "n_tokens": n_tokens})
        .select("shard", "id", "token_start", "n_tokens", "source", "cluster")
    )
