"""Skew-resistant helpers for ranking, filtering and joining rows by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from offerloom.sources.scratch import materialize, release

SortOrder = Sequence[Column | str]

# Maximum number of 64-bit words in a broadcast Bloom filter; enough for about 20 million keys.
MAX_FILTER_WORDS = 2_000_000


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, ranked from 1 in ``rank_column``.

    Spark also applies the rank limit map-side (``WindowGroupLimit``), so each task shuffles at most
    ``limit`` rows per key. Above the threshold for that optimization, a salted pass achieves the
    same reduction.
    """
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit > int(threshold):
        salted = rows.withColumn("_salt", spark_partition_id())
        rows = _filter_by_rank(
            salted, [*keys, "_salt"], order, limit, rank_column
        ).drop("_salt")
    return _filter_by_rank(rows, keys, order, limit, rank_column)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key by ``order``, with all columns. Null counts as one key value."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table.

    The join is null-safe. That comparison also forces a separate shuffle on each side, which
    adaptive query execution needs to split a hot key across tasks: a plain join to an aggregate
    reuses the aggregate's partitioning and is never split.

    Spark broadcasts a side that it estimates to be small, but estimates exploded rows at the size
    of their source. Use ``how="left"`` for those, so that only ``table`` can be broadcast.
    """
    aliases = {key: f"_looked_up_{key}" for key in on}
    join_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    if string_keys := _select_keys_to_hash(rows, on):
        join_conditions.insert(
            0,
            xxhash64(*string_keys) == xxhash64(*(aliases[key] for key in string_keys)),
        )
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, target_keys: DataFrame, on: str, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Keep rows whose ``on`` is in ``target_keys``, plus false positives, without shuffling ``rows``.

    Use this to prune rows that are expensive to parse or shuffle. The keys are broadcast as a Bloom
    filter of bounded size, so the false positive rate grows with the number of keys.
    """
    word_index = pmod(xxhash64(on), lit(max_words))
    one = lit(1).cast("bigint")
    bit_offsets = (F.hash(on, lit(seed)) for seed in range(4))
    bit_mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, offset) for offset in bit_offsets),
    )
    bloom_filter = target_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int, weight: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``limit`` rows and larger groups (``None`` if absent).

    Use this as a size check before collecting a group on a single task. It evaluates ``rows``
    eagerly. Pass ``weight`` to account for rows of uneven size.
    """
    group_size = F.sum(lit(1) if weight is None else weight).alias("size")
    large_group_keys = materialize(
        rows.groupBy(*keys).agg(group_size).filter(col("size") > limit).select(*keys)
    )
    if large_group_keys.isEmpty():
        release(large_group_keys)
        return rows, None
    return lookup(rows, large_group_keys, keys, "left_anti"), lookup(
        rows, large_group_keys, keys, "left_semi"
    )


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream expressions use it.

    The optimizer inlines a regular column's expression into every filter on it, repeating expensive
    work such as parsing. A generator acts as an optimization barrier.
    """
    return rows.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def window_by(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> WindowSpec:
    """Build an ordered window partitioned by ``keys``. The caller must keep partitions small."""
    string_keys = _select_keys_to_hash(rows, keys)
    return Window.partitionBy(
        *([xxhash64(*string_keys)] if string_keys else []), *keys
    ).orderBy(*order)


def _filter_by_rank(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank_column: str
) -> DataFrame:
    rank = row_number().over(window_by(rows, keys, order))
    return rows.withColumn(rank_column, rank).filter(col(rank_column) <= limit)


def _select_keys_to_hash(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the string keys, which sort faster when preceded by their hash.

    Spark speeds up sorts by comparing an eight-byte key prefix, which is identical for all URLs.
    """
    dtypes = dict(rows.dtypes)
    return [key for key in keys if dtypes.get(key) == "string"]
