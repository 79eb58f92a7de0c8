"""Running aggregates and row numbers over ordered groups of any size.

A window function sorts each group in a single task, which fails for a skewed group with a third
of all rows, let alone for a global ordering. Here rows are range-partitioned by group keys *and*
sort order, which splits a large group into consecutive blocks. Windows are evaluated per block,
and the results are then combined with the aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from offerloom.operators.keyed import SortOrder, lookup, window_by
from offerloom.sources.scratch import materialize

_BLOCK = "_block"
_ENDS_GROUP = "_ends_group"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be combined."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column | str, Column | str], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum of the preceding values, defaulting to 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum of the preceding non-null values.

    For a struct that starts with the (ascending) sort columns, this is the nearest preceding row.
    """
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum of the preceding non-null values; sort descending to look ahead."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per entry in ``aggregates``, computed over preceding rows with the same ``keys``.

    ``order_by`` must be unique within a group. If ``keys`` is empty, all rows form one group.
    """
    if not keys:
        single_group_df = df.withColumn("_everything", lit(0))
        return with_running_aggregates(
            single_group_df, ["_everything"], order_by, **aggregates
        ).drop("_everything")

    n_blocks = _get_shuffle_partitions(df.sparkSession)
    block_window = window_by(df, [*keys, _BLOCK], order_by)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .withColumn(_BLOCK, spark_partition_id())
        .repartitionById(n_blocks, _BLOCK)
        .select(
            "*",
            lead(_BLOCK).over(block_window).isNull().alias(_ENDS_GROUP),
            *(
                agg.aggregate(agg.value).over(preceding_window).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )
    # Safe to broadcast: at most two rows per shuffle partition, regardless of data size.
    offsets_df = broadcast(_compute_block_offsets(blocks_df, keys, aggregates))
    return lookup(blocks_df, offsets_df, [_BLOCK, *keys], "left").select(
        *df.columns,
        *(
            agg.combine(f"_carried_{name}", name).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def number_rows(
    df: DataFrame, output_col: str, order_by: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers per group as the bigint column ``output_col``."""
    if not keys:
        return _number_rows_globally(df, output_col, order_by)
    numbered_df = with_running_aggregates(
        df, keys, order_by, **{output_col: running_sum(lit(1))}
    )
    return numbered_df.withColumn(output_col, col(output_col) + 1)


def _number_rows_globally(
    df: DataFrame, output_col: str, order_by: SortOrder
) -> DataFrame:
    """Number all rows with one shuffle: assign IDs per sorted block, then remove the ID gaps."""
    id_cols = {_BLOCK: spark_partition_id(), output_col: monotonically_increasing_id()}
    blocks_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    # One row per shuffle partition, regardless of data size.
    block_stats_df = blocks_df.groupBy(_BLOCK).agg(
        F.max(output_col).alias("last"), count("*").alias("size")
    )
    gap = col("last") - F.sum("size").over(Window.orderBy(_BLOCK))
    gaps_df = broadcast(block_stats_df.select(_BLOCK, gap.alias("_gap")))
    row_number = (col(output_col) - col("_gap")).alias(output_col)
    return blocks_df.join(gaps_df, _BLOCK).select(*df.columns, row_number)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _compute_block_offsets(
    blocks_df: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Aggregate the preceding blocks for each block's first and last group.

    Only these boundary groups can span multiple blocks.
    """
    group_total = struct(
        *keys,
        *(agg.combine(name, agg.value).alias(name) for name, agg in aggregates.items()),
    )
    boundary_groups_df = (
        blocks_df.filter(_ENDS_GROUP)
        .groupBy(_BLOCK)
        .agg(array(F.min(group_total), F.max(group_total)).alias("groups"))
        .select(_BLOCK, inline(array_distinct("groups")))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = (
        agg.aggregate(name).over(preceding_window).alias(f"_carried_{name}")
        for name, agg in aggregates.items()
    )
    return boundary_groups_df.select(_BLOCK, *keys, *offset_cols)
