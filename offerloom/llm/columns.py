"""Helpers for adding Arrow UDF columns to DataFrames with arbitrary schemas."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import offerloom
from offerloom.operators.keyed import with_column_evaluated_once
from offerloom.session import RUNTIME_SETTINGS, apply_defaults

BATCH_SETTINGS = {
    # Intermediate arrays take roughly a dozen times the batch size. Oversized texts get their own batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # The Parquet reader batches by row count, not bytes, and each row here is a whole document.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def configure_session(spark: SparkSession) -> None:
    """Limit batch sizes and, in local mode, add this package to the workers' ``PYTHONPATH``."""
    apply_defaults(spark, RUNTIME_SETTINGS | BATCH_SETTINGS)
    sc = spark.sparkContext
    root = str(Path(offerloom.__file__).resolve().parents[1])
    paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array], input_col: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to batches of ``input_col`` as an Arrow UDF returning ``return_type``."""

    def compute_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    return arrow_udf(compute_batch, return_type)(input_col)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields, replacing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = with_column_evaluated_once(df, temp_col, struct)
    fields = {
        field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
