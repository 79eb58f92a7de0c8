"""Streaming jobs over search calls: cursor state per search and daily quota usage."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, isnull, lit, to_date
from pyspark.sql.types import ArrayType

from offerloom.operators import responses
from offerloom.operators.cursor import search_states
from offerloom.operators.planning import DAILY_CALL_QUOTA
from offerloom.schemas import BOOLEAN, DOUBLE, INT, LONG, build_schema
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import RESPONSES
from offerloom.streaming.runner import MAX_FILES_PER_TRIGGER, run_stream

_CALLS = build_schema(
    response_id=LONG,
    search_id=LONG,
    page_no=INT,
    total_entries=LONG,
    prices=ArrayType(DOUBLE),
)
_STATES = build_schema(search_id=LONG, min_price=DOUBLE, n_calls=LONG, is_done=BOOLEAN)


def cursor_state_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_save: int = MAX_FILES_PER_TRIGGER,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain ``search_states``: minimum price, call count and completion flag per cursor search.

    A late-arriving page affects the cursor for all subsequent pages, so the prices of every call
    are stored in ``cursor_calls`` and the searches affected by a batch are recomputed from them.
    """
    folder = CrawlFolder(spark, output_dir)
    calls_table = folder.table("cursor_calls", _CALLS, found_by="search_id")
    states_table = folder.table("search_states", _STATES, key=["search_id"])

    def write_batch(batch_df: DataFrame) -> None:
        calls_table.append(responses.deduplicate_responses(batch_df))
        affected_calls = responses.deduplicate_responses(
            calls_table.read_matching(batch_df)
        )
        states_table.upsert(search_states(materialize(affected_calls)))

    stream_df = responses.cursor_calls(
        RESPONSES.read_stream(spark, data_dir, files_per_save)
    )
    run_stream(
        stream_df,
        write_batch,
        folder,
        "cursor_state_stream",
        [calls_table, states_table],
        poll_interval,
    )
    return states_table.read()


def quota_usage_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_save: int = MAX_FILES_PER_TRIGGER,
    poll_interval: str | None = None,
    allowance: int = DAILY_CALL_QUOTA,
) -> DataFrame:
    """Maintain ``quota_usage``: daily call counts per account, compared with the quota.

    Spark's state store holds the counts and previously seen IDs; only updated days are written.
    """
    calls = RESPONSES.read_stream(spark, data_dir, files_per_save).select(
        "response_id", "account_no", "captured_at", isnull("body").alias("unanswered")
    )
    n_calls = count("*")
    usage = (
        _deduplicate_within_batches(calls)
        .dropDuplicates(["response_id"])
        .groupBy("account_no", to_date("captured_at").alias("call_date"))
        .agg(
            n_calls.alias("n_calls"),
            count_if("unanswered").alias("n_unanswered"),
            F.max("captured_at").alias("last_call_at"),
            greatest(allowance - n_calls, lit(0)).alias("calls_left"),
            (n_calls > allowance).alias("over_quota"),
        )
    )
    folder = CrawlFolder(spark, output_dir)
    usage_table = folder.table(
        "quota_usage", usage.schema, key=["account_no", "call_date"]
    )
    run_stream(
        usage,
        usage_table.upsert,
        folder,
        "quota_usage_stream",
        [usage_table],
        poll_interval,
        "update",
    )
    return usage_table.read()


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side step, so a heavily duplicated row would cause skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
