"""Helpers for running streaming queries that write micro-batches to a crawl folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, isnull, lit

from offerloom.operators.keyed import SortOrder, first_per_key, union_all
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.saved_table import VersionedTable
from offerloom.sources.scratch import materialize, scratch_scope

MAX_FILES_PER_TRIGGER = 500


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    folder: CrawlFolder,
    name: str,
    tables: list[VersionedTable],
    poll_interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Write each micro-batch to ``tables`` using ``write_batch`` until the stream terminates.

    The checkpoint is stored in ``folder`` under ``name``. The last batch may be replayed after a
    restart, so ``write_batch`` must be idempotent. It receives the batch as a scratch table, which
    is parsed once, has a known size and uses adaptive query execution like any batch job.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        for table in tables:
            table.refresh()
        with scratch_scope():
            write_batch(materialize(batch_df, folder.spark))
        for table in tables:
            table.compact_if_fragmented()

    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (folder.location / "progress" / name).path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_rows_to_upsert(
    incoming_df: DataFrame, existing_df: DataFrame, key: list[str], order: SortOrder
) -> DataFrame:
    """Return the first incoming row per key by ``order``, unless an existing row precedes or ties it."""
    candidates = union_all([existing_df.withColumn("_saved", lit(True)), incoming_df])
    first_rows = first_per_key(candidates, key, [*order, asc_nulls_last("_saved")])
    return first_rows.filter(isnull("_saved")).select(*incoming_df.columns)
