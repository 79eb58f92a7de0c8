"""Ingest a stored crawl in fixed-size batches of responses, recording each batch in a journal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lit

from offerloom.operators.keyed import lookup
from offerloom.operators.master import deduplicate_candidates, filter_new_urls
from offerloom.operators.ordered import (
    number_rows,
    running_sum,
    with_running_aggregates,
)
from offerloom.operators.responses import (
    CURSOR,
    ITEM_ORDER,
    extract_listings,
    filter_by_search,
    deduplicate_responses,
    parse_responses,
)
from offerloom.plans.master_steps import prepare_new_rows, open_master
from offerloom.schemas import LISTING_COLUMNS, LONG, build_schema
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.scratch import materialize, scratch_scope
from offerloom.sources.tables import RESPONSES

RESPONSES_PER_SAVE = 500
# If the backlog has more batches than this, consecutive batches are combined in each write.
MAX_WRITES = 16

_JOB = "autosave_journal"
_JOURNAL = build_schema(
    save_no=LONG,
    n_responses=LONG,
    last_response_id=LONG,
    n_rows=LONG,
    n_added=LONG,
    n_listings=LONG,
)


def autosave_journal_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    responses_per_save: int = RESPONSES_PER_SAVE,
    max_writes: int = MAX_WRITES,
) -> DataFrame:
    """Add listings from cursor searches in journaled batches of ``responses_per_save`` responses.

    Batches follow ``response_id`` order regardless of file layout. They are computed in one pass
    and written in order, with listings written before their ``journal`` entry. A restart or a
    later incremental run resumes after the last entry. Returns the journal.
    """
    folder = CrawlFolder(spark, output_dir)
    journal = folder.table("journal", _JOURNAL)
    with folder.run(_JOB), scratch_scope():
        master = open_master(folder, data_dir)
        n_committed, last_response_id = (
            journal.read().agg(count("*"), F.max("last_response_id")).first()
        )
        is_uncommitted = (
            lit(True)
            if last_response_id is None
            else col("response_id") > last_response_id
        )
        responses = filter_by_search(
            RESPONSES.read(spark, data_dir), mode=CURSOR
        ).filter(is_uncommitted)
        response_ids = responses.select("response_id").distinct()
        response_batches = number_rows(response_ids, "save_no", ["response_id"])
        save_no = n_committed + ceil(col("save_no") / responses_per_save)
        response_batches = response_batches.withColumn("save_no", save_no)
        parsed_responses = deduplicate_responses(parse_responses(responses)).join(
            response_batches, "response_id"
        )
        columns = (*LISTING_COLUMNS, *ITEM_ORDER, "query_key", "page_no", "save_no")
        listings = materialize(extract_listings(parsed_responses).select(*columns))

        # New rows are ordered by batch, so each write can skip most data pages of other batches.
        candidates = deduplicate_candidates(listings, ITEM_ORDER)
        new_rows = materialize(prepare_new_rows(master, candidates, ITEM_ORDER, _JOB))

        # Rows that an interrupted run wrote but never journaled still count as added by their batch.
        master_df = master.read()
        is_journaled = ~(col("added_by").eqNullSafe(_JOB) & is_uncommitted)
        n_stored, n_journaled = master_df.agg(
            count("*"), count_if(is_journaled)
        ).first()
        added_rows = new_rows
        if n_journaled < n_stored:
            added_rows = materialize(
                filter_new_urls(candidates, master_df.filter(is_journaled)).select(
                    "save_no"
                )
            )
        entries = materialize(
            _build_journal_entries(response_batches, listings, added_rows, n_journaled)
        )

        n_batches = entries.count()
        batches_per_write = max(1, -(-n_batches // max_writes))
        for first_batch in range(
            n_committed + 1, n_committed + n_batches + 1, batches_per_write
        ):
            in_batch_range = col("save_no").between(
                first_batch, first_batch + batches_per_write - 1
            )
            master.append(new_rows.filter(in_batch_range))
            journal.append(entries.filter(in_batch_range))
        journal.compact_if_fragmented()
    return journal.read()


def _build_journal_entries(
    responses: DataFrame, listings: DataFrame, added_rows: DataFrame, n_stored: int
) -> DataFrame:
    """Build one journal entry per batch. Each input DataFrame must have a ``save_no`` column."""
    entries = responses.groupBy("save_no").agg(
        count("*").alias("n_responses"), F.max("response_id").alias("last_response_id")
    )
    for count_column, df in (("n_rows", listings), ("n_added", added_rows)):
        counts = df.groupBy("save_no").agg(count("*").alias(count_column))
        entries = lookup(entries, counts, ["save_no"], "left").fillna({count_column: 0})
    entries = with_running_aggregates(
        entries, [], ["save_no"], n_earlier=running_sum("n_added")
    )
    return entries.withColumn(
        "n_listings", n_stored + col("n_earlier") + col("n_added")
    )
