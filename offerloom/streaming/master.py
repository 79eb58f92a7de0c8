"""Streaming jobs that update the master table. Other jobs may write to it between micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from offerloom.functions.codes import is_pending
from offerloom.operators import master as merging
from offerloom.operators.keyed import first_per_key, lookup
from offerloom.operators.pages import extract_page_codes
from offerloom.operators.responses import (
    CURSOR,
    ITEM_ORDER,
    extract_listings,
    filter_by_search,
    parse_responses,
)
from offerloom.plans.master_steps import open_master
from offerloom.schemas import LISTING_COLUMNS
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import PAGES, RESPONSES
from offerloom.streaming.runner import MAX_FILES_PER_TRIGGER, run_stream

AUTOSAVE = "autosave_ingest_stream"
ENRICH = "enrich_codes_stream"


def autosave_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_save: int = MAX_FILES_PER_TRIGGER,
    poll_interval: str | None = None,
) -> DataFrame:
    """Ingest listings from cursor searches into the master as responses arrive.

    Saves after every ``files_per_save`` files (by default every 500 responses, if the crawler
    writes one per file) and once more for the remainder. Each URL keeps the row with the lowest
    ``response_id``, even if it arrives out of order. Returns the saved master, with
    ``response_id`` populated for the rows added by this stream.
    """
    folder = CrawlFolder(spark, output_dir)
    master = open_master(folder, data_dir, clustered=True)
    added_by_stream = col("added_by") == AUTOSAVE

    def write_batch(batch_df: DataFrame) -> None:
        # Do not overwrite rows that another job has since enriched with codes or refreshed.
        is_replaceable = added_by_stream & coalesce("coded_by", "updated_by").isNull()
        source_order = when(is_replaceable, struct(*ITEM_ORDER)).alias("source")
        existing_rows = materialize(
            master.read_matching(batch_df).select("url", "row_id", source_order)
        )
        is_earlier = struct(*ITEM_ORDER) < col("source")
        replacements = lookup(batch_df, existing_rows.dropna(), ["url"]).filter(
            is_earlier
        )
        if not replacements.isEmpty():
            master.upsert(merging.deduplicate_candidates(replacements, ITEM_ORDER))
        new_rows = merging.filter_new_urls(
            merging.deduplicate_candidates(batch_df, ITEM_ORDER), existing_rows
        )
        master.append(
            merging.assign_row_ids(new_rows, ITEM_ORDER, master.highest("row_id"))
        )

    responses = filter_by_search(
        RESPONSES.read_stream(spark, data_dir, files_per_save), mode=CURSOR
    )
    listings = extract_listings(parse_responses(responses)).select(
        *LISTING_COLUMNS,
        *ITEM_ORDER,
        "query_key",
        "page_no",
        lit(AUTOSAVE).alias("added_by")
    )
    run_stream(listings, write_batch, folder, AUTOSAVE, [master], poll_interval)
    source_id = when(added_by_stream, col("response_id"))
    return master.read().select(*LISTING_COLUMNS, source_id.alias("response_id"))


def enrich_codes_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_save: int = MAX_FILES_PER_TRIGGER,
    poll_interval: str | None = None,
) -> DataFrame:
    """Enrich pending listings with product codes as their pages arrive.

    Codes come from the fetched page with the lowest ``page_id``, even if it arrives out of order.
    Returns the saved master, with ``page_id`` populated for the rows enriched by this stream.
    """
    folder = CrawlFolder(spark, output_dir)
    master = open_master(folder, data_dir, clustered=True)
    enriched_by_stream = col("coded_by") == ENRICH

    def write_batch(batch_df: DataFrame) -> None:
        first_page_codes = first_per_key(batch_df, ["url"], ["page_id"])
        should_update = is_pending() | (col("update.page_id") < col("page_id"))
        eligible_rows = master.read_matching(batch_df).filter(
            is_pending() | enriched_by_stream
        )
        enriched_rows = merging.get_updated_rows(
            eligible_rows, first_page_codes, where=should_update
        )
        master.upsert(enriched_rows.withColumn("coded_by", lit(ENRICH)))

    codes = extract_page_codes(PAGES.read_stream(spark, data_dir, files_per_save)).drop(
        "fetched_at"
    )
    run_stream(codes, write_batch, folder, ENRICH, [master], poll_interval)
    source_id = when(enriched_by_stream, col("page_id"))
    return master.read().select(*LISTING_COLUMNS, source_id.alias("page_id"))
