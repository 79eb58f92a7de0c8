"""Crawl planning: work queues, lookup batches and API call schedules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.operators import planning
from offerloom.operators.pricing import MIN_SAMPLE_SIZE
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.files import Location
from offerloom.sources.saved_table import FULL, next_save
from offerloom.sources.tables import (
    PAGES,
    RESPONSES,
    SCRAPE_RESULTS,
    SEARCH_TERMS,
    read_listings,
    read_master,
)


def collection_plan_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    below: int = planning.TOP_UP_THRESHOLD,
    account_limits: Sequence[int] = planning.ACCOUNT_LIMITS,
) -> DataFrame:
    """Queue the UPCs with fewer than ``below`` listings and assign them to accounts.

    ``account_limits`` holds the last queue position for each account; the remaining UPCs are
    deferred to a later plan. Writes the plan to ``work_lists``, partitioned by account.
    """
    plan = planning.build_collection_plan(
        read_master(spark, data_dir), below, account_limits
    )
    folder = CrawlFolder(spark, output_dir).location / "work_lists"
    return _save_lists(plan, folder, ["account_no"], "queue_no")


def call_schedule_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = planning.RESULTS_PER_PAGE,
    allowance: int = planning.DAILY_CALL_QUOTA,
    n_accounts: int = len(planning.ACCOUNT_LIMITS),
) -> DataFrame:
    """Schedule the remaining keyword and store search calls across days and accounts.

    A search's page count comes from its latest reported total, and is 1 if there is no total.
    Writes the schedule to ``call_schedule``, partitioned by day and account.
    """
    terms = SEARCH_TERMS.read(spark, data_dir)
    responses = RESPONSES.read(spark, data_dir)
    plan = planning.call_schedule(terms, responses, page_size, allowance, n_accounts)
    folder = CrawlFolder(spark, output_dir).location / "call_schedule"
    return _save_lists(plan, folder, ["day_no", "account_no"], "call_no")


def upc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the master's ``upc`` values by row count, including sentinel values."""
    return planning.rank_by_count(
        planning.upc_counts(read_master(spark, data_dir)), "rank_no"
    )


def low_sample_upcs(
    spark: SparkSession, data_dir: str, below: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return the UPCs with too few listings for a reliable price, and how many more each needs."""
    low_sample_df = planning.find_low_sample_upcs(read_master(spark, data_dir), below)
    return low_sample_df.withColumn("n_missing", below - col("n_listings"))


def upc_batches(
    spark: SparkSession, data_dir: str, batch_size: int = planning.LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Split the master's distinct UPCs into lookup batches, in insertion order."""
    return planning.build_upc_batches(read_master(spark, data_dir), batch_size)


def stale_upcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue UPCs by staleness: never queried first, then least recently queried."""
    return planning.stale_upcs(
        read_master(spark, data_dir), RESPONSES.read(spark, data_dir)
    )


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs that have no codes in the master yet, whether or not their page was fetched."""
    return planning.pending_urls(read_listings(spark, data_dir))


def scrape_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the listing pages that still need to be fetched, with their failed attempt counts."""
    pages = PAGES.read(spark, data_dir)
    scrape_results = SCRAPE_RESULTS.read(spark, data_dir)
    return planning.scrape_queue(read_listings(spark, data_dir), pages, scrape_results)


def page_request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate all keyword and store page requests, flagging those already answered."""
    terms = SEARCH_TERMS.read(spark, data_dir)
    return planning.build_request_grid(terms, RESPONSES.read(spark, data_dir))


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new URLs per call by search key, attributing each URL to the first key to find it."""
    return planning.search_yield(
        RESPONSES.read(spark, data_dir), read_master(spark, data_dir)
    )


def keyword_suggestions(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Suggest unsearched title words, ranked by the number of low-sample products they match."""
    terms = SEARCH_TERMS.read(spark, data_dir)
    return planning.keyword_suggestions(read_master(spark, data_dir), terms, count)


def _save_lists(
    plan: DataFrame, folder: Location, partition_cols: list[str], sort_col: str
) -> DataFrame:
    """Write ``plan`` partitioned by ``partition_cols`` in a single commit, and read it back."""
    with next_save(folder, FULL) as version:
        sorted_plan = plan.sortWithinPartitions(*partition_cols, sort_col)
        sorted_plan.write.partitionBy(*partition_cols).parquet(version.location.path)
    return folder.spark.read.schema(plan.schema).parquet(version.location.path)
