"""End-to-end crawl jobs that load stored search responses and listing pages into the master.

Every job can be interrupted at any point and restarted with the same arguments.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit, when

from offerloom.functions.codes import is_pending
from offerloom.operators import planning
from offerloom.operators.keyed import lookup, prefilter_by_keys
from offerloom.operators.leads import (
    LEAD_COLUMNS,
    LEAD_MARGIN,
    TRUSTED_FEEDBACK_THRESHOLD,
    LeadRule,
    find_leads,
)
from offerloom.operators.master import deduplicate_candidates
from offerloom.operators.pricing import fair_prices
from offerloom.operators.responses import (
    CURSOR,
    ITEM_ORDER,
    KEYWORD,
    LOOKUP,
    PAGED,
    STORE,
    UPC,
    extract_listings,
    filter_by_search,
    parse_responses,
)
from offerloom.plans.master_steps import (
    add_listings,
    add_page_codes,
    prepare_new_rows,
    open_master,
    read_initial_master,
)
from offerloom.schemas import (
    CODE_COLUMNS,
    LISTING_COLUMNS,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.tables import PAGES, RESPONSES, SEARCH_TERMS

# Default cutoff time for the first of the two enrichment runs.
DEFAULT_STOP = datetime(2024, 4, 15)

# Columns retained for listings extracted from search responses.
_FOUND_COLUMNS = (*LISTING_COLUMNS, *ITEM_ORDER, "query_key", "page_no")


def keyword_crawl_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add listings from all keyword cursor searches to the master and enrich them with codes.

    The crawled rows are also saved, without codes, to the ``staging`` table. Returns the saved
    master; ``is_new`` flags the URLs added by this run.
    """
    folder = CrawlFolder(spark, output_dir)
    with folder.run("keyword_crawl") as run_id:
        master = open_master(folder, data_dir)
        listings = _extract_listings(
            filter_by_search(RESPONSES.read(spark, data_dir), KEYWORD, CURSOR)
        )
        staged = folder.publish("staging", deduplicate_candidates(listings, ITEM_ORDER))
        master.append(prepare_new_rows(master, staged, ITEM_ORDER, run_id))
        add_page_codes(master, PAGES.read(spark, data_dir), run_id)
    return master.read().select(
        *LISTING_COLUMNS, _is_processed_by_run("added_by", run_id).alias("is_new")
    )


def upc_topup_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    below: int = planning.TOP_UP_THRESHOLD,
) -> DataFrame:
    """Add listings for undersampled products, back up the master and enrich it with codes.

    The UPCs to top up are planned once and saved, so a restart processes the same set.
    Returns the saved master; ``is_new`` flags the URLs added by this run.
    """
    folder = CrawlFolder(spark, output_dir)
    with folder.run("upc_topup") as run_id:
        keys_table = folder.table(f"planned_keys/{run_id}", build_schema(upc=STRING))
        if not keys_table.exists():
            keys_table.replace(
                planning.build_collection_plan(
                    read_initial_master(folder, data_dir), below
                )
            )
        master = open_master(folder, data_dir)
        # The plan size is bounded by the last account's limit, so it is safe to broadcast, and
        # responses outside the plan are filtered out before parsing.
        planned_keys = broadcast(keys_table.read().toDF("query_key"))
        responses = filter_by_search(RESPONSES.read(spark, data_dir), UPC, CURSOR)
        add_listings(
            master,
            _extract_listings(responses.join(planned_keys, "query_key", "semi")),
            ITEM_ORDER,
            run_id,
        )
        folder.back_up_master()
        add_page_codes(master, PAGES.read(spark, data_dir), run_id)
    return master.read().select(
        *LISTING_COLUMNS, _is_processed_by_run("added_by", run_id).alias("is_new")
    )


def keyword_sample_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add listings from pages 1 to 99 of each requested keyword; return them with their codes."""
    return _run_sample_job(CrawlFolder(spark, output_dir), data_dir, KEYWORD)


def store_sample_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add listings from pages 1 to 100 of each requested store; return them with their codes."""
    return _run_sample_job(CrawlFolder(spark, output_dir), data_dir, STORE)


def upc_lookup_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = planning.LOOKUP_BATCH_SIZE,
) -> DataFrame:
    """Add listings from lookups of the master's UPCs, assigning each the UPC that was looked up.

    A URL returned by multiple lookups is assigned to the earliest batch. Returns the added rows.
    """
    folder = CrawlFolder(spark, output_dir)
    with folder.run("upc_lookup") as run_id:
        keys_table = folder.table(
            f"planned_keys/{run_id}", build_schema(upc=STRING, batch_no=LONG)
        )
        if not keys_table.exists():
            keys_table.replace(
                planning.build_upc_batches(
                    read_initial_master(folder, data_dir), batch_size
                )
            )
        master = open_master(folder, data_dir)
        responses = filter_by_search(RESPONSES.read(spark, data_dir), UPC, LOOKUP)
        planned_keys = keys_table.read().withColumnRenamed("upc", "query_key")
        listings = _extract_listings(
            prefilter_by_keys(responses, planned_keys, "query_key")
        )
        add_listings(
            master,
            lookup(listings, keys_table.read(), ["upc"]),
            ["batch_no", *ITEM_ORDER],
            run_id,
        )
    added_rows = (
        master.read()
        .filter(_is_processed_by_run("added_by", run_id))
        .select(*LISTING_COLUMNS)
    )
    return lookup(added_rows, keys_table.read(), ["upc"])


def enrich_codes_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fetched_before: datetime | None = None,
) -> DataFrame:
    """Extract each pending listing's UPC and EAN from its latest page; return the saved master.

    Listings without a fetched page stay pending, and the next run retries only those. If
    ``fetched_before`` is set, pages fetched at or after that time are left for a later run.
    """
    folder = CrawlFolder(spark, output_dir)
    with folder.run("enrich_codes") as run_id:
        _enrich_master(folder, data_dir, fetched_before, run_id)
    return folder.master.read().select(*LISTING_COLUMNS)


def resume_enrichment_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stopped_at: datetime = DEFAULT_STOP,
) -> DataFrame:
    """Add codes in two runs, before and after a cutoff, and report which resolved each listing.

    Both runs work like :func:`enrich_codes_job`; only saved state carries over to the second. The
    run names depend only on ``stopped_at``, so a restart can tell which listings each run resolved
    and skips the first run if it has already finished.
    Returns the initially pending listings, with ``settled_in_run`` null for those still pending.
    """
    folder = CrawlFolder(spark, output_dir)
    first_run, second_run = (
        f"enrich_{phase}_{stopped_at:%Y%m%d%H%M%S}" for phase in ("before", "after")
    )
    if not folder.n_finished_runs(first_run):
        with folder.run(first_run):
            _enrich_master(folder, data_dir, stopped_at, first_run)
    with folder.run(second_run):
        _enrich_master(folder, data_dir, None, second_run)
    resolved_in_run = when(_is_processed_by_run("coded_by", first_run), 1).when(
        _is_processed_by_run("coded_by", second_run), 2
    )
    return (
        folder.master.read()
        .filter(is_pending() | resolved_in_run.isNotNull())
        .select("url", *CODE_COLUMNS, resolved_in_run.alias("settled_in_run"))
    )


def crawl_to_leads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    margin: float = LEAD_MARGIN,
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD,
) -> DataFrame:
    """Ingest all responses and pages into the master, then save its price statistics and leads.

    Returns the leads; ``is_new`` and ``just_coded`` flag those added or enriched by this run.
    """
    folder = CrawlFolder(spark, output_dir)
    with folder.run("crawl_to_leads") as run_id:
        master = open_master(folder, data_dir)
        add_listings(
            master,
            _extract_listings(RESPONSES.read(spark, data_dir)),
            ITEM_ORDER,
            run_id,
        )
        add_page_codes(master, PAGES.read(spark, data_dir), run_id)
        listings = master.read().filter(isnotnull("url"))
        price_stats = folder.publish("fair_prices", fair_prices(listings))
        leads = find_leads(
            listings, price_stats, LeadRule(margin, min_feedback)
        ).select(
            *LEAD_COLUMNS,
            _is_processed_by_run("added_by", run_id).alias("is_new"),
            _is_processed_by_run("coded_by", run_id).alias("just_coded"),
        )
        return folder.publish("leads", leads)


def _extract_listings(responses: DataFrame) -> DataFrame:
    """Extract listings from responses: leniently for cursor searches, strictly for all others."""
    is_strict = col("search_mode") != CURSOR
    return extract_listings(parse_responses(responses), is_strict).select(
        *_FOUND_COLUMNS
    )


def _is_processed_by_run(step: str, run_id: str) -> Column:
    return col(step).eqNullSafe(run_id)


def _run_sample_job(folder: CrawlFolder, data_dir: str, kind: str) -> DataFrame:
    spark = folder.spark
    with folder.run(f"{kind}_sample") as run_id:
        master = open_master(folder, data_dir)
        terms = SEARCH_TERMS.read(spark, data_dir).filter(col("query_kind") == kind)
        responses = filter_by_search(
            RESPONSES.read(spark, data_dir), kind, PAGED
        ).filter(col("page_no").between(1, planning.LAST_PAGE[kind]))
        # There may be too many terms to broadcast, so the exact join runs on the parsed rows.
        listings = _extract_listings(prefilter_by_keys(responses, terms, "query_key"))
        matched_listings = lookup(
            listings, terms.select("query_key").distinct(), ["query_key"]
        )
        add_listings(master, matched_listings, ITEM_ORDER, run_id)
        folder.back_up_master()
        add_page_codes(master, PAGES.read(spark, data_dir), run_id)
    added_rows = master.read().filter(_is_processed_by_run("added_by", run_id))
    return added_rows.select(*LISTING_COLUMNS, "query_key", "page_no")


def _enrich_master(
    folder: CrawlFolder, data_dir: str, fetched_before: datetime | None, run_id: str
) -> None:
    pages = PAGES.read(folder.spark, data_dir)
    if fetched_before is not None:
        pages = pages.filter(
            col("fetched_at") < lit(fetched_before.isoformat()).cast(TIMESTAMP)
        )
    add_page_codes(open_master(folder, data_dir), pages, run_id)
