"""Queries over the stored search responses. Duplicate deliveries of a response are counted once."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import responses
from offerloom.operators.cursor import (
    CURSOR_STEP,
    MAX_PRICE,
    START_PRICE,
    CursorRule,
    compute_price_cursors,
)
from offerloom.operators.responses import CALL_LIMIT, CURSOR, FULL_PAGE_SIZE, ITEM_ORDER
from offerloom.operators.search import PAGED_MIN_PRICE, apply_request_filters
from offerloom.schemas import LISTING_COLUMNS
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import RESPONSES


def response_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the responses into one row per item, keeping the raw field values."""
    return responses.explode_items(_read_parsed_responses(spark, data_dir))


def parse_items_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse items into listing rows, with sentinels for missing seller details and conditions."""
    return responses.extract_listings(_read_parsed_responses(spark, data_dir)).select(
        *ITEM_ORDER, *LISTING_COLUMNS
    )


def parse_items_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse items into listing rows, dropping those without a seller, feedback or condition."""
    listings = responses.extract_listings(
        _read_parsed_responses(spark, data_dir), strict=True
    )
    return listings.select(*ITEM_ORDER, *LISTING_COLUMNS)


def rejected_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the responses and items rejected by lenient parsing, with the rejection reason.

    They are also written to ``response_quarantine`` with their raw body or fields.
    """
    rejected = responses.get_rejected_items(RESPONSES.read(spark, data_dir))
    return (
        CrawlFolder(spark, output_dir)
        .publish("response_quarantine", rejected)
        .drop("raw")
    )


def more_pages(
    spark: SparkSession,
    data_dir: str,
    full_page: int = FULL_PAGE_SIZE,
    call_limit: int = CALL_LIMIT,
) -> DataFrame:
    """Flag the calls after which pagination continues: full pages within the call limit."""
    parsed = responses.parse_responses(RESPONSES.read(spark, data_dir))
    return responses.compute_paging_decisions(parsed, full_page, call_limit)


def price_cursor(
    spark: SparkSession,
    data_dir: str,
    start_price: float = START_PRICE,
    step: float = CURSOR_STEP,
) -> DataFrame:
    """Compute the minimum price of each cursor search before and after each of its calls."""
    calls = responses.cursor_calls(RESPONSES.read(spark, data_dir))
    rule = CursorRule(start_price, step=step)
    return compute_price_cursors(
        materialize(responses.deduplicate_responses(calls)), rule=rule
    )


def listing_filter(
    spark: SparkSession,
    data_dir: str,
    start_price: float = START_PRICE,
    max_price: float = MAX_PRICE,
    step: float = CURSOR_STEP,
    paged_min_price: float = PAGED_MIN_PRICE,
) -> DataFrame:
    """Filter items to fixed-price offers within the price range of their request."""
    offers = responses.with_offers(
        responses.parse_responses(RESPONSES.read(spark, data_dir))
    )
    offers = materialize(responses.deduplicate_responses(offers))
    calls = responses.get_response_prices(
        responses.filter_by_search(offers, mode=CURSOR)
    )
    cursors = compute_price_cursors(
        calls, rule=CursorRule(start_price, max_price, step)
    )
    filtered = apply_request_filters(offers, cursors, max_price, paged_min_price)
    return filtered.select(*ITEM_ORDER, "search_mode", "url", "price", "min_price")


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.deduplicate_responses(
        responses.parse_responses(RESPONSES.read(spark, data_dir))
    )
