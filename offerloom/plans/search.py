"""Searches run against the stored catalogue instead of the marketplace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.operators import search
from offerloom.operators.cursor import (
    CURSOR_STEP,
    MAX_PRICE,
    START_PRICE,
    CursorRule,
    compute_cursor_pages,
)
from offerloom.operators.planning import RESULTS_PER_PAGE
from offerloom.operators.responses import FULL_PAGE_SIZE, SEARCH_KEY
from offerloom.operators.search import PAGED_MIN_PRICE
from offerloom.sources.tables import SEARCH_TERMS, read_listings


def search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching listings for every keyword, store and UPC search."""
    return search.match_searches(
        SEARCH_TERMS.read(spark, data_dir), read_listings(spark, data_dir)
    )


def search_result_pages(
    spark: SparkSession,
    data_dir: str,
    page_size: int = RESULTS_PER_PAGE,
    min_price: float = PAGED_MIN_PRICE,
) -> DataFrame:
    """Paginate keyword and store search results priced at ``min_price`` or more, cheapest first."""
    terms = SEARCH_TERMS.read(spark, data_dir)
    return search.paginate_results(
        terms, read_listings(spark, data_dir), page_size, min_price
    )


def cheapest_first_page(
    spark: SparkSession,
    data_dir: str,
    page_size: int = RESULTS_PER_PAGE,
    min_price: float = START_PRICE,
    max_price: float = MAX_PRICE,
) -> DataFrame:
    """Return each product's first result page: its cheapest listings within the price range."""
    listings = read_listings(spark, data_dir)
    return search.cheapest_first_page(listings, page_size, min_price, max_price)


def price_cursor_paging(
    spark: SparkSession,
    data_dir: str,
    page_size: int = FULL_PAGE_SIZE,
    start_price: float = START_PRICE,
    max_price: float = MAX_PRICE,
    step: float = CURSOR_STEP,
) -> DataFrame:
    """Simulate cursor pagination for each search, returning its calls and skipped listing counts."""
    listings = read_listings(spark, data_dir).filter(
        col("price").between(start_price, max_price)
    )
    matches = search.match_searches(SEARCH_TERMS.read(spark, data_dir), listings)
    rule = CursorRule(start_price, max_price, step)
    return compute_cursor_pages(matches, SEARCH_KEY, page_size, rule=rule)
