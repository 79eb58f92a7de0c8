"""Text extraction, product code extraction and fetch reports for stored listing pages."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import history, pages
from offerloom.operators.keyed import first_per_key
from offerloom.sources.tables import PAGES


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text of each successfully fetched page."""
    page_texts = pages.with_text(
        PAGES.read(spark, data_dir).filter(~pages.fetch_failed())
    )
    return first_per_key(
        page_texts.select("page_id", "url", "plain_text"), ["page_id"], ["page_id"]
    )


def extract_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UPC and EAN from the 20 characters after each label on each URL's latest page."""
    return pages.extract_latest_page_codes(PAGES.read(spark, data_dir))


def recover_missed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that the 20-character rule misses or truncates, e.g. after a layout change."""
    return pages.find_missed_codes(PAGES.read(spark, data_dir))


def weekly_scrape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly page requests by outcome. A falling UPC rate indicates a layout change."""
    return history.weekly_scrape_report(PAGES.read(spark, data_dir))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive fetch failures and count the URLs that later succeeded."""
    return history.fetch_outages(PAGES.read(spark, data_dir))
