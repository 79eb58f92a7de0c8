"""Extract product codes from stored listing pages.

Codes are extracted map-side, so the raw HTML is never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, inline, isnull, lit, struct

from offerloom import sentinels
from offerloom.functions.codes import (
    CODE_LABELS,
    extract_code_after_label,
    extract_first_labelled_code,
)
from offerloom.functions.markup import html_to_text
from offerloom.operators.keyed import first_per_key, with_column_evaluated_once

FETCH_ORDER = ("fetched_at", "page_id")


def fetch_failed() -> Column:
    """Check whether a fetch got no response. Error pages and empty pages count as fetched."""
    return isnull("html")


def with_text(pages: DataFrame) -> DataFrame:
    """Add each page's ``plain_text``, which is null for a failed fetch."""
    return with_column_evaluated_once(pages, "plain_text", html_to_text(col("html")))


def with_codes(pages: DataFrame) -> DataFrame:
    """Add ``plain_text`` and the extracted ``upc`` and ``ean``, with sentinels for missing codes."""
    code_cols = {
        name: extract_code_after_label("plain_text", label)
        for name, label in CODE_LABELS.items()
    }
    return with_text(pages).withColumns(code_cols)


def extract_page_codes(pages: DataFrame) -> DataFrame:
    """Extract the codes from every fetched page."""
    return with_codes(pages.filter(~fetch_failed())).select(
        "url", *FETCH_ORDER, *CODE_LABELS, lit(sentinels.SCRAPED).alias("url_check")
    )


def extract_latest_page_codes(pages: DataFrame) -> DataFrame:
    """Extract the codes from the latest fetched page for each URL."""
    return _get_latest_pages(extract_page_codes(pages)).drop("fetched_at")


def find_missed_codes(pages: DataFrame) -> DataFrame:
    """Find codes on each URL's latest page where lenient and standard extraction disagree."""
    extracted_codes = array(
        *(
            struct(
                lit(label).alias("code_label"),
                col(name).alias("old_value"),
                extract_first_labelled_code("plain_text", label).alias("code"),
            )
            for name, label in CODE_LABELS.items()
        )
    )
    fetched_df = with_codes(pages.filter(~fetch_failed()))
    latest_df = _get_latest_pages(
        fetched_df.select("url", *FETCH_ORDER, extracted_codes.alias("readings"))
    )
    return latest_df.select("url", inline("readings")).filter(
        col("code") != col("old_value")
    )


def _get_latest_pages(pages: DataFrame) -> DataFrame:
    return first_per_key(pages, ["url"], [desc(name) for name in FETCH_ORDER])
