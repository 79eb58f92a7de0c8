"""Historical reports: listing price periods, weekly throughput and outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from offerloom import sentinels
from offerloom.functions.prices import is_finite
from offerloom.functions.text import is_full_match
from offerloom.functions.times import week_start
from offerloom.operators.keyed import lookup
from offerloom.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from offerloom.operators.pages import FETCH_ORDER, fetch_failed, with_codes


def build_price_periods(sightings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive sightings of a listing at the same price.

    A period ends where the next begins, or at a sentinel row added after the URL's last sighting.
    Each period is derived by pairing a boundary with the previous one.
    """
    partition_keys = ["url"]
    sighting_and_sentinel = array(
        struct("captured_at", "sighting_id", "price"), lit(None)
    )
    events = sightings.filter(is_finite("price")).select(
        "url", inline(sighting_and_sentinel)
    )
    events = with_running_aggregates(
        events.distinct(),
        partition_keys,
        [asc_nulls_last("captured_at"), "sighting_id"],
        position=running_sum(lit(1)),
        before=running_max(struct("captured_at", "sighting_id", "price")),
    )
    boundaries = events.filter(~equal_null("price", "before.price")).select(
        "url",
        "position",
        "captured_at",
        "price",
        col("before.price").alias("previous_price"),
    )
    period_ends = with_running_aggregates(
        boundaries,
        partition_keys,
        ["position"],
        period_no=running_sum(lit(1)),
        start=running_max(struct("position", "captured_at", "price", "previous_price")),
    )
    return period_ends.filter(col("period_no") > 0).select(
        "url",
        "period_no",
        "start.price",
        "start.previous_price",
        col("start.captured_at").alias("valid_from"),
        col("captured_at").alias("valid_to"),
        (col("position") - col("start.position")).alias("n_sightings"),
    )


def weekly_scrape_report(pages: DataFrame) -> DataFrame:
    """Aggregate page requests and product code extraction results by week."""
    requests = with_codes(pages).select(
        "page_id",
        "url",
        week_start("fetched_at").alias("week_start"),
        *(
            when(isnotnull("plain_text"), col(code)).alias(code)
            for code in ("upc", "ean")
        ),
    )
    n_upc_found = count_if(is_full_match("upc", "[0-9]+"))
    return (
        requests.distinct()
        .groupBy("week_start")
        .agg(
            count("*").alias("n_requests"),
            count_distinct("url").alias("n_urls"),
            count_if(isnull("upc")).alias("n_failed"),
            n_upc_found.alias("n_upc_found"),
            count_if(col("upc") == sentinels.NOT_A_NUMBER).alias("n_not_a_number"),
            count_if(col("upc") == sentinels.NOT_IN_TEXT).alias("n_not_in_text"),
            count_if(is_full_match("ean", "[0-9]+")).alias("n_ean_found"),
            try_divide(n_upc_found, count("upc")).alias("upc_rate"),
        )
    )


def fetch_outages(pages: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failed fetches, with the number of URLs later recovered.

    Failures belong to the same outage if they share the same next successful fetch.
    """
    sort_key = struct(*FETCH_ORDER)
    is_failed = col("failed")
    attempts = with_running_aggregates(
        pages.select("url", *FETCH_ORDER, fetch_failed().alias("failed")).distinct(),
        [],
        [desc(name) for name in FETCH_ORDER],
        resumed=running_min(when(~is_failed, sort_key)),
    )
    successes = (
        attempts.filter(~is_failed)
        .groupBy("url")
        .agg(F.max(sort_key).alias("last_success"))
    )
    failures = (
        attempts.filter(is_failed)
        .groupBy("resumed", "url")
        .agg(
            F.min(sort_key).alias("first"),
            F.max("fetched_at").alias("last"),
            count("*").alias("n"),
        )
    )
    return (
        lookup(failures, successes, ["url"], "left")
        .groupBy("resumed")
        .agg(
            F.min("first")["page_id"].alias("first_page_id"),
            F.min("first")["fetched_at"].alias("started_at"),
            F.max("last").alias("last_failure_at"),
            col("resumed.fetched_at").alias("resumed_at"),
            F.sum("n").alias("n_failures"),
            count("*").alias("n_urls"),
            count_if(col("last_success") > col("first")).alias("n_urls_recovered"),
        )
        .drop("resumed")
    )
