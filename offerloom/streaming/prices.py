"""Streaming jobs over sightings: live fair prices and lead alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from offerloom.functions.codes import is_valid_code
from offerloom.functions.prices import is_finite
from offerloom.operators import pricing
from offerloom.operators.leads import (
    LEAD_MARGIN,
    TRUSTED_FEEDBACK_THRESHOLD,
    LeadRule,
    find_leads_in_sightings,
)
from offerloom.operators.master import latest_sighting_order
from offerloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import SIGHTINGS, read_listings
from offerloom.streaming.runner import (
    MAX_FILES_PER_TRIGGER,
    get_rows_to_upsert,
    run_stream,
)

_LATEST_PRICES = build_schema(
    url=STRING, upc=STRING, price=DOUBLE, captured_at=TIMESTAMP, sighting_id=LONG
)
_PRICES = build_schema(url=STRING, upc=STRING, price=DOUBLE)
_MEANS = build_schema(upc=STRING, mean_price=DOUBLE)
_ALERTS = build_schema(
    url=STRING,
    sighting_id=LONG,
    upc=STRING,
    price=DOUBLE,
    mean_price=DOUBLE,
    feedback_score=LONG,
    captured_at=TIMESTAMP,
)


def fair_prices_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_save: int = MAX_FILES_PER_TRIGGER,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain ``live_prices``: per-product statistics over the latest price of each listing.

    A superseded price may have been the minimum, so products affected by a batch are fully
    recomputed; the rest are unchanged. To support this, each listing has one narrow row in
    ``latest_prices`` (looked up by URL) and one in ``product_prices`` (looked up by UPC).
    """
    folder = CrawlFolder(spark, output_dir)
    latest_table = folder.table(
        "latest_prices", _LATEST_PRICES, key=["url"], found_by="url"
    )
    products_table = folder.table(
        "product_prices", _PRICES, key=["upc", "url"], found_by="upc"
    )
    stats_table = folder.table("live_prices", pricing.STATISTICS_SCHEMA, key=["upc"])

    def write_batch(batch_df: DataFrame) -> None:
        existing_prices = materialize(latest_table.read_matching(batch_df))
        updates = materialize(
            get_rows_to_upsert(
                batch_df, existing_prices, ["url"], latest_sighting_order()
            )
        )
        superseded_keys = existing_prices.join(updates, "url", "left_semi").select(
            "upc", "url"
        )
        changes = materialize(superseded_keys.join(updates, ["upc", "url"], "full"))
        products_table.upsert(changes, isnull("price"))
        affected_upcs = changes.select("upc").distinct()
        stats = (
            products_table.read_matching(changes)
            .groupBy("upc")
            .agg(*pricing.price_statistics())
        )
        # Write the latest prices last: once they are saved, a replay finds no updates to apply.
        stats_table.upsert(
            affected_upcs.join(stats, "upc", "left"), isnull("n_listings")
        )
        latest_table.upsert(updates)

    sightings = pricing.filter_priced_listings(
        SIGHTINGS.read_stream(spark, data_dir, files_per_save)
    )
    stream_df = sightings.select(*_LATEST_PRICES.names)
    tables = [latest_table, products_table, stats_table]
    run_stream(
        stream_df, write_batch, folder, "fair_prices_stream", tables, poll_interval
    )
    return stats_table.read()


def lead_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_save: int = MAX_FILES_PER_TRIGGER,
    poll_interval: str | None = None,
    margin: float = LEAD_MARGIN,
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD,
) -> DataFrame:
    """Maintain ``lead_alerts``: the first sighting of each URL that qualifies as a lead.

    The master's codes and mean prices are snapshotted on the first run, so a restarted stream
    uses the same reference prices.
    """
    folder = CrawlFolder(spark, output_dir)
    rule = LeadRule(margin, min_feedback)
    alerts_table = folder.table("lead_alerts", _ALERTS, key=["url"], found_by="url")
    products_table = folder.table("alert_products", _PRICES, found_by="url")
    means_table = folder.table("alert_means", _MEANS, found_by="upc")
    if not means_table.exists():
        products_table.replace(
            read_listings(spark, data_dir).filter(is_valid_code("upc")), clustered=True
        )
        means_table.replace(pricing.fair_prices(products_table.read()), clustered=True)

    def write_batch(batch_df: DataFrame) -> None:
        products = materialize(products_table.read_matching(batch_df))
        mean_prices = means_table.read_matching(
            batch_df.select("upc").union(products.select("upc"))
        )
        leads = find_leads_in_sightings(batch_df, products, mean_prices, rule).select(
            *_ALERTS.names
        )
        existing_alerts = alerts_table.read_matching(batch_df)
        alerts_table.upsert(
            get_rows_to_upsert(leads, existing_alerts, ["url"], ["sighting_id"])
        )

    sightings = (
        SIGHTINGS.read_stream(spark, data_dir, files_per_save)
        .filter(is_finite("price") & rule.is_trusted())
        .select("sighting_id", "url", "upc", "price", "feedback", "captured_at")
    )
    run_stream(
        sightings,
        write_batch,
        folder,
        "lead_alerts_stream",
        [alerts_table],
        poll_interval,
    )
    return alerts_table.read()
