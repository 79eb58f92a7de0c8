"""Lead detection for underpriced listings, and seller metrics."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import leads
from offerloom.operators.leads import (
    LEAD_COLUMNS,
    LEAD_MARGIN,
    TRUSTED_FEEDBACK_THRESHOLD,
    LeadRule,
)
from offerloom.operators.pricing import fair_prices
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.tables import SIGHTINGS, read_listings


def price_leads_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    margin: float = LEAD_MARGIN,
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD,
) -> DataFrame:
    """Find listings from trusted sellers that are priced well below their product's mean.

    A lead is more than ``margin`` dollars below the mean, from a seller whose feedback is above
    ``min_feedback``. Writes the ``fair_prices`` and ``leads`` tables and returns the leads.
    """
    folder = CrawlFolder(spark, output_dir)
    listings = leads.prepare_lead_inputs(read_listings(spark, data_dir))
    price_stats = folder.publish("fair_prices", fair_prices(listings))
    leads_df = leads.find_leads(listings, price_stats, LeadRule(margin, min_feedback))
    return folder.publish("leads", leads_df.select(*LEAD_COLUMNS))


def leads_by_condition(
    spark: SparkSession,
    data_dir: str,
    margin: float = LEAD_MARGIN,
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD,
) -> DataFrame:
    """Find leads per product and condition, so that damaged items do not appear underpriced."""
    return leads.leads_by_condition(
        read_listings(spark, data_dir), LeadRule(margin, min_feedback)
    )


def price_drop_leads(
    spark: SparkSession,
    data_dir: str,
    margin: float = LEAD_MARGIN,
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD,
) -> DataFrame:
    """Find listings that became leads after a price drop that the master does not reflect."""
    listings = read_listings(spark, data_dir)
    sightings = SIGHTINGS.read(spark, data_dir)
    return leads.price_drop_leads(listings, sightings, LeadRule(margin, min_feedback))


def leads_as_of_capture(
    spark: SparkSession,
    data_dir: str,
    margin: float = LEAD_MARGIN,
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD,
) -> DataFrame:
    """Backtest the lead rule, comparing each listing only with prices captured before it."""
    return leads.leads_as_of_capture(
        read_listings(spark, data_dir), LeadRule(margin, min_feedback)
    )


def resale_margins(
    spark: SparkSession,
    data_dir: str,
    margin: float = LEAD_MARGIN,
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD,
) -> DataFrame:
    """Estimate each lead's resale margin from the next higher price of a competing seller."""
    return leads.resale_margins(
        read_listings(spark, data_dir), LeadRule(margin, min_feedback)
    )


def seller_scorecard(
    spark: SparkSession,
    data_dir: str,
    margin: float = LEAD_MARGIN,
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD,
) -> DataFrame:
    """Compute each seller's listing, product and lead counts, feedback score and price index."""
    return leads.seller_scorecard(
        read_listings(spark, data_dir), LeadRule(margin, min_feedback)
    )
