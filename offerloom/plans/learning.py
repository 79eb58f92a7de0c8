"""Prediction and clustering models trained on the master table.

The supervised models hold out every fifth labelled listing and return it with ``fold`` set to
``held_out``, so that they can be evaluated directly from their output.
"""

from pyspark.sql import DataFrame, SparkSession

from offerloom.learning.categories import categorise_products
from offerloom.learning.conditions import predict_conditions
from offerloom.learning.mismatches import (
    MISMATCH_INPUT_COLUMNS,
    flag_mismatched_listings,
)
from offerloom.learning.prices import predict_prices
from offerloom.learning.products import predict_upcs
from offerloom.learning.scrape_success import predict_scrape_success
from offerloom.operators.leads import (
    LEAD_MARGIN,
    TRUSTED_FEEDBACK_THRESHOLD,
    LeadRule,
    leads_by_condition,
)
from offerloom.sources.tables import read_listings


def learn_price_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fair price from title and condition, to cover listings without a product code."""
    return predict_prices(read_listings(spark, data_dir))


def learn_upc_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a listing's UPC from its title alone, which saves a page request."""
    return predict_upcs(read_listings(spark, data_dir))


def learn_scrape_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which pending pages will contain a UPC, so that those can be fetched first."""
    return predict_scrape_success(read_listings(spark, data_dir))


def learn_missing_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing conditions from title and price, so listings can be compared by condition."""
    return predict_conditions(read_listings(spark, data_dir))


def learn_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into named categories by title, with category sizes and price levels."""
    return categorise_products(read_listings(spark, data_dir))


def learn_mismatched_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag multi-item lots, accessories and irrelevant search results under a product's UPC."""
    flagged_listings = flag_mismatched_listings(
        read_listings(spark, data_dir).select(*MISMATCH_INPUT_COLUMNS)
    )
    return flagged_listings.drop("row_id")


def vetted_leads(
    spark: SparkSession,
    data_dir: str,
    margin: float = LEAD_MARGIN,
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD,
) -> DataFrame:
    """Find leads by condition, excluding mismatched listings from both mean prices and leads."""
    flagged_listings = flag_mismatched_listings(
        read_listings(spark, data_dir).select(*MISMATCH_INPUT_COLUMNS, "feedback")
    )
    return leads_by_condition(
        flagged_listings.filter("NOT is_mismatched"), LeadRule(margin, min_feedback)
    )
