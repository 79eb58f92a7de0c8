"""Product catalogue jobs and reports: coverage, product codes and data quality."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import catalog
from offerloom.operators.catalog import MIN_LISTINGS
from offerloom.operators.propagation import propagate_codes
from offerloom.operators.similar_titles import find_similar_coded_listings
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.scratch import scratch_scope
from offerloom.sources.tables import (
    SCRAPE_RESULTS,
    SIGHTINGS,
    read_listings,
    read_master,
)


def catalog_coverage(
    spark: SparkSession, data_dir: str, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Count listings, products, and products with at least ``min_listings`` listings."""
    return catalog.compute_coverage(read_listings(spark, data_dir), min_listings)


def product_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_listings: int = MIN_LISTINGS,
) -> DataFrame:
    """Save and return ``products``, with the most frequent title and EAN for each UPC.

    Only UPCs with at least ``min_listings`` listings are included.
    """
    with scratch_scope():
        products = catalog.product_catalog(read_listings(spark, data_dir), min_listings)
        return CrawlFolder(spark, output_dir).publish("products", products)


def code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format and check digit of every UPC and EAN, and pad valid codes to GTIN-14."""
    return catalog.validate_codes(read_master(spark, data_dir))


def code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with conflicting codes across the master, search results and scrape results."""
    other_sources = SIGHTINGS.read(spark, data_dir), SCRAPE_RESULTS.read(
        spark, data_dir
    )
    return catalog.code_conflicts(read_master(spark, data_dir), *other_sources)


def product_code_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster UPCs and EANs linked by shared listings into product families."""
    return catalog.group_code_families(read_master(spark, data_dir))


def code_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer UPCs for uncoded listings by voting among listings with the same title or EAN."""
    return propagate_codes(read_listings(spark, data_dir))


def similar_title_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest UPCs for uncoded listings from coded listings with similar titles."""
    return find_similar_coded_listings(read_listings(spark, data_dir))


def relisted_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate offers that a seller has relisted under a new URL."""
    return catalog.relisted_duplicates(read_listings(spark, data_dir))


def master_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, sentinel, malformed and usable values in each column of the master."""
    return catalog.profile_data_quality(read_master(spark, data_dir))
