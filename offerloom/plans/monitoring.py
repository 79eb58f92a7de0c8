"""Crawl growth monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from offerloom.operators import monitoring
from offerloom.operators.keyed import union_all
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.tables import SIGHTINGS, read_master


def approx_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of listings and products."""
    listings = union_all(
        [read_master(spark, data_dir), SIGHTINGS.read(spark, data_dir)]
    )
    return monitoring.estimate_catalog_growth(listings)


def frequent_sightings(
    spark: SparkSession,
    data_dir: str,
    min_share: float = monitoring.HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Find the most frequent listings, sellers and products (heavy hitters) in search results."""
    return monitoring.find_heavy_hitters(SIGHTINGS.read(spark, data_dir), min_share)


def seen_url_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the master's URLs as ``url_filter`` and test crawled URLs against it.

    ``maybe_known`` is true for every known URL, with rare false positives for new ones.
    """
    bloom_filter = monitoring.build_url_bloom_filter(read_master(spark, data_dir))
    saved_filter = CrawlFolder(spark, output_dir).publish("url_filter", bloom_filter)
    sightings = SIGHTINGS.read(spark, data_dir)
    url_counts = sightings.groupBy("url").agg(
        count_distinct("sighting_id").alias("n_sightings")
    )
    return monitoring.with_maybe_known(url_counts, saved_filter)
