"""Fair price statistics, computed from listings with a valid product code and a finite price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from offerloom.operators import history, pricing
from offerloom.operators.clipping import sigma_clip_prices
from offerloom.operators.master import deduplicate_candidates, filter_new_urls
from offerloom.schemas import DOUBLE, LONG, STRING, build_schema
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.tables import SIGHTINGS, read_listings

_RUNNING_STATISTICS = StructType(
    pricing.STATISTICS_SCHEMA.fields
    + build_schema(max_price=DOUBLE, n_added=LONG, update_no=LONG).fields
)
_COUNTED_LISTINGS = build_schema(url=STRING, upc=STRING, price=DOUBLE, update_no=LONG)


def fair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, minimum and count of each UPC's prices."""
    return pricing.fair_prices(read_listings(spark, data_dir))


def fair_prices_by_ean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fair price statistics per EAN, for markets that identify products by that code."""
    return pricing.fair_prices(read_listings(spark, data_dir), code="ean")


def fair_prices_any_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fair prices by UPC, falling back to EAN.

    Leading zeros are stripped so that codes that have lost them still map to the same product.
    """
    return pricing.fair_prices_any_code(read_listings(spark, data_dir))


def clipped_fair_prices(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute fair prices with iterative sigma clipping, removing outliers until none remain."""
    return sigma_clip_prices(read_listings(spark, data_dir), deviations)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price quartiles, which are robust to outliers."""
    return pricing.estimate_price_quartiles(read_listings(spark, data_dir))


def sample_per_upc(
    spark: SparkSession,
    data_dir: str,
    size: int = pricing.MIN_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible, uniform sample of each product's listings, with sampling weights."""
    return pricing.sample_per_product(read_listings(spark, data_dir), size, seed)


def weekly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly price statistics per product, with a four-week moving average."""
    return pricing.compute_weekly_trend(read_listings(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's price history from its sightings, as validity periods (SCD Type 2)."""
    return history.build_price_periods(SIGHTINGS.read(spark, data_dir))


def incremental_fair_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a crawl's new listings into the saved price statistics without rereading old prices.

    The first run saves the master's statistics as ``running_prices`` and its URLs as
    ``counted_listings``. New listings are appended to ``counted_listings`` with an update number
    before they are merged, and the statistics record the last update applied, so each listing is
    counted exactly once even if a run is repeated or interrupted.
    Returns the statistics; ``n_added`` counts the listings added incrementally so far.
    """
    folder = CrawlFolder(spark, output_dir)
    stats_table = folder.table("running_prices", _RUNNING_STATISTICS, key=["upc"])
    counted_table = folder.table("counted_listings", _COUNTED_LISTINGS)
    if not stats_table.exists():
        counted_table.replace(read_listings(spark, data_dir))
        initial_stats = pricing.compute_mergeable_statistics(counted_table.read())
        stats_table.replace(
            initial_stats.withColumns({"n_added": lit(0), "update_no": lit(0)})
        )

    update_no = (stats_table.read().agg(F.max("update_no")).first()[0] or 0) + 1
    first_sightings = deduplicate_candidates(
        SIGHTINGS.read(spark, data_dir), ["sighting_id"]
    )
    counted_table.append(
        filter_new_urls(first_sightings, counted_table.read()).withColumn(
            "update_no", lit(update_no)
        )
    )

    batch_stats = pricing.compute_mergeable_statistics(
        counted_table.read().filter(col("update_no") == update_no)
    )
    stats_table.upsert(
        _compute_updated_statistics(batch_stats, stats_table.read()).withColumn(
            "update_no", lit(update_no)
        )
    )
    for table in (counted_table, stats_table):
        table.compact_if_fragmented()
    return stats_table.read().select(*pricing.STATISTICS_SCHEMA.names, "n_added")


def _compute_updated_statistics(
    batch_stats: DataFrame, stored_stats: DataFrame
) -> DataFrame:
    """Merge ``batch_stats`` with ``stored_stats``, returning only the products in the batch."""
    new_df, old_df = (
        df.select("upc", struct(*df.drop("upc").columns).alias(name))
        for df, name in ((batch_stats, "new"), (stored_stats, "old"))
    )
    merged_stats = pricing.merge_statistics(col("new"), col("old"))
    n_added = col("new.n_listings") + coalesce("old.n_added", lit(0))
    return (
        new_df.join(old_df, "upc", "left")
        .select("upc", merged_stats.alias("merged"), n_added.alias("n_added"))
        .select("upc", "merged.*", "n_added")
    )
