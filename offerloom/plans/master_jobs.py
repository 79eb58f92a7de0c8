"""Jobs that maintain the master table from already parsed listings and product codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StructType

from offerloom.operators import master as merging
from offerloom.operators.keyed import lookup, union_all
from offerloom.plans.master_steps import add_listings, prepare_new_rows, open_master
from offerloom.schemas import (
    CODE_COLUMNS,
    LISTING_COLUMNS,
    SAVED_MASTER,
    TIMESTAMP,
    build_schema,
)
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.scratch import materialize, release
from offerloom.sources.tables import PAGES, SCRAPE_RESULTS, SIGHTINGS, read_master

_ARRIVAL_ORDER = ("sighting_id",)
_LIFETIME = build_schema(last_seen_at=TIMESTAMP, ended_at=TIMESTAMP)
_ARCHIVE = StructType(SAVED_MASTER.fields + _LIFETIME.fields)


def first_run_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create an empty master in the crawl folder if none exists, then add the crawled listings."""
    folder = CrawlFolder(spark, output_dir)
    master = folder.master
    with folder.run("first_run") as run_id:
        if not master.exists():
            # A table that has never been written reads as an empty DataFrame with the full schema.
            master.replace(master.read())
        add_listings(master, SIGHTINGS.read(spark, data_dir), _ARRIVAL_ORDER, run_id)
    return master.read().select(*LISTING_COLUMNS)


def append_new_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the first sighting of each new URL to the master, leaving existing rows unchanged.

    Returns the saved master, with ``sighting_id`` set only for the rows that this run added.
    """
    folder = CrawlFolder(spark, output_dir)
    with folder.run("append_new_listings") as run_id:
        master = open_master(folder, data_dir)
        add_listings(master, SIGHTINGS.read(spark, data_dir), _ARRIVAL_ORDER, run_id)
    sighting_id = when(col("added_by") == run_id, col("sighting_id"))
    return master.read().select(*LISTING_COLUMNS, sighting_id.alias("sighting_id"))


def merge_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each URL's latest scrape result into the master and return the saved table.

    Nulls do not overwrite stored values, and results for unknown URLs are ignored.
    """
    folder = CrawlFolder(spark, output_dir)
    with folder.run("merge_codes") as run_id:
        master = open_master(folder, data_dir)
        latest_scrapes = merging.get_latest_scrapes(
            SCRAPE_RESULTS.read(spark, data_dir)
        )
        updates = merging.get_updated_rows(
            master.read(), latest_scrapes.select("url", *CODE_COLUMNS)
        )
        master.upsert(
            updates.withColumns({"coded_by": lit(run_id), "page_id": lit(None)})
        )
    return master.read().select(*LISTING_COLUMNS)


def refresh_master_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each URL's latest sighting into the master, preserving existing product codes.

    Updates and inserts share one commit. Returns the saved master with each row's ``outcome``:
    ``inserted``, ``updated`` or ``kept``.
    """
    folder = CrawlFolder(spark, output_dir)
    with folder.run("refresh_master") as run_id:
        master = open_master(folder, data_dir)
        latest_sightings = materialize(
            merging.get_latest_sightings(SIGHTINGS.read(spark, data_dir))
        )
        updates = merging.get_refreshed_rows(
            master.read(), latest_sightings
        ).withColumn("updated_by", lit(run_id))
        master.upsert(
            union_all(
                [
                    updates,
                    prepare_new_rows(master, latest_sightings, _ARRIVAL_ORDER, run_id),
                ]
            )
        )
    outcome = (
        when(col("added_by") == run_id, "inserted")
        .when(col("updated_by") == run_id, "updated")
        .otherwise("kept")
    )
    return master.read().select(*LISTING_COLUMNS, outcome.alias("outcome"))


def retire_ended_listings_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move listings whose page was removed after they were last seen to the ``archive`` table.

    Rows are archived before being deleted from the master, so an interrupted run loses no data.
    URLs that a later crawl has added back to the master are deleted from the archive. Returns the
    union of both tables, with ``stored_in`` naming each row's table.
    """
    folder = CrawlFolder(spark, output_dir)
    archive = folder.table("archive", _ARCHIVE, key=["url"])
    with folder.run("retire_ended_listings"):
        master = open_master(folder, data_dir)
        sightings = SIGHTINGS.read(spark, data_dir)
        pages = PAGES.read(spark, data_dir)
        activity = materialize(
            merging.get_listing_activity(master.read(), sightings, pages)
        )
        ended_listings = materialize(
            lookup(master.read(), activity.dropna(subset="ended_at"), ["url"])
        )
        master_urls = master.read().select("url")
        reactivated_urls = merging.filter_new_urls(
            master_urls.join(archive.read(), "url", "left_semi"), ended_listings
        )
        archive.upsert(
            union_all([ended_listings, reactivated_urls]),
            delete_where=isnull("ended_at"),
        )
        master.upsert(ended_listings, delete_where=lit(True))
        release(ended_listings)
        archive.compact_if_fragmented()
    tables = {
        "master": lookup(master.read(), activity, ["url"]),
        "archive": archive.read(),
    }
    return union_all(
        df.select(*LISTING_COLUMNS, *_LIFETIME.names, lit(name).alias("stored_in"))
        for name, df in tables.items()
    )


def compact_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the master and all its changes into a single snapshot with one row per URL.

    Returns that snapshot with ``n_copies``, each URL's row count before deduplication.
    """
    folder = CrawlFolder(spark, output_dir)
    if folder.master.exists():
        master_df = folder.master.read().withColumn("n_copies", lit(1).cast("bigint"))
    else:
        master_df = merging.deduplicate_with_counts(read_master(spark, data_dir))
    return folder.publish_master(master_df).select(
        "row_id", *LISTING_COLUMNS, "n_copies"
    )
