"""Maintain one master row per URL as listings are inserted, assigned product codes and refreshed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnan,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from offerloom.functions.prices import is_finite
from offerloom.functions.times import to_minute
from offerloom.operators.keyed import SortOrder, first_per_key, lookup, union_all
from offerloom.schemas import LISTING_COLUMNS

# HTTP status codes for active and removed listing pages.
PAGE_ALIVE, PAGE_GONE = 200, (404, 410)

# Columns that a newer sighting may update. Product codes are excluded.
REFRESHED_COLUMNS = (
    "price",
    "title",
    "condition_id",
    "feedback",
    "seller",
    "username",
    "captured_at",
)


def deduplicate_by_url(master: DataFrame) -> DataFrame:
    """Keep the first saved row for each URL. Rows with a null URL count as one listing."""
    return first_per_key(master, ["url"], ["row_id"])


def deduplicate_with_counts(master: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_url`, adding each URL's row count as ``n_copies``."""
    non_key_columns = struct(*(name for name in master.columns if name != "url"))
    return (
        master.groupBy("url")
        .agg(
            min_by(non_key_columns, "row_id").alias("first"),
            count("*").alias("n_copies"),
        )
        .select("url", "first.*", "n_copies")
    )


def latest_sighting_order() -> SortOrder:
    """Return the sort order that puts the latest sighting first, regardless of arrival time."""
    return [desc("captured_at"), desc("sighting_id")]


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting for each URL."""
    return first_per_key(sightings, ["url"], latest_sighting_order())


def get_latest_scrapes(scrape_results: DataFrame) -> DataFrame:
    """Return the latest scrape result for each URL."""
    return first_per_key(
        scrape_results, ["url"], [desc("scraped_at"), desc("scrape_id")]
    )


def deduplicate_candidates(candidates: DataFrame, order: SortOrder) -> DataFrame:
    """Keep the first candidate per URL by ``order``, dropping rows with a null URL."""
    return first_per_key(candidates.filter(isnotnull("url")), ["url"], order)


def filter_new_urls(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep rows whose URL is not in ``existing``, which should have at most a few rows per URL."""
    return lookup(rows, existing.select("url"), ["url"], "left_anti")


def assign_row_ids(rows: DataFrame, order: SortOrder, last_row_id: int) -> DataFrame:
    """Assign increasing row IDs after ``last_row_id`` by ``order``, with gaps between partitions.

    ``order`` must be a total ordering, so that a retried task assigns the same IDs.
    """
    row_id = monotonically_increasing_id() + (last_row_id + 1)
    return rows.orderBy(*order).withColumn("row_id", row_id)


def get_updated_rows(
    master: DataFrame, updates: DataFrame, where: Column | None = None
) -> DataFrame:
    """Return master rows matched by ``updates`` (one row per URL), with its non-null values applied.

    ``where`` filters the matched rows and can reference the new values via the ``update`` struct.
    """
    update_columns = updates.drop("url").columns
    matched = lookup(
        master, updates.select("url", struct(*update_columns).alias("update")), ["url"]
    )
    if where is not None:
        matched = matched.filter(where)
    merged_values = {name: coalesce(f"update.{name}", name) for name in update_columns}
    return matched.withColumns(merged_values).select(*master.columns)


def get_refreshed_rows(master: DataFrame, latest_sightings: DataFrame) -> DataFrame:
    """Return master rows that have a newer sighting, updated with that sighting's values."""
    updates = latest_sightings.select("url", *REFRESHED_COLUMNS).withColumn(
        "price", when(~isnan("price"), col("price"))
    )
    is_newer = isnull("captured_at") | (col("update.captured_at") > col("captured_at"))
    return get_updated_rows(master, updates, where=is_newer)


def get_listing_activity(
    master: DataFrame, sightings: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return each URL's ``last_seen_at`` and ``ended_at``, the time of the first later 404 or 410."""
    status = col("http_status")
    fetched_at = col("fetched_at")
    active_pages = pages.filter(status == PAGE_ALIVE).withColumnRenamed(
        "fetched_at", "captured_at"
    )
    observations = union_all(
        df.select("url", "captured_at") for df in (master, sightings, active_pages)
    )
    last_seen = observations.groupBy("url").agg(
        F.max("captured_at").alias("last_seen_at")
    )
    removed_pages = lookup(
        pages.filter(status.isin(*PAGE_GONE)).select("url", fetched_at),
        last_seen,
        ["url"],
    )
    ended_listings = (
        removed_pages.filter(
            isnull("last_seen_at") | (fetched_at > col("last_seen_at"))
        )
        .groupBy("url")
        .agg(F.min(fetched_at).alias("ended_at"))
    )
    return lookup(last_seen, ended_listings, ["url"], "left")


def with_change_kind(master: DataFrame, previous_master: DataFrame) -> DataFrame:
    """Classify each URL as ``added``, ``changed``, ``same`` or ``removed`` (other columns null).

    Values are normalized to their CSV backup representation, so the storage format does not affect
    the comparison. Rows with a null or empty URL cannot be tracked and get a null ``change_kind``.
    """
    has_url = col("url") != ""
    normalized_columns = {name: nullif(name, lit("")) for name in LISTING_COLUMNS} | {
        "price": when(is_finite("price"), col("price") + 0.0),
        "captured_at": to_minute("captured_at"),
    }
    values = struct(*(value.alias(name) for name, value in normalized_columns.items()))
    digest = unhex(sha2(to_json(values), 256))
    change_kind = (
        when(isnull("_old"), "added")
        .when(isnull("_new"), "removed")
        .when(col("_old") != col("_new"), "changed")
        .otherwise("same")
    )
    previous_digests = previous_master.filter(has_url).select(
        "url", digest.alias("_old")
    )
    joined = master.withColumn("_new", digest).join(previous_digests, "url", "full")
    return joined.select(
        *master.columns, when(has_url, change_kind).alias("change_kind")
    )
