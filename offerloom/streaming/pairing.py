"""Streaming join of sightings that lack a product code to listing pages fetched soon afterwards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, isnotnull, to_date

from offerloom.functions.codes import is_pending
from offerloom.operators.keyed import lookup, union_all
from offerloom.operators.pages import extract_page_codes
from offerloom.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import PAGES, SIGHTINGS
from offerloom.streaming.runner import MAX_FILES_PER_TRIGGER, run_stream

# An event is either a sighting (ID and price) or a fetched page (ID and codes).
_EVENTS = build_schema(
    url=STRING,
    at=TIMESTAMP,
    sighting_id=LONG,
    price=DOUBLE,
    page_id=LONG,
    upc=STRING,
    ean=STRING,
)
_PAIRS = build_schema(
    sighting_id=LONG,
    page_id=LONG,
    url=STRING,
    price=DOUBLE,
    upc=STRING,
    ean=STRING,
    delay_seconds=LONG,
)
_IDS = ("sighting_id", "page_id")
_MAX_DELAY = "INTERVAL 24 HOURS"


def sighting_codes_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_save: int = MAX_FILES_PER_TRIGGER,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain ``sighting_codes``: pending sightings joined by URL to pages from the next 24 hours.

    Either side can arrive weeks late, so state cannot be evicted. A stream-stream join would keep
    it all in executor state, with each hot URL in a single partition. Instead, events are stored
    in the ``pairing_events`` table and each batch is joined to the stored events for its URLs.
    """
    folder = CrawlFolder(spark, output_dir)
    events_table = folder.table("pairing_events", _EVENTS, found_by="url")
    pairs_table = folder.table("sighting_codes", _PAIRS, key=_IDS, found_by="url")

    def write_batch(batch_df: DataFrame) -> None:
        existing_events = materialize(events_table.read_matching(batch_df))
        new_events = materialize(
            lookup(batch_df.distinct(), existing_events, _IDS, "left_anti")
        )
        pairs = _pairs(new_events, new_events.union(existing_events)).union(
            _pairs(existing_events, new_events)
        )
        # Write pairs before events. A replay recomputes the pairs and the anti join drops them.
        pairs_table.append(
            lookup(pairs, pairs_table.read_matching(batch_df), _IDS, "left_anti")
        )
        events_table.append(new_events)

    sightings = SIGHTINGS.read_stream(spark, data_dir, files_per_save).filter(
        is_pending()
    )
    pages = extract_page_codes(PAGES.read_stream(spark, data_dir, files_per_save))
    stream_df = union_all(
        [
            sightings.select(
                "url", col("captured_at").alias("at"), "sighting_id", "price"
            ),
            pages.withColumnRenamed("fetched_at", "at"),
        ]
    ).select(*_EVENTS.names)
    run_stream(
        stream_df,
        write_batch,
        folder,
        "sighting_codes_stream",
        [events_table, pairs_table],
        poll_interval,
    )
    return pairs_table.read()


def _pairs(left_events: DataFrame, right_events: DataFrame) -> DataFrame:
    """Join the sightings in ``left_events`` to the pages in ``right_events``.

    The join key is URL and calendar day, which avoids a cross product over a URL's full history.
    """
    day = to_date("at")
    sightings = left_events.filter(isnotnull("sighting_id")).select(
        "url", "sighting_id", "price", col("at").alias("seen_at"), day.alias("day")
    )
    pages = right_events.filter(isnotnull("page_id")).select(
        "url", "page_id", "upc", "ean", "at", explode(array(day - 1, day)).alias("day")
    )
    delay = col("at") - col("seen_at")
    return (
        lookup(sightings, pages, ["url", "day"])
        .filter(delay.between(expr("INTERVAL 0 HOURS"), expr(_MAX_DELAY)))
        .withColumn("delay_seconds", delay.cast("bigint"))
        .select(*_PAIRS.names)
    )
