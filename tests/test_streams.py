"""Test that streaming results are independent of batching, input order, duplicates and restarts."""

import random
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from offerloom.jobs import JOBS
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.streaming.master import autosave_ingest_stream
from offerloom.streaming.pairing import sighting_codes_stream
from offerloom.streaming.prices import fair_prices_stream, lead_alerts_stream
from tests.builders import (
    UPC_A,
    UPC_B,
    at,
    item,
    make_listing,
    page,
    response,
    write_tables,
)
from tests.compare import REFERENCE_SQL, assert_matches_sql, collect_rows
from tests.odd_crawl import generate_edge_case_crawl

# Path fragment that identifies each stream's last write in a micro-batch.
LAST_WRITE_PATH_BY_STREAM = {
    "autosave_ingest_stream": "-append/",
    "enrich_codes_stream": "-upsert/",
    "fair_prices_stream": "/latest_prices/",
    "lead_alerts_stream": "/lead_alerts/",
    "cursor_state_stream": "/search_states/",
    "quota_usage_stream": "/quota_usage/",
    "sighting_codes_stream": "/pairing_events/",
}
STREAMED_TABLES = ("crawl_listings", "search_responses", "listing_pages")


@pytest.mark.parametrize("name", LAST_WRITE_PATH_BY_STREAM)
def test_recovers_from_write_failure_with_out_of_order_batches(
    spark, tmp_path, stop_at, name
):
    tables = generate_edge_case_crawl(seed=4)
    output = str(tmp_path / "out")
    input_dir = write_tables(
        tmp_path / "in", fill=False, master_listings=tables["master_listings"]
    )
    for table in STREAMED_TABLES:
        random.Random(15).shuffle(tables[table])

    def write_input_batch(index: int) -> None:
        write_tables(
            tmp_path / "in",
            **{table: tables[table][index::3] for table in STREAMED_TABLES},
        )

    write_input_batch(0)
    write_input_batch(1)
    stop_at(LAST_WRITE_PATH_BY_STREAM[name], skip=1)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        JOBS[name](spark, input_dir, output, files_per_save=1)
    write_input_batch(2)
    assert_matches_sql(
        JOBS[name](spark, input_dir, output, files_per_save=1),
        REFERENCE_SQL[name],
        input_dir,
    )


def get_input_rows_by_stage(spark) -> dict[int, int]:
    """Return the number of rows each recent stage read from files, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    default_args = (getattr(store, f"stageList$default${n}")() for n in range(2, 6))
    stages = store.stageList(None, *default_args).take(300)
    stages = map(stages.apply, range(stages.size()))
    return {stage.stageId(): stage.inputRecords() for stage in stages}


@pytest.mark.parametrize(
    "name", [name for name in LAST_WRITE_PATH_BY_STREAM if name != "quota_usage_stream"]
)
def test_small_batch_avoids_full_table_scan(spark, tmp_path, name):
    def write_input_batch(ids: range) -> str:
        urls = {n: f"u{n % 20_000}" for n in ids}
        return write_tables(
            tmp_path / "in",
            crawl_listings=[
                make_listing(url, sighting_id=2 * n + offset, upc=upc, price=-float(n))
                for n, url in urls.items()
                for offset, upc in enumerate(["no upc", f"{n % 20_000:012d}"])
            ],
            search_responses=[
                response(item(url), response_id=n, search_id=n)
                for n, url in urls.items()
            ],
            listing_pages=[page(url, page_id=n) for n, url in urls.items()],
        )

    master_rows = [
        make_listing(f"u{n}", upc=f"{n:012d}", price=50.0) for n in range(20_000)
    ]
    write_tables(tmp_path / "in", fill=False, master_listings=master_rows)
    JOBS[name](spark, write_input_batch(range(20_000)), str(tmp_path / "out"))
    last_stage = max(get_input_rows_by_stage(spark))
    JOBS[name](spark, write_input_batch(range(20_007, 20_008)), str(tmp_path / "out"))
    assert (
        0
        < sum(
            n
            for stage, n in get_input_rows_by_stage(spark).items()
            if stage > last_stage
        )
        < 2000
    )


def test_product_is_removed_when_its_last_listing_changes_upc(spark, tmp_path):
    events = [(UPC_A, 1, UPC_A), (UPC_B, 2, UPC_B), (UPC_A, 0, UPC_B)]
    for sighting_id, (upc, hours, expected_upc) in enumerate(events):
        sighting = make_listing(
            "u", sighting_id=sighting_id, upc=upc, captured_at=at(hours)
        )
        input_dir = write_tables(tmp_path / "in", crawl_listings=[sighting])
        assert collect_rows(
            fair_prices_stream(spark, input_dir, str(tmp_path / "out")), "upc"
        ) == [(expected_upc,)]


def test_alerts_use_initial_price_snapshot(spark, tmp_path):
    output = str(tmp_path / "out")
    input_dir = write_tables(
        tmp_path / "in", master_listings=[make_listing("a", price=50.0)]
    )
    lead_alerts_stream(spark, input_dir, output)
    low_price_rows = [make_listing("b", row_id=2, price=-500.0)]
    write_tables(
        tmp_path / "in",
        master_listings=low_price_rows,
        crawl_listings=[make_listing("c")],
    )
    assert collect_rows(
        lead_alerts_stream(spark, input_dir, output), "url", "mean_price"
    ) == [("c", 50.0)]


def test_24_hour_join_window_includes_both_bounds(spark, tmp_path):
    pages = [
        page("u", fetched_at=at(hours)) for hours in (4.999, 5, 5.0005, 29, 29.0001)
    ]
    sightings = [make_listing("u", upc="no upc", captured_at=at(5))]
    input_dir = write_tables(tmp_path, crawl_listings=sightings, listing_pages=pages)
    delays = collect_rows(
        sighting_codes_stream(spark, input_dir), "page_id", "delay_seconds"
    )
    assert delays == [(2, 0), (3, 1), (4, 86_400)]


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in")
    output = str(tmp_path / "out")
    options = {"poll_interval": "1 second"}
    stream_thread = threading.Thread(
        target=autosave_ingest_stream, args=(spark, input_dir, output), kwargs=options
    )
    stream_thread.start()
    try:
        for n_urls, url in enumerate("ab", 1):
            write_tables(
                tmp_path / "in",
                search_responses=[response(item(url), response_id=n_urls)],
            )
            deadline = time.monotonic() + 120
            while CrawlFolder(spark, output).master.read().count() < n_urls:
                assert stream_thread.is_alive() and time.monotonic() < deadline
                time.sleep(0.5)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
