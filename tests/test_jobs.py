"""Test batch job outputs, idempotency, recovery after failure and job chaining."""

import re

import pytest

from offerloom.jobs import JOBS
from offerloom.plans import crawl_jobs, csv_jobs, master_jobs, pricing
from offerloom.plans.responses import rejected_items
from offerloom.sources.tables import read_master
from tests.builders import (
    UPC_A,
    UPC_B,
    UPC_C,
    at,
    item,
    make_listing,
    page,
    response,
    write_tables,
)
from tests.compare import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)
from tests.odd_crawl import generate_edge_case_crawl


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_crawl(seed=3)
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def read_saved_output(spark, tmp_path, pattern: str):
    (path,) = (tmp_path / "out").glob(pattern)
    return spark.read.parquet(str(path))


@pytest.mark.parametrize(
    "name",
    [
        "keyword_crawl_job",
        "store_sample_job",
        "upc_lookup_job",
        "resume_enrichment_job",
        "first_run_master",
        "merge_codes",
        "refresh_master_latest",
    ],
)
def test_job_is_idempotent(spark, data, output, name):
    JOBS[name](spark, data, output)
    initial_rows = read_master(spark, output).collect()
    assert (
        len({row.row_id for row in initial_rows})
        == len({row.url for row in initial_rows})
        == len(initial_rows)
    )
    JOBS[name](spark, data, output)
    assert_same_rows(read_master(spark, output), initial_rows)


@pytest.mark.parametrize(
    "name, save, n_earlier",
    [
        ("keyword_crawl_job", "/master/", 0),
        ("upc_topup_job", "/backups/", 0),
        ("keyword_sample_job", "-upsert/", 0),
        ("crawl_to_leads", "/leads/", 0),
        ("incremental_fair_prices", "-upsert/", 0),
        ("resume_enrichment_job", "/master/", 0),
        *(
            ("resume_enrichment_job", save, n)
            for save in ("-upsert/", "/runs/")
            for n in (0, 1)
        ),
    ],
)
def test_restart_after_failure_matches_uninterrupted_run(
    spark, data, output, stop_at, name, save, n_earlier
):
    stop_at(save, n_earlier)
    with pytest.raises(RuntimeError, match="on purpose"):
        JOBS[name](spark, data, output)
    assert_matches_sql(JOBS[name](spark, data, output), REFERENCE_SQL[name], data)


@pytest.mark.parametrize(
    "name, copy",
    [("keyword_crawl_job", "staging/*"), ("keyword_sample_job", "backups/*")],
)
def test_new_rows_are_saved_before_codes_are_merged(
    spark, tmp_path, output, name, copy
):
    data_dir = write_tables(
        tmp_path / "in",
        search_responses=[
            response(item("U1"), search_mode=mode) for mode in ("cursor", "paged")
        ],
        search_terms=[{"query_kind": "keyword", "query_key": "kettle"}],
        listing_pages=[page("u1")],
    )
    assert collect_rows(JOBS[name](spark, data_dir, output), "url", "upc") == [
        ("u1", UPC_A)
    ]
    assert collect_rows(read_saved_output(spark, tmp_path, copy), "url", "upc") == [
        ("u1", "no upc")
    ]
    assert all(
        re.fullmatch("[0-9]{14}", path.name) for path in tmp_path.glob("out/backups/*")
    )


def test_master_is_built_incrementally_and_feeds_reports(spark, tmp_path, output):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    write_tables(
        first_dir,
        fill=False,
        search_responses=[response(item("b"), item("a"))],
        listing_pages=[],
    )
    responses = [response(item("a", "1"), item("c", "40"))]
    write_tables(
        second_dir,
        fill=False,
        search_responses=responses,
        listing_pages=[page("a"), page("c")],
    )

    crawl_jobs.keyword_crawl_job(spark, str(first_dir), output)
    result_df = crawl_jobs.keyword_crawl_job(spark, str(second_dir), output)
    assert collect_rows(result_df.filter("is_new"), "url") == [("c",)]
    expected = [(1, "b", "no upc", 10.0), (2, "a", UPC_A, 10.0), (3, "c", UPC_A, 40.0)]
    compacted_df = master_jobs.compact_master(spark, output, output)
    assert collect_rows(compacted_df, "row_id", "url", "upc", "price") == expected
    assert collect_rows(pricing.fair_prices(spark, output), "upc", "mean_price") == [
        (UPC_A, 25.0)
    ]


def test_empty_input_does_not_overwrite_existing_master(spark, tmp_path, output):
    master_jobs.first_run_master(
        spark, write_tables(tmp_path / "a", crawl_listings=[make_listing("u")]), output
    )
    result_df = master_jobs.first_run_master(
        spark, write_tables(tmp_path / "b"), output
    )
    assert collect_rows(result_df, "url") == [("u",)]


def test_resumed_enrichment_preserves_rows_resolved_in_first_run(spark, tmp_path):
    refetched_at = at(24 * 20)
    pages = [
        page("early", "none"),
        page("early", fetched_at=refetched_at),
        page("never", None),
    ]
    pages += [page("retried", None), page("retried", fetched_at=refetched_at)]
    rows = [make_listing(url, upc="no upc") for url in ("early", "retried", "never")]
    data_dir = write_tables(tmp_path, master_listings=rows, listing_pages=pages)
    resolved_rows = [("early", "not a number", 1), ("retried", UPC_A, 2)]
    for _ in range(2):
        result_df = crawl_jobs.resume_enrichment_job(
            spark, data_dir, str(tmp_path / "out")
        )
        actual_df = result_df.select("url", "upc", "settled_in_run")
        assert_same_rows(actual_df, [*resolved_rows, ("never", "no upc", None)])


def test_incremental_statistics_count_each_crawl_exactly_once(spark, tmp_path, output):
    master_rows = [
        make_listing("a", price=10.0),
        make_listing("b", price=20.0),
        make_listing("c", upc=UPC_C),
    ]
    first_crawl = [
        make_listing("a", price=99.0),
        make_listing("d", price=30.0),
        make_listing("e", upc="no upc"),
    ]
    second_crawl = [make_listing("d", price=99.0), make_listing("e")]
    second_crawl += [make_listing("f", price=40.0), make_listing("g", upc=UPC_B)]
    for run_no, crawl in enumerate([first_crawl, second_crawl, second_crawl]):
        data_dir = write_tables(
            tmp_path / str(run_no), master_listings=master_rows, crawl_listings=crawl
        )
        result_df = pricing.incremental_fair_prices(spark, data_dir, output)
    expected = [
        (UPC_A, 25.0, (500 / 3) ** 0.5, 10.0, 4, 2),
        (UPC_B, 10.0, None, 10.0, 1, 1),
    ]
    assert_same_rows(result_df, [*expected, (UPC_C, 10.0, None, 10.0, 1, 0)])


def test_malformed_csv_records_are_quarantined_with_reason(spark, tmp_path, output):
    # Synthetic records, intentionally malformed.
    files = {"a.csv": ["URL,Price", "u,1", 'u",1', "u"], "b.csv": ['"URL', "u"]}
    records = [
        dict(folder="f", file_name=name, record_text=t)
        for name in files
        for t in files[name]
    ]
    result_df = csv_jobs.import_master_csv(
        spark, write_tables(tmp_path / "in", csv_records=records), output
    )
    assert collect_rows(result_df, "record_id", "url", "price", "title") == [
        (2, "u", 1.0, None)
    ]
    quarantine_df = read_saved_output(spark, tmp_path, "csv_quarantine/*")
    assert collect_rows(quarantine_df, "file_name", "reason", "record_text") == [
        ("a.csv", "broken_quotes", 'u",1'),
        ("a.csv", "wrong_field_count", "u"),
        ("b.csv", "broken_header", "u"),
    ]


def test_rejected_responses_and_items_are_quarantined_with_raw_payload(
    spark, tmp_path, output
):
    responses = [response(body="<cut"), response(item("u"), item("v", "10d"))]
    rejected_items(
        spark, write_tables(tmp_path / "in", search_responses=responses), output
    )
    raw_by_reason = dict(
        collect_rows(
            read_saved_output(spark, tmp_path, "response_quarantine/*"), "reason", "raw"
        )
    )
    assert raw_by_reason.keys() == {"malformed", "bad_price"}
    assert (
        raw_by_reason["malformed"] == "<cut" and '"10d"' in raw_by_reason["bad_price"]
    )
