"""Test report jobs on small synthetic datasets against hand-calculated expected values."""

from collections.abc import Callable
from datetime import date, datetime

import pytest

from offerloom.jobs import JOBS
from tests.builders import (
    INFINITY,
    NAN,
    UPC_A,
    UPC_B,
    UPC_C,
    at,
    body,
    item,
    make_listing,
    page,
    response,
    write_tables,
)
from tests.compare import assert_same_rows

DAY, WEEK = 24, 7 * 24


@pytest.fixture
def given(spark, tmp_path) -> Callable[..., Callable]:
    """Provide a factory that writes input tables and returns a function to run a job by name."""

    def make_job_runner(**tables: list[dict]) -> Callable:
        input_dir = write_tables(tmp_path, **tables)
        return lambda name, **options: JOBS[name](spark, input_dir, **options)

    return make_job_runner


def terms(*searches: tuple[str, str | None]) -> list[dict]:
    return [{"query_kind": kind, "query_key": key} for kind, key in searches]


def csv_file(file_name: str, *records: str, folder: str = "f") -> list[dict]:
    return [
        dict(folder=folder, file_name=file_name, record_text=text) for text in records
    ]


def test_lenient_and_strict_parsing(given):
    complete_item = item("HTTP://É", " 1e1 ", shipping_text="2.5", seller="Shop")
    partial_item = item("b", username=None, feedback=None, condition_id=None)
    invalid_items = (
        item("c", "10d"),
        item("d", "1,249.00"),
        item("e", shipping_text="NaN"),
        item(None),
    )
    lookup_fields = dict(query_kind="upc", query_key=UPC_B, search_mode="lookup")
    run_job = given(
        search_responses=[
            response(
                complete_item,
                *invalid_items,
                partial_item,
                captured_at=datetime(2024, 4, 1, 0, 0, 59),
            ),
            response(body=body(item("f"), total=None), **lookup_fields),
        ]
    )
    title, details = "acme kettle", ("1000", "9000")
    complete_row = (
        1,
        1,
        "no upc",
        "http://é",
        12.5,
        title,
        *details,
        "Shop",
        "ann",
        " ",
        at(),
        " ",
    )
    defaults = ("unfound", "unfound", "no store", "unfound")
    assert_same_rows(
        run_job("parse_items_lenient"),
        [
            complete_row,
            (1, 6, "no upc", "b", 10.0, title, *defaults, *complete_row[-3:]),
        ],
    )
    lookup_row = (
        2,
        1,
        UPC_B,
        "f",
        10.0,
        title,
        *details,
        "no store",
        "ann",
        " ",
        at(),
        "no",
    )
    assert_same_rows(run_job("parse_items_strict"), [complete_row, lookup_row])


def test_request_filters_and_cursors_with_default_and_custom_bounds(given):
    run_job = given(
        search_responses=[
            response(
                item("low", "0.5"),
                item("a", "20"),
                item("bid", "30", listing_type="Auction"),
            ),
            response(
                item("behind", "30.4"),
                item("b", "30.5"),
                item("dear", "150.1"),
                page_no=2,
            ),
            response(
                item("under", "24.9"), item("c", "25"), search_mode="paged", search_id=2
            ),
            response(item("d", "999"), search_mode="lookup", search_id=3),
        ]
    )
    filtered_df = run_job("listing_filter").select("url", "min_price")
    assert_same_rows(filtered_df, [("a", 1.0), ("b", 30.5), ("c", 25.0), ("d", None)])
    filtered_df = run_job(
        "listing_filter", start_price=0, max_price=151, step=1, paged_min_price=30
    )
    expected = [("low", 0.0), ("a", 0.0), ("dear", 31.0), ("d", None)]
    assert_same_rows(filtered_df.select("url", "min_price"), expected)
    cursors_df = run_job("price_cursor", start_price=25, step=5)
    assert_same_rows(cursors_df, [(1, 1, 1, 25.0, 35.0), (2, 1, 2, 35.0, 155.1)])
    has_more_df = run_job("more_pages", full_page=1, call_limit=1).select(
        "response_id", "has_more"
    )
    assert_same_rows(has_more_df, [(1, True), (2, False), (3, True), (4, True)])


def test_repairs_legacy_rows(given):
    records = (
        "a,12345678905.0,12.993.5,1000,pan,no",
        "b,12345678,25.00.0,7,x,yes",
        "c,,5unfound,,,",
    )
    header = "URL,UPC,Price,Title,Condition,URLcheck"
    expected = [
        (2, "a", UPC_A, 16.49, "pan", "1000", True, True, True),
        (3, "b", "12345678", 25.0, "7", "x", True, False, False),
        (4, "c", None, 5.0, None, None, True, False, False),
    ]
    run_job = given(csv_records=csv_file("master.csv", header, *records))
    assert_same_rows(run_job("repair_legacy_rows"), expected)


def test_legacy_backups_are_restored_and_compared(given):
    old_backup = "20240101000000_backup.csv"
    new_backup = "20240102000000_backup.csv"
    run_job = given(
        csv_records=csv_file(old_backup, "URL,Price", "gone,1", "same,2", "cut,3")
        + csv_file(
            new_backup, "Price,URL", "2,same", "2.5,cut", "9,cut", "4,new", "5,broken,"
        )
        + csv_file("master.csv", "URL", "ignored")
        + csv_file(old_backup, "URL,Price", "new,8", "far,6", folder="g")
    )
    restored_df = run_job("restore_from_backups").select(
        "url", "price", "folder", "n_folders"
    )
    expected = [
        ("same", 2.0, "f", 1),
        ("cut", 2.5, "f", 1),
        ("new", 4.0, "f", 2),
        ("far", 6.0, "g", 1),
    ]
    assert_same_rows(restored_df, expected)
    expected_changes = [
        ("gone", "removed", 1.0, None),
        ("cut", "changed", 3.0, 2.5),
        ("new", "added", None, 4.0),
    ]
    assert_same_rows(
        run_job("backup_diff").drop("old_upc", "new_upc"),
        [("f", new_backup, *c) for c in expected_changes],
    )


def test_weekly_scrape_report_outages_and_pending_urls(given):
    fetches = [("a", UPC_A), ("b", None), ("c", None), ("b", None), ("b", "n/a")]
    pages = [
        page(url, upc, fetched_at=at(hour)) for hour, (url, upc) in enumerate(fetches)
    ]
    pages += [
        page("d", html=b"", fetched_at=at(5)),
        page("c", None, fetched_at=at(WEEK)),
    ]
    run_job = given(
        listing_pages=[*pages, pages[2] | {"page_id": 3}],
        master_listings=[
            make_listing("coded"),
            *(make_listing(u, upc="no upc") for u in [*"bcdef", "coded"]),
        ],
        scrape_results=[{"url": "e", "upc": UPC_A}, {"url": "f", "upc": None}],
    )
    expected_weeks = [
        (date(2024, 4, 1), 6, 4, 3, 1, 1, 1, 0, 1 / 3),
        (date(2024, 4, 8), 1, 1, 1, 0, 0, 0, 0, None),
    ]
    assert_same_rows(run_job("weekly_scrape_report"), expected_weeks)
    expected_outages = [
        (2, at(1), at(3), at(4), 3, 2, 1),
        (7, at(WEEK), at(WEEK), None, 1, 1, 0),
    ]
    assert_same_rows(run_job("fetch_outages"), expected_outages)
    assert_same_rows(run_job("pending_urls"), zip("bcdef"))
    assert_same_rows(run_job("scrape_queue"), [("c", 2, at(WEEK)), ("f", 0, None)])


def test_upc_counts_stale_upcs_and_keyword_suggestions(given):
    upc_titles = [
        (UPC_B, "red pan"),
        (UPC_B, "Pan pan lid"),
        (UPC_A, "red"),
        (UPC_C, "cup"),
    ]
    searches = [
        (UPC_A, 5, body()),
        (UPC_C, 1, body()),
        (UPC_C, 9, None),
        ("99999999", 0, body()),
    ]
    run_job = given(
        master_listings=[
            make_listing("u", upc=u, title=t)
            for u, t in [*upc_titles, ("no upc", "x"), (None, "y")]
        ],
        search_responses=[
            response(query_kind="upc", query_key=key, captured_at=at(hour), body=text)
            for key, hour, text in searches
        ],
        search_terms=terms(
            ("keyword", " LID lid"), ("keyword", "red pan"), ("store", "cup")
        ),
    )
    expected_counts = [(UPC_B, 2, 1), (UPC_A, 1, 2), (UPC_C, 1, 3), ("no upc", 1, 4)]
    assert_same_rows(run_job("upc_counts"), expected_counts)
    expected_queue = [(UPC_B, 2, None, 1), (UPC_C, 1, at(1), 2), (UPC_A, 1, at(5), 3)]
    assert_same_rows(run_job("stale_upcs"), expected_queue)
    assert_same_rows(
        run_job("keyword_suggestions"),
        [("red", 2, 2, 1), ("cup", 1, 1, 2), ("pan", 1, 2, 3)],
    )


def test_request_grid_and_pending_call_schedule(given):
    calls = [
        ("pan", 1, 900),
        ("pan", 2, None),
        ("pan", 1, 301),
        ("pan", 100, None),
        ("cup", 7, 0),
    ]
    searches = (
        ("store", "Shop"),
        ("keyword", "pan"),
        ("keyword", "cup"),
        ("store", "Shop"),
    )
    run_job = given(
        search_terms=terms(*searches, ("keyword", " "), ("upc", UPC_A)),
        search_responses=[
            response(
                query_key=key,
                page_no=page_no,
                body=body(total=total),
                search_mode="paged",
            )
            for key, page_no, total in calls
        ],
    )
    grid_df = run_job("page_request_grid")
    assert grid_df.count() == 100 + 2 * 99
    expected_calls = [("pan", 1, 2, True), ("pan", 2, 1, False), ("cup", 7, 1, True)]
    assert_same_rows(
        grid_df.filter("n_calls > 0 OR answered").drop("query_kind"), expected_calls
    )
    expected_schedule = [("Shop", 1, None, 1, 1, 1), ("pan", 2, 301, 2, 1, 2)]
    expected_schedule += [("pan", 3, 301, 3, 1, 3), ("pan", 4, 301, 4, 2, 1)]
    assert_same_rows(
        run_job("call_schedule_job", allowance=1, n_accounts=3).drop("query_kind"),
        expected_schedule,
    )
    assert run_job("call_schedule_job", page_size=1).count() == 1 + 98


def test_new_url_is_attributed_to_first_search_that_returns_it(given):
    first_response = response(item("old"), item("a"), item("A"), query_key="pan")
    later_responses = response(body=None, query_key="pan", search_id=2), response(
        item("a"), query_key="cup"
    )
    run_job = given(
        master_listings=[make_listing("old")],
        search_responses=[
            first_response,
            *later_responses,
            first_response | {"response_id": 1},
        ],
    )
    expected = [
        ("keyword", "pan", 2, 2, 1, 3, 2, 1, 0.5),
        ("keyword", "cup", 1, 1, 0, 1, 1, 0, 0.0),
    ]
    assert_same_rows(run_job("search_yield"), expected)


def test_page_number_and_cursor_pagination(given):
    prices = {
        "c": 25.0,
        "b": 30.0,
        "a": 30.0,
        "cheap": 24.0,
        "dear": 200.0,
        "none": NAN,
    }
    rows = [make_listing(url, price=price) for url, price in prices.items()]
    run_job = given(
        master_listings=rows, search_terms=terms(("keyword", "KETTLE acme"))
    )
    pages_df = run_job("search_result_pages", page_size=2).drop(
        "query_kind", "query_key", "price"
    )
    assert_same_rows(
        pages_df, [("c", 1, 1, 4), ("a", 2, 1, 4), ("b", 3, 2, 4), ("dear", 4, 2, 4)]
    )
    assert run_job("search_result_pages", min_price=31).count() == 1
    first_page_df = run_job("cheapest_first_page", min_price=26, max_price=300).select(
        "url", "result_no"
    )
    assert_same_rows(first_page_df, [("a", 1), ("b", 2), ("dear", 3)])
    cursor_pages_df = run_job(
        "price_cursor_paging", page_size=1, start_price=25, max_price=500, step=10
    )
    expected = [(25.0, 35.0, 4, 2), (35.0, 210.0, 1, 0), (210.0, 210.0, 0, 0)]
    assert_same_rows(
        cursor_pages_df.select(
            "min_price", "next_min_price", "total_entries", "n_skipped"
        ),
        expected,
    )


def test_prices_by_ean_and_by_either_code(given):
    ean = f"0{UPC_A}"
    rows = [
        make_listing("a", price=1.0, ean=ean),
        make_listing("b", price=2.0, upc=UPC_A[1:]),
    ]
    rows += [
        make_listing("c", price=3.0, upc="no upc", ean=ean),
        make_listing("d", upc="00000000"),
    ]
    run_job = given(master_listings=[*rows, make_listing("a", price=99.0, ean=ean)])
    assert_same_rows(run_job("fair_prices_by_ean"), [(ean, 2.0, 2**0.5, 1.0, 2)])
    assert_same_rows(
        run_job("fair_prices_any_code"), [(UPC_A[1:], 2.0, 1.0, 1.0, 3, 1)]
    )


def test_weekly_price_trend_with_missing_weeks(given):
    prices = [
        (0, 10.0),
        (0, 20.0),
        (6 * DAY, 60.0),
        (WEEK, 4.0),
        (WEEK, 6.0),
        (4 * WEEK, 50.0),
    ]
    rows = [
        make_listing(f"u{n}", captured_at=at(h), price=p)
        for n, (h, p) in enumerate(prices)
    ]
    run_job = given(master_listings=[*rows, make_listing("undated", captured_at=None)])
    expected = [
        (UPC_A, date(2024, 4, 1), 3, 30.0, 20.0, 10.0, None, 30.0),
        (UPC_A, date(2024, 4, 8), 2, 5.0, 5.0, 4.0, 30.0, 20.0),
        (UPC_A, date(2024, 4, 29), 1, 50.0, 50.0, 50.0, None, 20.0),
    ]
    assert_same_rows(run_job("weekly_price_trend"), expected)


def test_reverted_price_starts_new_history_period(given):
    prices = [(4, 5.0), (0, 5.0), (1, NAN), (2, 5.0), (3, 4.0)]
    run_job = given(
        crawl_listings=[
            make_listing("u", captured_at=at(hour), price=p) for hour, p in prices
        ]
    )
    expected = [
        ("u", 1, 5.0, None, at(0), at(3), 2),
        ("u", 2, 4.0, 5.0, at(3), at(4), 1),
    ]
    assert_same_rows(
        run_job("listing_price_history"),
        [*expected, ("u", 3, 5.0, 4.0, at(4), None, 1)],
    )


# Listings for one product. The mean price is 50 overall and 60 for items in new condition.
MARKET_LISTINGS = [
    make_listing("first", price=90.0, username="bob", feedback="12", captured_at=at(0)),
    make_listing("fair", price=55.0, captured_at=at(1)),
    make_listing("bargain", price=35.0, captured_at=at(2)),
    make_listing(
        "broken", price=20.0, condition_id="7000", feedback="9001", captured_at=at(2)
    ),
]
PRICE_CUT_LISTINGS = [
    make_listing("fair", price=39.0, captured_at=at(9)),
    make_listing("bargain", price=1.0, captured_at=at(9)),
]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("leads_by_condition", [("bargain", UPC_A, "1000", 35.0, 60.0, 3)]),
        ("price_drop_leads", [("fair", UPC_A, 55.0, 39.0, 50.0, at(9))]),
        (
            "leads_as_of_capture",
            [
                ("fair", UPC_A, at(1), 55.0, 1, 90.0, 50.0, False),
                ("bargain", UPC_A, at(2), 35.0, 2, 72.5, 50.0, True),
                ("broken", UPC_A, at(2), 20.0, 2, 72.5, 50.0, True),
            ],
        ),
        (
            "resale_margins",
            [
                ("bargain", UPC_A, 35.0, "first", 90.0, 55.0),
                ("broken", UPC_A, 20.0, "first", 90.0, 70.0),
            ],
        ),
        (
            "seller_scorecard",
            [("ann", 3, 1, 9001, 2.2 / 3, 2), ("bob", 1, 1, 12, 1.8, 0)],
        ),
        (
            "crawl_to_leads",
            [
                ("bargain", UPC_A, 35.0, 50.0, 9000, False, False),
                ("broken", UPC_A, 20.0, 50.0, 9001, False, False),
            ],
        ),
        ("vetted_leads", [("bargain", UPC_A, "1000", 35.0, 60.0, 3)]),
    ],
)
def test_lead_reports_with_default_and_stricter_thresholds(given, name, expected):
    run_job = given(master_listings=MARKET_LISTINGS, crawl_listings=PRICE_CUT_LISTINGS)
    assert_same_rows(run_job(name), expected)
    for strict_options in ({"margin": 60}, {"min_feedback": 9001}):
        leads_df = run_job(name, **strict_options)
        leads_df = (
            leads_df.filter("n_leads > 0")
            if "n_leads" in leads_df.columns
            else leads_df
        )
        assert leads_df.isEmpty()


def test_catalog_coverage_product_catalog_and_relisted_duplicates(given):
    rows = [
        make_listing("a", title="Pan  lid", ean="88888888"),
        make_listing("b", title=" pan lid", price=9.0),
    ]
    rows += [
        make_listing(u, title="pot", username="unfound", captured_at=at(5))
        for u in "cd"
    ]
    rows += [
        make_listing("e", upc=UPC_B, title="pan lid", condition_id="3000"),
        make_listing("f", upc="no upc"),
    ]
    run_job = given(master_listings=[*rows, make_listing("a"), make_listing(None)])
    assert_same_rows(run_job("catalog_coverage"), [(6, 1, 5, 2, 1, 4)])
    assert_same_rows(
        run_job("product_catalog"), [(UPC_A, "pot", "88888888", 4, 1, at(0), at(5))]
    )
    assert_same_rows(run_job("relisted_duplicates"), [("b", 9.0, "a", 10.0, 2)])


def test_code_conflicts_ignore_leading_zeros(given):
    run_job = given(
        master_listings=[
            make_listing("a", upc="no upc"),
            make_listing("a"),
            make_listing("b"),
        ],
        crawl_listings=[
            make_listing("a", upc=UPC_B),
            make_listing("b", upc=f"0{UPC_A}"),
            make_listing("c"),
        ],
        scrape_results=[{"url": "b", "upc": "00000000"}, {"url": "c", "upc": UPC_C}],
    )
    expected = [
        ("a", 2, f"{UPC_B},{UPC_A[1:]}", "no upc"),
        ("c", 2, f"{UPC_A[1:]},{UPC_C}", None),
    ]
    assert_same_rows(run_job("code_conflicts"), expected)


def test_quality_profile_assigns_each_value_to_one_category(given):
    sentinel_row = make_listing(
        "u", upc="not in text", feedback="unfound", seller="no store", price=None
    )
    invalid_row = make_listing(
        "", upc="123", feedback="1.5", url_check="maybe", price=INFINITY, title=None
    )
    run_job = given(
        master_listings=[
            make_listing("u", feedback="-3", url_check="yes"),
            sentinel_row,
            invalid_row,
        ]
    )
    expected = [
        ("upc", 0, 1, 1, 1, 1),
        ("url", 0, 0, 1, 2, 1),
        ("price", 1, 0, 1, 1, 1),
    ]
    expected += [
        ("title", 1, 0, 0, 2, 1),
        ("feedback", 0, 1, 1, 1, 1),
        ("seller", 0, 1, 0, 2, 1),
    ]
    expected += [("ean", 0, 3, 0, 0, 0), ("url_check", 0, 1, 1, 1, 1)]
    expected += [
        (name, 0, 0, 0, 3, 1) for name in ("condition_id", "username", "captured_at")
    ]
    assert_same_rows(run_job("master_quality_profile"), expected)
