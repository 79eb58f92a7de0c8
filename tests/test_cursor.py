"""Compare each price cursor strategy, selected by search size, with a Python reference loop."""

import random

import pytest

from offerloom.operators.cursor import compute_cursor_pages, compute_price_cursors
from offerloom.plans.responses import more_pages, price_cursor
from offerloom.streaming.calls import cursor_state_stream
from tests.builders import body, make_df, item, response, write_tables
from tests.compare import assert_same_rows, collect_rows

CALLS_SCHEMA = "response_id bigint, search_id bigint, page_no int, prices array<double>"


def advance_cursor(cursor: float, prices: list[float]) -> float:
    for price in prices:
        cursor = price + 0.5 if price >= cursor else cursor
    return cursor


def test_cursor_depends_on_price_order(spark):
    pages = [[10.0, 10.3, 4.0], [], [0.5], [1.0, 1.4, 1.5]]
    calls_df = make_df(
        spark, [(n, n, 1, prices) for n, prices in enumerate(pages)], CALLS_SCHEMA
    )
    cursors = collect_rows(compute_price_cursors(calls_df), "search_id", "cursor_after")
    assert cursors == [(0, 10.5), (1, 1.0), (2, 1.0), (3, 2.0)]


@pytest.mark.parametrize(
    "limits", [{}, {"max_calls": 9}, {"max_calls": 9, "max_prices": 12}]
)
def test_cursors_match_reference_implementation(spark, many_partitions, limits):
    rng = random.Random(5)
    calls = []
    for response_id in rng.sample(range(1000), 90):
        page_no = rng.randrange(25)
        prices = [
            page_no * 0.3 + rng.randrange(12) / 10 for _ in range(rng.randrange(5))
        ]
        calls.append((response_id, rng.choice([1] * 9 + [2, 2, 3]), page_no, prices))
    calls += [(1001, 1, 30, [1e17, 1e17, 2e17]), (1002, 1, 31, [3e17])]

    expected, cursors = [], {}
    for response_id, search_id, page_no, prices in sorted(
        calls, key=lambda c: (c[2], c[0])
    ):
        cursor_before = cursors.get(search_id, 1.0)
        cursors[search_id] = advance_cursor(cursor_before, prices)
        expected.append(
            (response_id, search_id, page_no, cursor_before, cursors[search_id])
        )
    assert_same_rows(
        compute_price_cursors(make_df(spark, calls, CALLS_SCHEMA), **limits), expected
    )


@pytest.mark.parametrize("limits", [{}, {"max_prices": 20}])
def test_pages_match_reference_implementation(spark, many_partitions, limits):
    rng = random.Random(6)
    prices_by_search = {
        "dense": [rng.uniform(0.5, 7) for _ in range(300)],
        "one price": [5.0] * 25,
        "exactly one page": [float(n) for n in range(1, 11)],
        "short": [1.0, 150.0, 150.5],
        "out of range": [0.99],
    }
    expected = []
    for key, prices in prices_by_search.items():
        remaining, cursor, page_no = sorted(p for p in prices if 1 <= p <= 150), 1.0, 1
        has_more = bool(remaining)
        while has_more:
            next_cursor = advance_cursor(cursor, remaining[:10])
            n_skipped = sum(price < next_cursor for price in remaining[10:])
            expected.append(
                (
                    key,
                    page_no,
                    cursor,
                    next_cursor,
                    len(remaining),
                    len(remaining[:10]),
                    n_skipped,
                )
            )
            has_more, page_no, cursor = len(remaining) >= 10, page_no + 1, next_cursor
            remaining = [price for price in remaining if price >= cursor]
    matches = [
        (key, price) for key, prices in prices_by_search.items() for price in prices
    ]
    matches_df = make_df(spark, matches, "key string, price double")
    assert_same_rows(
        compute_cursor_pages(matches_df, ["key"], page_size=10, **limits), expected
    )


def test_search_stops_at_call_limit(spark, tmp_path):
    calls = [
        response(page_no=n, body=body(item("u", str(n % 7)), total=200))
        for n in range(5002)
    ]
    data_dir = write_tables(tmp_path, search_responses=calls)
    assert collect_rows(
        more_pages(spark, data_dir).filter("NOT has_more"), "call_no"
    ) == [(5001,), (5002,)]
    assert (
        price_cursor(spark, data_dir).filter("cursor_after = 6.5").count() == 5002 - 6
    )
    assert collect_rows(cursor_state_stream(spark, data_dir)) == [(1, 6.5, 5002, True)]
