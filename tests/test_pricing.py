"""Tests for fair prices and leads: boundary cases, and estimates compared with exact values."""

import math
import random
import statistics
from collections import defaultdict

import pytest

from offerloom.operators import clipping, leads, pricing
from offerloom.plans import pricing as plans
from offerloom.plans.leads import price_leads_job
from offerloom.plans.shared_sql import PRICED_LISTINGS
from tests.builders import (
    NAN,
    UPC_A,
    UPC_B,
    UPC_C,
    make_df,
    make_listing,
    make_listings_df,
    write_tables,
)
from tests.compare import (
    REFERENCE_SQL,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def products(crawl_data) -> dict[str, list[tuple]]:
    """Return the realistic crawl's (row_id, price, url) tuples, grouped by UPC."""
    rows_by_upc = defaultdict(list)
    for upc, *row in run_sql(
        f"SELECT upc, row_id, price, url FROM ({PRICED_LISTINGS})", crawl_data
    )[1]:
        rows_by_upc[upc].append(tuple(row))
    return rows_by_upc


def test_stddev_is_null_for_single_price_and_zero_for_equal_prices(spark):
    rows = [make_listing(f"a{n}", price=0.1 * 7) for n in range(41)]
    rows += [make_listing("b", upc=UPC_B), make_listing("c", upc=UPC_B, price=NAN)]
    rows += [
        make_listing("d", upc="not a number", ean=UPC_C),
        make_listing("e", upc=UPC_C, price=None),
    ]
    result = pricing.fair_prices(make_listings_df(spark, rows).repartition(7))
    assert collect_rows(result, "upc", "std_price", "n_listings") == [
        (UPC_A, 0.0, 41),
        (UPC_B, None, 1),
    ]


def test_extreme_prices_do_not_overflow_statistics(spark):
    prices = [21.0] * 30 + [1e200, 1.7e308, 1.7e308]
    df = make_df(
        spark, [(UPC_A, price) for price in prices], "upc string, price double"
    )
    expected = (UPC_A, statistics.mean(prices), statistics.stdev(prices), 21.0, 33)
    assert_same_rows(pricing.fair_prices(df), [expected])


def test_lead_thresholds_are_exclusive(spark):
    offers = {"at margin": (90.0, "9000"), "within noise": (90 - 1e-9, "9000")}
    offers |= {
        "untrusted": (89.99, "5000"),
        "unknown": (1.0, "unfound"),
        "lead": (89.99, "5001"),
    }
    rows = [
        make_listing(url, price=price, feedback=score)
        for url, (price, score) in offers.items()
    ]
    means_df = make_df(spark, [(UPC_A, 100.0)], "upc string, mean_price double")
    assert collect_rows(
        leads.find_leads(make_listings_df(spark, rows), means_df), "url"
    ) == [("lead",)]


def test_lead_thresholds_are_configurable(spark, tmp_path):
    rows = [
        make_listing("cheap", price=8.0, feedback="11"),
        make_listing("dear", price=12.0),
    ]
    data_dir = write_tables(tmp_path, master_listings=rows)
    assert collect_rows(
        price_leads_job(spark, data_dir, margin=1, min_feedback=10), "url"
    ) == [("cheap",)]


def test_resale_margins_find_competitors_after_long_same_seller_runs(
    spark, many_partitions, tmp_path
):
    rng = random.Random(7)
    sellers = ["ann"] * 25 + ["bob", "unfound", None]
    rows = [
        make_listing(
            f"u{n}",
            upc=rng.choice([UPC_A, UPC_A, UPC_B]),
            price=rng.randrange(60) * 2.0,
        )
        | {"username": rng.choice(sellers)}
        for n in range(400)
    ]
    rows += [
        make_listing("alone", upc=UPC_C),
        make_listing("own", upc=UPC_C, price=99.0),
    ]
    data_dir = write_tables(tmp_path, master_listings=rows)
    assert_matches_sql(
        leads.resale_margins(make_listings_df(spark, rows)),
        REFERENCE_SQL["resale_margins"],
        data_dir,
    )


@pytest.mark.parametrize("max_prices", [0, 61, clipping.MAX_PRICES_IN_MEMORY])
def test_sigma_clipping_matches_python_reference(spark, max_prices):
    rng = random.Random(8)
    prices = {
        UPC_A: [rng.uniform(20, 30) for _ in range(60)] + [-90.0, 1e3, 1e6],
        "99999999": [21 + n / 100 for n in range(30)] + [1e200, 1.7e308, 1.7e308],
        UPC_B: [5.0] * 11 + [6.0],
        UPC_C: [5.0] * 9 + [1e9],
        "00000000": [7.0],
    }
    expected = []
    for upc, remaining in prices.items():
        n_passes = 0
        while len(remaining) > 1:
            mean, threshold = (
                statistics.mean(remaining),
                3 * statistics.stdev(remaining) + 1e-7,
            )
            inliers = [price for price in remaining if abs(price - mean) <= threshold]
            if inliers == remaining:
                break
            remaining, n_passes = inliers, n_passes + 1
        summary = (
            statistics.mean(remaining),
            min(remaining),
            max(remaining),
            len(remaining),
        )
        expected.append((upc, *summary, len(prices[upc]) - len(remaining), n_passes))
    df = make_df(
        spark,
        [(upc, p) for upc in prices for p in prices[upc]],
        "upc string, price double",
    )
    assert_same_rows(clipping.sigma_clip_prices(df, max_prices=max_prices), expected)


def assert_quartiles_are_close(row, prices: list[float]) -> None:
    prices, size = sorted(prices), len(prices)
    assert row.n_listings == size and row.q25 <= row.q50 <= row.q75
    for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        ranks = (rank for rank, price in enumerate(prices, 1) if price == estimate)
        assert any(abs(rank - quantile * size) <= 0.01 * size + 1 for rank in ranks)


def test_approx_quartiles_for_every_product(spark, crawl_data, products):
    rows = plans.approx_price_quantiles(spark, crawl_data).collect()
    assert {row.upc for row in rows} == set(products)
    for row in rows:
        assert_quartiles_are_close(row, [price for _, price, _ in products[row.upc]])


def test_approx_quartiles_for_large_product_across_partitions(spark):
    rng = random.Random(9)
    prices = [rng.lognormvariate(3, 1) for _ in range(50_000)]
    df = make_df(
        spark, [(UPC_A, p) for p in [*prices, NAN, None]], "upc string, price double"
    )
    assert_quartiles_are_close(
        pricing.estimate_price_quartiles(df.repartition(40)).first(), prices
    )


def test_samples_are_complete_weighted_and_unbiased(spark, crawl_data, products):
    samples = defaultdict(set)
    for row in plans.sample_per_upc(spark, crawl_data).collect():
        size = len(products[row.upc])
        assert (row.n_listings, row.weight) == (size, size / min(size, 50))
        samples[row.upc].add((row.price, row.url))
    for upc, rows in products.items():
        assert len(samples[upc]) == min(len(rows), 50) and samples[upc] <= {
            row[1:] for row in rows
        }
    for sort_key in (lambda row: row[0], lambda row: row[1:]):
        percentile_ranks = [
            (rank - 0.5) / len(rows)
            for upc, rows in products.items()
            for rank, row in enumerate(sorted(rows, key=sort_key), 1)
            if len(rows) > 50 and row[1:] in samples[upc]
        ]
        assert abs(statistics.mean(percentile_ranks) - 0.5) <= 1.5 / math.sqrt(
            len(percentile_ranks)
        )


def test_samples_depend_on_seed_but_not_on_partitioning(spark):
    df = make_listings_df(spark, [make_listing(f"u{n}") for n in range(300)])
    sample = collect_rows(pricing.sample_per_product(df.coalesce(1)))
    assert sample == collect_rows(pricing.sample_per_product(df.repartition(7)))
    assert sample != collect_rows(pricing.sample_per_product(df, seed=1))
