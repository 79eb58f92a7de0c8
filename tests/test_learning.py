"""Tests for the ML models: holdout accuracy, label leakage, and edge-case or sparse input."""

import random

import numpy as np
import pandas as pd
import pytest

from offerloom.learning.categories import categorise_products
from offerloom.learning.conditions import predict_conditions
from offerloom.learning.mismatches import flag_mismatched_listings
from offerloom.learning.prices import predict_prices
from offerloom.learning.products import predict_upcs
from offerloom.learning.scrape_success import predict_scrape_success
from offerloom.plans import learning
from offerloom.plans.shared_sql import LISTINGS
from tests.builders import (
    NAN,
    UPC_A,
    UPC_C,
    make_listing,
    make_listings_df,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.odd_crawl import generate_edge_case_crawl


@pytest.fixture(scope="module")
def training(crawl_data) -> pd.DataFrame:
    columns, rows = run_sql(f"{LISTINGS} AND row_id % 5 <> 0", crawl_data)
    return pd.DataFrame(rows, columns=columns)


def held_out(predictions_df) -> pd.DataFrame:
    holdout = predictions_df.where("fold = 'held_out'").toPandas()
    assert len(holdout) >= 500
    return holdout


def test_price_model_beats_median_baseline(spark, crawl_data, training):
    holdout = held_out(learning.learn_price_from_title(spark, crawl_data))
    error = np.log(holdout.predicted_price / holdout.price).abs().mean()
    assert error < 0.5 * np.log(training.price.median() / holdout.price).abs().mean()


def test_upc_model_identifies_most_products_from_title(spark, crawl_data, training):
    holdout = held_out(learning.learn_upc_from_title(spark, crawl_data))
    assert set(holdout.predicted_upc.dropna()) <= set(training.upc)
    frequent = holdout[holdout.upc.map(training.upc.value_counts()) >= 3]
    assert (frequent.predicted_upc == frequent.upc).mean() > 0.9


def test_condition_model_beats_majority_class_baseline(spark, crawl_data, training):
    holdout = held_out(learning.learn_missing_condition(spark, crawl_data))
    baseline = (holdout.condition_id == training.condition_id.mode()[0]).mean()
    assert (holdout.predicted_condition == holdout.condition_id).mean() > baseline + 0.3


@pytest.mark.parametrize("n_labels, n_cues", [(4, 600), (40, 40)])
def test_condition_model_handles_rare_features_and_many_classes(
    spark, n_labels, n_cues
):
    rng, rows = random.Random(19), []
    for n in range(12_000):
        cue = rng.randrange(n_cues)
        noise_tokens = rng.sample(range(450), 8)
        title = " ".join([f"cue{cue}", *map(str, noise_tokens)])
        rows.append(
            make_listing(f"u{n}", title=title, condition_id=str(cue % n_labels))
        )
    result = held_out(predict_conditions(make_listings_df(spark, rows)))
    assert result.predicted_condition.nunique() == n_labels
    assert (result.predicted_condition == result.condition_id).mean() > 0.99


def test_price_model_uses_rare_condition_despite_many_frequent_tokens(spark):
    rng, rows = random.Random(20), []
    for n in range(12_000):
        overrides = (
            {"condition_id": "7000", "price": 1.0} if n % 121 == 0 else {"price": 100.0}
        )
        rows.append(
            make_listing(
                f"u{n}",
                title=" ".join(map(str, rng.sample(range(450), 8))),
                **overrides,
            )
        )
    result = held_out(predict_prices(make_listings_df(spark, rows)))
    assert result[result.price == 1].predicted_price.median() < 5


def test_scrape_success_model_ranks_pages_with_codes_higher(spark, crawl_data):
    holdout = held_out(learning.learn_scrape_success(spark, crawl_data))
    labels = holdout.has_code.astype(bool)
    positives = holdout.probability[labels].to_numpy()
    negatives = holdout.probability[~labels].to_numpy()
    assert (positives[:, None] > negatives).mean() > 0.78
    assert ((holdout.probability - labels) ** 2).mean() < 0.7 * labels.var()


@pytest.fixture(scope="module")
def named_by_url(crawl_data) -> pd.DataFrame:
    """Return each URL's brand and category (unseen by the models) and their mode per product."""
    names_sql = (
        f"SELECT url, upc, split_part(lower(url), '/', 5) AS name FROM ({LISTINGS})"
    )
    columns, rows = run_sql(
        f"SELECT *, mode(name) OVER (PARTITION BY upc) AS usual FROM ({names_sql})",
        crawl_data,
    )
    return pd.DataFrame(rows, columns=columns)


def test_categories_match_url_labels_on_realistic_crawl(
    spark, crawl_data, named_by_url
):
    products = learning.learn_product_categories(spark, crawl_data).toPandas()
    products = products.merge(named_by_url.drop_duplicates("upc"), on="upc")
    expected_categories = products.usual.str.partition("-")[2].str.replace("-", " ")
    assert (products.category == expected_categories).mean() > 0.95


def test_flags_wrong_product_listings_on_realistic_crawl(
    spark, crawl_data, named_by_url
):
    predictions = learning.learn_mismatched_listings(spark, crawl_data).toPandas()
    predictions = predictions.merge(named_by_url, on="url")
    is_other_product = predictions.name != predictions.usual
    assert predictions.is_mismatched[is_other_product].mean() > 0.8
    assert is_other_product[predictions.reason == "other_product"].mean() > 0.9


@pytest.mark.parametrize(
    "model, other_label, inputs",
    [
        (predict_prices, {"price": 77.0}, ("title", "condition_id")),
        (predict_upcs, {"upc": UPC_C}, ("title",)),
        (predict_conditions, {"condition_id": "7000"}, ("title", "price")),
        (predict_scrape_success, {"upc": UPC_C}, ("url",)),
    ],
)
def test_predicts_edge_case_rows_without_holdout_label_leakage(
    spark, model, other_label, inputs
):
    rows = {
        row["url"]: row
        for row in generate_edge_case_crawl(seed=5)["master_listings"]
        if row["url"]
    }
    result = model(make_listings_df(spark, list(rows.values()))).collect()
    prediction_by_input = {}
    for row in result:
        key = tuple(repr(rows[row.url][name]) for name in inputs)
        assert prediction_by_input.setdefault(key, row[-1]) == row[-1]
        assert row[-1] is not None or model is predict_upcs

    relabelled = {
        row.url: rows[row.url] | other_label for row in result if row.fold == "held_out"
    }
    assert relabelled
    rerun = model(make_listings_df(spark, list((rows | relabelled).values()))).collect()
    assert_same_rows(
        [(row.url, row[-1]) for row in rerun], [(row.url, row[-1]) for row in result]
    )


@pytest.mark.parametrize(
    "model, expected",
    [
        (predict_prices, 10.0),
        (predict_upcs, UPC_A),
        (predict_conditions, "1000"),
        (predict_scrape_success, 1.0),
    ],
)
def test_handles_training_fold_with_single_label(spark, model, expected):
    rows = [make_listing(f"u{n}", url_check="yes") for n in range(1, 6)]
    holdout_row = model(make_listings_df(spark, rows)).where("url = 'u5'").first()
    assert holdout_row[-1] == pytest.approx(expected)


@pytest.fixture(scope="module")
def shop() -> list[dict]:
    """Return synthetic listings for 48 products, with product ``kind`` and listing ``defect`` labels."""
    rng = random.Random(16)
    categories = ["kettle", "tent", "rice cooker", "lamp"]
    products = [
        (f"{n + 1:012d}", f"brand{n // 4}", categories[n % 4], rng.uniform(20, 90))
        for n in range(48)
    ]
    rows = []
    for index, (upc, _, upc_category, _) in enumerate(products):
        for defect in [None] * 9 + [rng.choice(["lot", "accessory", "other_product"])]:
            code, brand, category, price = products[
                index - 5 * (defect == "other_product")
            ]
            variants = {"lot": ("bundle", 3), "accessory": ("strap", 0.2)}
            prefix, defect_factor = variants.get(defect, ("", 1))
            condition, condition_factor = rng.choice(
                [("1000", 1), ("1000", 1), ("7000", 0.3)]
            )
            extra_tokens = rng.sample(
                [f"m-{code[-2:]}", f"m-{code[-2:]}", "red", "rare", "boxed"], 2
            )
            title = " ".join(
                [
                    prefix,
                    brand,
                    category,
                    *extra_tokens,
                    "broken" * (condition == "7000"),
                ]
            )
            price *= defect_factor * condition_factor * rng.uniform(0.9, 1.1)
            row = make_listing(
                f"u{len(rows)}",
                upc=upc,
                title=title,
                price=price,
                condition_id=condition,
            )
            rows.append(row | {"kind": upc_category, "defect": defect})
    untitled = make_listing("untitled", upc=UPC_C, title=None, price=NAN)
    return [*rows, untitled | {"kind": "uncategorised", "defect": None}]


def test_categories_match_synthetic_labels(spark, shop):
    result = categorise_products(
        make_listings_df(spark, [*shop, make_listing("uncoded", upc="no upc")])
    )
    assert collect_rows(result, "upc", "category") == sorted(
        {(row["upc"], row["kind"]) for row in shop}
    )
    assert set(collect_rows(result, "category_products", "category_listings")) == {
        (12, 120),
        (1, 1),
    }


def test_flags_lots_accessories_and_other_products_but_not_broken_items(spark, shop):
    result = flag_mismatched_listings(make_listings_df(spark, shop))
    expected = [(row["url"], row["defect"], row["defect"] is not None) for row in shop]
    assert_same_rows(result.select("url", "reason", "is_mismatched"), expected)


def test_vetted_leads_include_only_genuine_bargains(spark, shop, tmp_path):
    base_listing = max(
        (row for row in shop[:-1] if not row["defect"]), key=lambda row: row["price"]
    )
    bargain = base_listing | {"url": "bargain", "price": base_listing["price"] / 2}
    data_dir = write_tables(tmp_path, master_listings=[*shop, bargain])
    assert collect_rows(learning.vetted_leads(spark, data_dir), "url") == [("bargain",)]
