"""Brute-force checks of connected components, code propagation, title similarity and keyword search."""

import random
import re
from collections import Counter
from itertools import combinations, count

import pytest

from offerloom.operators.components import connected_components
from offerloom.operators.propagation import propagate_codes
from offerloom.operators.similar_titles import find_similar_coded_listings
from offerloom.plans import catalog
from offerloom.plans.search import search_listings
from offerloom.plans.shared_sql import LISTINGS
from tests.builders import (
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
def crawl_listings(crawl_data) -> list[dict]:
    columns, rows = run_sql(LISTINGS, crawl_data)
    return [dict(zip(columns, row)) for row in rows]


def is_valid_code(value: str | None) -> bool:
    return bool(re.fullmatch("[0-9]{8,}", value or ""))


def test_connected_components_on_path_star_and_random_graphs(
    spark, many_partitions, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = random.Random(10)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 300)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = frozenset(
                {a, b}.union(component_by_node.get(a, ()), component_by_node.get(b, ()))
            )
            component_by_node |= dict.fromkeys(merged, merged)

    edges_df = make_df(
        spark, [*edges, *edges[:9], (999, 999), (998, None)], "a int, b int"
    )
    labels = collect_rows(
        connected_components(edges_df, batches_per_chunk=1), "node", "component"
    )
    assert len(labels) == len(component_by_node)
    actual = {
        frozenset(node for node, other in labels if other == label)
        for _, label in labels
    }
    assert actual == set(component_by_node.values())


def reference_code_voting(rows: list[dict]) -> list[tuple]:
    codes = {row["url"]: row["upc"] for row in rows if is_valid_code(row["upc"])}
    results = []
    for pass_no in count(1):
        voters = [(row, codes[row["url"]]) for row in rows if row["url"] in codes]
        for row in [row for row in rows if row["url"] not in codes]:
            join_keys = ["title"] * bool(row["title"]) + ["ean"] * is_valid_code(
                row["ean"]
            )
            votes = Counter(
                upc
                for key in join_keys
                for voter, upc in voters
                if voter[key] == row[key]
            )
            if votes:
                codes[row["url"]] = min(votes, key=lambda upc: (-votes[upc], upc))
                results.append(
                    (row["url"], codes[row["url"]], pass_no, max(votes.values()))
                )
        if len(codes) == len(voters):
            return results


def test_propagation_matches_reference_on_realistic_crawl(
    spark, crawl_data, crawl_listings
):
    assert_same_rows(
        catalog.code_propagation(spark, crawl_data),
        reference_code_voting(crawl_listings),
    )


def test_propagation_matches_reference_on_random_graph(spark, many_partitions):
    rng = random.Random(11)
    rows = [
        make_listing(
            f"u{n}",
            upc=rng.choice([UPC_A, UPC_B, UPC_C] + ["no upc", None] * 8),
            title=rng.choice(["hot", "", None] + [f"t{rng.randrange(70)}"] * 9),
            ean=rng.choice([" ", None, UPC_A] + [f"{rng.randrange(70):08d}"] * 9),
        )
        for n in range(200)
    ]
    expected = reference_code_voting(rows)
    assert max(pass_no for _, _, pass_no, _ in expected) >= 3
    assert_same_rows(propagate_codes(make_listings_df(spark, rows)), expected)


def test_propagation_sums_title_and_ean_votes_before_ranking(spark):
    records = [(UPC_A, "t", " ")] * 3 + [(UPC_B, "other", "88888888")] * 3
    records += [(UPC_C, "t", "88888888")] * 2 + [("no upc", "t", "88888888")]
    rows = [
        make_listing(f"u{n}", upc=u, title=t, ean=e)
        for n, (u, t, e) in enumerate(records)
    ]
    assert collect_rows(propagate_codes(make_listings_df(spark, rows))) == [
        ("u8", UPC_C, 1, 4)
    ]


def assert_finds_every_similar_title(result, rows: list[dict]) -> None:
    tokens_by_url = {
        row["url"]: frozenset(re.findall(r"\S+", (row["title"] or "").lower(), re.A))
        for row in rows
    }
    codes = {row["url"]: row["upc"] for row in rows if is_valid_code(row["upc"])}
    candidates = {tokens_by_url[url] for url in codes}
    expected = [
        url
        for url, tokens in tokens_by_url.items()
        if tokens
        and url not in codes
        and any(5 * len(tokens & c) >= 4 * len(tokens | c) for c in candidates)
    ]
    matches = result.collect()
    assert expected and sorted(match.url for match in matches) == sorted(expected)
    for url, match_url, match_upc, similarity in matches:
        tokens, match_tokens = tokens_by_url[url], tokens_by_url[match_url]
        assert match_upc == codes[match_url]
        assert (
            similarity == len(tokens & match_tokens) / len(tokens | match_tokens) >= 0.8
        )


def test_similar_titles_on_realistic_crawl(spark, crawl_data, crawl_listings):
    assert_finds_every_similar_title(
        catalog.similar_title_codes(spark, crawl_data), crawl_listings
    )


def test_similar_titles_of_varying_length_near_threshold(spark, many_partitions):
    rng = random.Random(12)
    vocabulary = [f"w{n}" for n in range(150)]
    rows = [make_listing("none", upc=None, title=None)]
    rows += [
        make_listing("blank", upc="", title=" "),
        make_listing("blank, coded", title=" "),
    ]
    for group in range(500):
        shared_tokens = rng.sample(vocabulary, rng.randint(1, 32))
        for member, upc in enumerate([UPC_A, UPC_B, "no upc"]):
            title = " ".join(shared_tokens + rng.sample(vocabulary, rng.randrange(5)))
            rows.append(
                make_listing(
                    f"{group}/{member}",
                    upc=upc,
                    title=rng.choice([title, title.upper()]),
                )
            )
    assert_finds_every_similar_title(
        find_similar_coded_listings(make_listings_df(spark, rows)), rows
    )


def test_splitting_terminates_when_near_matches_share_rarest_tokens(spark):
    rng = random.Random(21)
    common = [f"c{n}" for n in range(30)]
    rare = [f"r{n}" for n in range(30)]
    titles = [rare + rng.sample(common, 12) for _ in range(40)]
    titles += [
        [*rng.sample(common, 20), *(f"{n}/{k}" for k in range(9))] for n in range(120)
    ]
    rows = [
        make_listing(f"u{n}", upc=UPC_A if n % 2 else None, title=" ".join(title))
        for n, title in enumerate(titles)
    ]
    assert_finds_every_similar_title(
        find_similar_coded_listings(make_listings_df(spark, rows)), rows
    )


def test_search_with_many_keywords_sharing_rarest_token(spark, tmp_path):
    rng = random.Random(13)
    vocabulary = list("abcdefgh")
    rows = [
        make_listing(f"u{n}", title=" ".join(rng.sample(vocabulary, n % 6)))
        for n in range(120)
    ]
    query_keys = [
        " ".join(tokens)
        for size in (1, 2, 3)
        for tokens in combinations([*vocabulary, "z"], size)
    ]
    terms = [
        {"query_kind": "keyword", "query_key": key} for key in [*query_keys, " B  a\tb"]
    ]
    data_dir = write_tables(tmp_path, master_listings=rows, search_terms=terms)
    assert_matches_sql(
        search_listings(spark, data_dir), REFERENCE_SQL["search_listings"], data_dir
    )
