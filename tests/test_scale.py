"""Tests for the query plan properties that keep jobs fast on large tables with skewed keys."""

import random
import re
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc, spark_partition_id, when

from offerloom.jobs import JOBS
from offerloom.operators import catalog, ordered, propagation, search, similar_titles
from offerloom.operators.keyed import lookup, prefilter_by_keys, split_by_group_size
from offerloom.sources.scratch import materialize
from offerloom.sources.tables import read_listings
from tests.builders import (
    UPC_A,
    UPC_B,
    UPC_C,
    at,
    make_df,
    make_listing,
    make_listings_df,
    write_tables,
)
from tests.compare import REFERENCE_SQL, assert_matches_sql, assert_same_rows
from tests.test_streams import get_input_rows_by_stage

NUM_ROWS = 120_000


def get_query_plan(df: DataFrame, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def get_largest_group_fraction(df: DataFrame, column: str) -> float:
    return max(row["count"] for row in df.groupBy(column).count().collect()) / NUM_ROWS


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("data"), master_listings=[make_listing("u")]
    )


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Disable automatic broadcast joins and return a DataFrame where half the rows share one key."""
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    key = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    return materialize(spark.range(NUM_ROWS, numPartitions=8).withColumn("key", key))


def test_join_to_aggregate_splits_skewed_partition(skewed):
    joined_df = lookup(
        skewed, skewed.groupBy("key").agg(avg("id").alias("mean")), ["key"]
    )
    tasks_df = joined_df.filter("id + mean >= 0").withColumn(
        "task", spark_partition_id()
    )
    assert get_largest_group_fraction(tasks_df, "task") < 0.15


@pytest.mark.parametrize("limit, n_large", [(1, NUM_ROWS / 2), (NUM_ROWS, None)])
def test_group_sizes_are_computed_once(spark, skewed, limit, n_large):
    last_stage = max(get_input_rows_by_stage(spark))
    small_df, large_df = split_by_group_size(
        skewed.replace("hot", None), ["key"], limit
    )
    assert (
        sum(
            n
            for stage, n in get_input_rows_by_stage(spark).items()
            if stage > last_stage
        )
        <= NUM_ROWS + 1
    )
    assert (None if large_df is None else large_df.count()) == n_large
    assert small_df.count() == NUM_ROWS - (n_large or 0)


def test_row_numbering_splits_skewed_group_into_balanced_blocks(skewed, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordered, "materialize", spy_materialize)
    numbered_df = ordered.number_rows(skewed, "number", ["id"], ["key"])
    assert (
        numbered_df.filter("key = 'hot' AND number = id / 2 + 1").count()
        == NUM_ROWS / 2
    )
    assert get_largest_group_fraction(materialized_dfs[0], "_block") < 0.1


def test_global_row_numbering_uses_balanced_blocks_and_one_shuffle(
    skewed, monkeypatch, capsys
):
    def check_and_materialize(df: DataFrame) -> DataFrame:
        assert get_query_plan(df, capsys, "simple").count("Exchange") == 1
        assert (
            get_largest_group_fraction(materialized_df := materialize(df), "_block")
            < 0.1
        )
        return materialized_df

    monkeypatch.setattr(ordered, "materialize", check_and_materialize)
    numbered_df = ordered.number_rows(skewed, "number", [desc("id")])
    assert numbered_df.filter(col("number") == NUM_ROWS - col("id")).count() == NUM_ROWS


@pytest.mark.parametrize(
    "name", ["fair_prices", "cheapest_first_page", "sample_per_upc", "page_text"]
)
def test_windows_apply_partial_group_limit_before_shuffle(spark, data, capsys, name):
    plan = get_query_plan(JOBS[name](spark, data), capsys, "simple")
    assert (
        len(re.findall("WindowGroupLimit .*Partial", plan))
        == plan.count("Window [")
        > 0
    )


@pytest.mark.parametrize("name", ["append_new_listings", "listing_price_history"])
def test_results_are_correct_after_shuffle_output_loss(
    spark, many_partitions, crawl_data, name
):
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: assert_matches_sql(
                JOBS[name](spark, crawl_data), REFERENCE_SQL[name], crawl_data
            )
        )
        # Mimic how the scheduler handles executor loss, staying one below the stage failure limit.
        for _ in range(3):
            wait([future], timeout=0.7)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        future.result()


@pytest.mark.parametrize(
    "n_template, n_extra, pool", [(18, 7, 100), (4, 5, 100), (20, 4, 10**9)]
)
def test_templated_titles_generate_few_candidate_pairs_per_title(
    spark, monkeypatch, n_template, n_extra, pool
):
    original_verify = similar_titles._verify
    pair_counts = []

    def spy_verify(pairs_df: DataFrame, titles_df: DataFrame) -> DataFrame:
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, titles_df)

    monkeypatch.setattr(similar_titles, "_verify", spy_verify)
    rng = random.Random(18)
    for n_titles in (1000, 8000):
        token_lists = (
            [*range(-n_template, 0), *rng.sample(range(pool), n_extra)]
            for _ in range(n_titles)
        )
        rows = [
            make_listing(
                f"u{n}", upc=UPC_A if n % 2 else None, title=" ".join(map(str, tokens))
            )
            for n, tokens in enumerate(token_lists)
        ]
        pair_counts.clear()
        similar_titles.find_similar_coded_listings(make_listings_df(spark, rows))
        assert sum(pair_counts) < 10 * n_titles


def test_pair_verification_does_not_shuffle_all_titles(
    spark, configure, monkeypatch, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_verify = similar_titles._verify
    shuffle_counts = set()
    dtypes = set()

    def spy_verify(pairs_df: DataFrame, titles_df: DataFrame) -> DataFrame:
        candidate_ids_df = materialize(pairs_df).select("row_id").distinct()
        plan = get_query_plan(
            titles_df.join(candidate_ids_df, "row_id", "left_semi"), capsys, "simple"
        )
        shuffle_counts.add(plan.count("ENSURE_REQUIREMENTS"))
        dtypes.update(dtype for _, dtype in titles_df.dtypes)
        return original_verify(pairs_df, titles_df)

    monkeypatch.setattr(similar_titles, "_verify", spy_verify)
    rows = [
        make_listing(f"u{n}", upc=UPC_A, title=f"a{n} b{n} c{n} d{n}")
        for n in range(200)
    ]
    rows.append(make_listing("uncoded", upc=None, title="a7 b7 c7 d7 new"))
    result = similar_titles.find_similar_coded_listings(make_listings_df(spark, rows))
    assert result.collect() == [("uncoded", "u7", UPC_A, 0.8)]
    assert shuffle_counts == {1} and not any("string" in dtype for dtype in dtypes)


def test_long_title_matches_overlapping_keywords_with_one_probe_per_token(
    spark, monkeypatch, capsys
):
    original_probes, probe_dfs = search._probes, []

    def spy_probes(*args: DataFrame) -> DataFrame:
        probe_dfs.append(original_probes(*args))
        return probe_dfs[-1]

    monkeypatch.setattr(search, "_probes", spy_probes)
    keys = [f"w{n} w{n + step}" for n in range(1000) for step in range(1, 10)]
    terms_df = make_df(
        spark, [("keyword", key) for key in keys], "query_kind string, query_key string"
    )
    title = " ".join(f"w{n}" for n in range(1000))
    matches_df = search.match_searches(
        terms_df, make_listings_df(spark, [make_listing("u", title=title)])
    )
    assert matches_df.count() == 9000 - 45
    assert probe_dfs[0].count() <= 1000 and set(dict(probe_dfs[0].dtypes).values()) == {
        "bigint"
    }
    assert not re.search(
        r"\) Exchange\nInput.*\bwords#", get_query_plan(probe_dfs[0], capsys)
    )


def test_each_propagation_pass_materializes_only_newly_coded_rows(spark, monkeypatch):
    row_counts = []

    def spy_materialize(df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(propagation, "materialize", spy_materialize)
    chain = [
        make_listing(
            f"u{n}",
            upc=None if n else UPC_A,
            title=f"t{n // 2}",
            ean=f"{(n + 1) // 2:08d}",
        )
        for n in range(13)
    ]
    disconnected = [
        make_listing(f"other{n}", upc=None, title=f"other{n}") for n in range(100)
    ]
    result = propagation.propagate_codes(make_listings_df(spark, chain + disconnected))
    assert set(result.collect()) == {(f"u{n}", UPC_A, n, 1) for n in range(1, 13)}
    assert max(row_counts[2:]) <= 2


def test_catalog_shuffles_small_product_groups_once(spark, capsys):
    products_df = catalog.product_catalog(
        make_listings_df(spark, [make_listing(url) for url in "abc"])
    )
    plan = get_query_plan(products_df, capsys, "simple")
    assert plan.count("Exchange") == 1 and "Expand" not in plan


@pytest.mark.parametrize("max_gathered, n_gathered", [(0, 0), (3, 8), (5, 13)])
def test_large_product_groups_skip_in_memory_aggregation_with_same_results(
    spark, many_partitions, monkeypatch, max_gathered, n_gathered
):
    original_aggregate = catalog._gathered_products
    row_counts = []

    def spy_aggregate(df: DataFrame) -> DataFrame:
        row_counts.append(df.count())
        return original_aggregate(df)

    monkeypatch.setattr(catalog, "_gathered_products", spy_aggregate)
    # Synthetic listings. The first two titles tie, and UTF-16 ordering would reverse them.
    rows = [
        make_listing("a", title="\U0001f525", ean="99999999", captured_at=at(3)),
        make_listing(
            "b", title="\uffee", ean="88888888", username="", captured_at=None
        ),
        *(make_listing(url, title="", ean="7", username="unfound") for url in "cde"),
        *[
            make_listing(
                "f", upc=UPC_B, title=None, ean=None, username=None, captured_at=None
            )
        ]
        * 3,
        *(
            make_listing(url, upc=UPC_C, title=title)
            for url, title in zip("ghi", "zaz")
        ),
        *(make_listing(url, upc="33333333") for url in "jk"),
        *(make_listing(url, upc=upc) for url in "lmn" for upc in (None, "no upc")),
    ]
    products_df = catalog.product_catalog(
        make_listings_df(spark, rows), max_gathered=max_gathered
    )
    expected = [
        (UPC_A, "\uffee", "88888888", 5, 2, at(0), at(3)),
        (UPC_B, None, None, 3, 0, None, None),
        (UPC_C, "z", None, 3, 1, at(0), at(0)),
    ]
    assert_same_rows(products_df, expected)
    assert row_counts == [n_gathered]


def test_exploded_rows_are_not_broadcast(spark, data, capsys):
    plan = get_query_plan(JOBS["learn_upc_from_title"](spark, data), capsys, "simple")
    (join,) = (
        line for line in plan.splitlines() if "Join" in line and "feature#" in line
    )
    assert "SortMergeJoin" in join or "LeftOuter" in join


@pytest.mark.parametrize(
    "max_words, most_kept", [(1, 20_000), (250, 1300), (10**6, 1000)]
)
def test_size_limited_prefilter_has_no_false_negatives(spark, max_words, most_kept):
    filtered_df = prefilter_by_keys(
        spark.range(20_000), spark.range(1000), "id", max_words
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000
        and filtered_df.count() <= most_kept
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data, capsys):
    prices_plan = get_query_plan(JOBS["fair_prices"](spark, data), capsys)
    assert (
        "ReadSchema: struct<row_id:bigint,upc:string,url:string,price:double>"
        in prices_plan
    )
    assert "EqualTo(search_mode,paged)" in get_query_plan(
        JOBS["page_request_grid"](spark, data), capsys
    )


@pytest.mark.parametrize(
    "name, parser, document",
    [
        ("parse_items_lenient", "from_xml(", "body#"),
        ("recover_missed_codes", "(script|", "html#"),
    ],
)
def test_documents_are_parsed_once_and_never_shuffled(
    spark, data, capsys, name, parser, document
):
    plan = get_query_plan(JOBS[name](spark, data), capsys)
    assert plan.count(parser) == 1 and "Python" not in plan
    (exchange_input,) = re.findall(r"\) Exchange\nInput.*", plan)
    assert document not in exchange_input


def test_saved_master_reads_without_shuffle_and_appends_without_rewrite(
    spark, data, tmp_path, capsys
):
    output_dir = tmp_path / "out"
    JOBS["compact_master"](spark, data, str(output_dir))
    crawl_dir = write_tables(
        tmp_path / "in", crawl_listings=[make_listing("u"), make_listing("new")]
    )
    JOBS["append_new_listings"](spark, crawl_dir, str(output_dir))
    version_dirs = (output_dir / "master").glob("v*")
    assert [spark.read.parquet(str(path)).count() for path in version_dirs] == [1, 1]
    assert "Exchange" not in get_query_plan(
        read_listings(spark, str(output_dir)), capsys
    )
