"""Tests that compare monitoring estimates and summaries with exact counts."""

from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

from offerloom.operators.monitoring import (
    build_url_bloom_filter,
    estimate_catalog_growth,
    with_maybe_known,
)
from offerloom.plans import monitoring
from offerloom.plans.shared_sql import is_valid_code_sql
from tests.builders import at, make_listing, make_listings_df, write_tables
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.odd_crawl import generate_edge_case_crawl


@pytest.fixture(scope="module", params=["realistic", "odd"])
def data(request, crawl_data, tmp_path_factory) -> str:
    if request.param == "realistic":
        return crawl_data
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_crawl(seed=2)
    )


def test_growth_estimates_are_close_to_exact_counts(spark, data):
    sql = f"""
    SELECT date_trunc('week', captured_at)::DATE, url, CASE WHEN {is_valid_code_sql("upc")} THEN upc END
    FROM (SELECT * FROM master_listings UNION ALL SELECT * FROM crawl_listings)
    WHERE captured_at IS NOT NULL
    """
    rows = run_sql(sql, data)[1]
    weeks = monitoring.approx_catalog_growth(spark, data).collect()
    assert sorted(week.week_start for week in weeks) == sorted({row[0] for row in rows})
    for week in weeks:
        for name, col_index in (("urls", 1), ("upcs", 2)):
            weekly = {row[col_index] for row in rows if row[0] == week.week_start} - {
                None
            }
            cumulative = {
                row[col_index] for row in rows if row[0] <= week.week_start
            } - {None}
            assert week[f"week_{name}"] == pytest.approx(len(weekly), rel=0.03)
            assert week[f"total_{name}"] == pytest.approx(len(cumulative), rel=0.03)


def test_growth_ignores_missing_values_but_counts_empty_url(spark):
    rows = [
        make_listing(None, upc="no upc"),
        *[make_listing("", captured_at=at(168))] * 3,
    ]
    result = estimate_catalog_growth(make_listings_df(spark, rows))
    assert collect_rows(result) == [
        (at().date(), 0, 0, 0, 0),
        (at(168).date(), 1, 1, 1, 1),
    ]


def test_frequent_values_are_counted_exactly(spark, data):
    sql = f"""
    SELECT url, nullif(username, 'unfound') AS username,
      CASE WHEN {is_valid_code_sql("upc")} THEN upc END AS upc
    FROM (SELECT DISTINCT * FROM crawl_listings)
    """
    columns, rows = run_sql(sql, data)
    counts = Counter(
        pair for row in rows for pair in zip(columns, row) if pair[1] is not None
    )
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= 0.0015 * len(rows)
    ]
    assert_same_rows(monitoring.frequent_sightings(spark, data), expected)


def test_url_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data):
    sql = """
    SELECT url, count(DISTINCT sighting_id), count(row_id) > 0
    FROM crawl_listings LEFT JOIN master_listings USING (url) GROUP BY url
    """
    expected = sorted(run_sql(sql, data)[1])
    actual = sorted(monitoring.seen_url_filter(spark, data).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    confusion_matrix = Counter(
        (known, row.maybe_known) for (_, _, known), row in zip(expected, actual)
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 3


def test_url_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_urls_df(prefix: str):
        return spark.range(200_000).select(concat(lit(prefix), "id").alias("url"))

    build_url_bloom_filter(make_urls_df("known/")).write.parquet(
        str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 2 * 200_000
    )
    filter_df = spark.read.parquet(str(tmp_path / "filter"))
    assert (
        with_maybe_known(make_urls_df("KNOWN/"), filter_df)
        .filter("maybe_known")
        .count()
        < 0.005 * 200_000
    )
