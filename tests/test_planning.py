"""Boundary tests for work list limits and API quotas."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string

from offerloom.operators import planning
from offerloom.plans.planning import collection_plan_job, low_sample_upcs
from offerloom.streaming.calls import quota_usage_stream
from tests.builders import at, make_listing, response, write_tables
from tests.compare import assert_same_rows, collect_rows


def test_low_sample_upc_thresholds(spark, tmp_path):
    rows = [
        make_listing("same url", upc=f"code {size}")
        for size in (29, 30, 49, 50)
        for _ in range(size)
    ]
    data_dir = write_tables(tmp_path, master_listings=rows)
    assert collect_rows(collection_plan_job(spark, data_dir)) == [("code 29", 29, 1, 1)]
    expected = [("code 29", 29, 21), ("code 30", 30, 20), ("code 49", 49, 1)]
    assert collect_rows(low_sample_upcs(spark, data_dir)) == expected


def test_account_and_batch_numbers_increment_at_limits(spark, many_partitions):
    master_df = spark.range(1, 100_010).select(
        col("id").alias("row_id"), format_string("%012d", "id").alias("upc")
    )
    plan_df = planning.build_collection_plan(master_df).filter(
        "queue_no = CAST(upc AS BIGINT)"
    )
    ranges_df = plan_df.groupBy("account_no").agg(
        F.min("queue_no"), F.max("queue_no"), count("*")
    )
    assert collect_rows(ranges_df) == [(1, 1, 5001, 5001), (2, 5002, 100_005, 95_004)]
    batches_df = planning.build_upc_batches(master_df).filter(
        "first_row_id IN (220, 221)"
    )
    assert collect_rows(batches_df, "queue_no", "batch_no") == [(220, 0), (221, 1)]


def test_work_lists_are_partitioned_by_account(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        master_listings=[make_listing("u", upc=upc) for upc in "abcdee"],
    )
    collection_plan_job(
        spark, data_dir, str(tmp_path / "out"), account_limits=(1, 3, 4)
    )
    partition_dirs = sorted((tmp_path / "out" / "work_lists").glob("*/account_no=*"))
    contents = [
        collect_rows(spark.read.parquet(str(path)), "upc") for path in partition_dirs
    ]
    assert contents == [[("e",)], [("a",), ("b",)], [("c",)]]


def test_over_quota_only_when_calls_exceed_allowance(spark, tmp_path):
    calls = [response(captured_at=at(hours)) for hours in (0, 23.99, 24, 25, 26, 48)]
    usage_df = quota_usage_stream(
        spark, write_tables(tmp_path, search_responses=calls), allowance=2
    )
    expected = [(2, 0, False), (3, 0, True), (1, 1, False)]
    assert_same_rows(usage_df.select("n_calls", "calls_left", "over_quota"), expected)
