"""Tests for versioned tables, scratch storage and the CSV export."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, raise_error, when

from offerloom.plans.csv_jobs import export_master_backup
from offerloom.plans.pricing import fair_prices
from offerloom.schemas import INT, LISTING_COLUMNS, STRING, build_schema
from offerloom.session import RUNTIME_SETTINGS
from offerloom.sources.files import Location
from offerloom.sources.saved_table import (
    ConcurrentWriteError,
    VersionedTable,
    list_active_versions,
)
from offerloom.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from tests.builders import make_df, make_listing, write_tables
from tests.compare import assert_same_rows, collect_rows
from tests.test_streams import get_input_rows_by_stage

SCHEMA = build_schema(key=STRING, value=INT)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(
        Location(spark, str(tmp_path / "a table")), SCHEMA, ["key"], found_by="key"
    )


def test_changes_are_applied_in_commit_order(spark, table):
    assert not table.exists() and collect_rows(table.read()) == []
    table.replace(make_df(spark, [("a", 1), ("b", 1), ("c", 1), (None, 1)], SCHEMA))
    first_version_df = table.read()
    table.append(make_df(spark, [("x", "d")], "other string, key string"))
    table.upsert(
        make_df(spark, [("a", 2), ("b", 0), ("c", 0), ("e", None)], SCHEMA),
        col("value") == 0,
    )
    table.upsert(make_df(spark, [("a", 3)], SCHEMA))
    table.append(make_df(spark, [("c", 4)], SCHEMA))

    expected = [("a", 3), ("c", 4), ("d", None), ("e", None), (None, 1)]
    assert_same_rows(table.read(), expected)
    table.compact_if_fragmented()
    assert len(list_active_versions(table.location)) == 1
    assert_same_rows(table.read(), expected)
    assert_same_rows(first_version_df, [("a", 1), ("b", 1), ("c", 1), (None, 1)])


def test_rows_appended_after_an_upsert_are_scanned_once(spark, table):
    appended = [(None, 3), ("", 3), *((str(n), 3) for n in range(1000))]
    table.replace(make_df(spark, [("a", 1), ("b", 1), (None, 1)], SCHEMA))
    table.upsert(make_df(spark, [("a", 2), (None, None)], SCHEMA), isnull("value"))
    table.append(make_df(spark, [*appended, ("c", 3)], SCHEMA))
    table.upsert(make_df(spark, [], SCHEMA))
    table.upsert(make_df(spark, [("c", 4)], SCHEMA))
    last_stage = max(get_input_rows_by_stage(spark))
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 4), *appended])
    assert (
        sum(
            n
            for stage, n in get_input_rows_by_stage(spark).items()
            if stage > last_stage
        )
        < 1100
    )


def test_uncommitted_versions_are_ignored(spark, table):
    table.replace(make_df(spark, [("a", 1)], SCHEMA))
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("stop")).alias("key")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    make_df(spark, [("half", 0)], SCHEMA).write.parquet(
        f"{table.location.path}/v0000000007-full"
    )
    assert collect_rows(table.read()) == [("a", 1)]
    table.append(make_df(spark, [("b", 2)], SCHEMA))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def create_sequential_df(spark, start: int, end: int):
    return spark.range(start, end).select(
        col("id").alias("key"), col("id").alias("value")
    )


def test_compaction_merges_small_versions_without_rewriting_base(spark, table):
    table.replace(create_sequential_df(spark, 0, 20_000))
    (base,), expected = list_active_versions(table.location), {
        str(n): n for n in range(20_000)
    }
    for n in range(1, 7):
        table.append(make_df(spark, [(f"new {n}", n)], SCHEMA))
        expected[f"new {n}"] = n
        if n > 3:
            changes_df = make_df(
                spark, [(str(n), None), (f"new {n - 3}", None), ("0", n)], SCHEMA
            )
            table.upsert(changes_df, isnull("value"))
            del expected[str(n)], expected[f"new {n - 3}"]
            expected["0"] = n
        table.compact_if_fragmented(max_saves=3)
    versions = list_active_versions(table.location)
    assert versions[0] == base and len(versions) <= 4
    assert_same_rows(table.read(), expected.items())
    keys_df = make_df(
        spark, [(key,) for key in ("0", "1", "4", "new 1", "new 4", None)], "key string"
    )
    assert collect_rows(table.read_matching(keys_df)) == [
        ("0", 6),
        ("1", 1),
        ("new 4", 4),
    ]
    assert table.read_matching(table.read()).count() == len(expected)


def test_max_value_reads_only_versions_added_since_last_call(spark, table):
    assert table.highest("value") == 0
    table.replace(create_sequential_df(spark, 0, 50))
    assert table.highest("value") == 49
    for file in Path(list_active_versions(table.location)[0].location.path).glob(
        "*.parquet"
    ):
        file.write_text("made unreadable on purpose")
    table.append(create_sequential_df(spark, 70, 80))
    assert table.highest("value") == table.highest("value") == 79


def test_max_value_skips_parquet_pages_below_latest_version_max(spark, table):
    table.replace(create_sequential_df(spark, 0, 20_000))
    table.upsert(create_sequential_df(spark, 19_990, 19_998))
    last_stage = max(get_input_rows_by_stage(spark))
    assert table.highest("value") == 19_999
    assert (
        sum(
            n
            for stage, n in get_input_rows_by_stage(spark).items()
            if stage > last_stage
        )
        < 1000
    )


@pytest.mark.parametrize(
    "older, newest, highest",
    [
        ([7, None, 7], [], 7),
        ([7], [None], 7),
        ([7], [-1], 7),
        ([None], [9, 9], 9),
        ([-3], [], 0),
    ],
)
def test_max_value_ignores_nulls_and_empty_versions(
    spark, table, older, newest, highest
):
    table.replace(
        make_df(spark, [(f"old {n}", value) for n, value in enumerate(older)], SCHEMA)
    )
    table.append(
        make_df(spark, [(f"new {n}", value) for n, value in enumerate(newest)], SCHEMA)
    )
    assert table.highest("value") == table.highest("value") == highest


def test_stale_writer_raises_concurrent_write_error(spark, table):
    concurrent_writer = VersionedTable(table.location, SCHEMA, table.key)
    table.read()
    concurrent_writer.append(make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(ConcurrentWriteError):
        table.append(make_df(spark, [("a", 2)], SCHEMA))
    table.refresh()
    table.append(make_df(spark, [("b", 2)], SCHEMA))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]


def test_release_removes_only_scratch_tables(spark, table):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    table.replace(create_sequential_df(spark, 0, 3))
    retained_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    release(materialize(retained_df), retained_df.select("id"), table.read())
    assert (
        set(checkpoint_dir.iterdir()) == paths_before
        and retained_df.count() == table.read().count() == 3
    )


def test_job_applies_defaults_only_to_unset_session_configs(spark, tmp_path, configure):
    unset_key = "spark.sql.streaming.stateStore.providerClass"
    user_key = "spark.sql.adaptive.enabled"
    configure({unset_key: RUNTIME_SETTINGS[unset_key], user_key: "false"})
    spark.conf.unset(unset_key)
    fair_prices(spark, write_tables(tmp_path))
    assert (
        "RocksDB" in spark.conf.get(unset_key) and spark.conf.get(user_key) == "false"
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    # Generate random strings from characters and tokens that CSV readers tend to corrupt.
    rng = random.Random(14)
    tokens = [*' \t\r\n",\\#\0é🔥', "NA", "null", '""', "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2000)]
    rows = [
        make_listing(
            text,
            title=text,
            url_check=text,
            price=rng.uniform(-1, 1) * 10 ** (n % 20 - 9),
        )
        for n, text in enumerate(texts)
    ]
    result_df = export_master_backup(
        spark, write_tables(tmp_path, master_listings=rows)
    )
    expected = [
        (n, *(row[name] for name in LISTING_COLUMNS)) for n, row in enumerate(rows, 1)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_export_replaces_previous_export_and_preserves_backups(spark, tmp_path):
    output = tmp_path / "out"
    for url in ("first", "second"):
        input_dir = write_tables(
            tmp_path / url,
            master_listings=[make_listing(url, title='a, "b"', seller="")],
        )
        export_master_backup(spark, input_dir, str(output))

    def read_csv_text(folder: Path) -> str:
        return "".join(file.read_text() for file in folder.glob("*.csv"))

    def build_expected_csv(url: str) -> str:
        return (
            ",UPC,URL,Price,Title,Condition,Feedback,Seller,Username,EAN,Timestamp,URLcheck\n"
            f'1,012345678905,{url},10.0,"a, ""b""",1000,9000,,ann, ,202404010000, \n'
        )

    backups = sorted((output / "csv_backups").iterdir())
    assert all(re.fullmatch("[0-9]{14}", backup.name) for backup in backups)
    assert [read_csv_text(backup) for backup in backups] == [
        build_expected_csv("first"),
        build_expected_csv("second"),
    ]
    (current_version,) = list_active_versions(
        Location(spark, str(output / "csv_export"))
    )
    assert read_csv_text(Path(current_version.location.path)) == build_expected_csv(
        "second"
    )
