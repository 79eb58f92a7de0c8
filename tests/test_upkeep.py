"""Tests for the autosave journal, archiving ended listings, and restoring job-created backups."""

import pytest

from offerloom.plans.csv_jobs import export_master_backup
from offerloom.plans.journal import autosave_journal_job
from offerloom.plans.master_jobs import append_new_listings, retire_ended_listings_job
from offerloom.plans.recovery import compare_backups, restore_master
from offerloom.schemas import LISTING_COLUMNS
from offerloom.sources import key_layout
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.master_csv import read_master_csv
from offerloom.sources.tables import read_master
from tests.builders import (
    NAN,
    at,
    item,
    make_listing,
    make_listings_df,
    page,
    response,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.mark.parametrize(
    "stop, max_writes", [(None, 1), ("/journal/", 9), ("-append/", 2)]
)
def test_autosave_batches_by_response_count_and_recovers_from_failure(
    spark, tmp_path, output, stop_at, stop, max_writes
):
    responses = [response(item("old"), item("a")), response(body=None)]
    responses += [
        response(item("paged"), search_mode="paged"),
        response(item("a", "5")),
        response(),
    ]
    responses += [
        response(item("b"), item("b"), item("c")),
        responses[0] | {"response_id": 1},
    ]
    master_rows = [make_listing("old"), make_listing(None), make_listing(None)]
    input_dir = write_tables(
        tmp_path / "in", master_listings=master_rows, search_responses=responses
    )
    if stop:
        stop_at(stop, skip=2)
        with pytest.raises(RuntimeError, match="on purpose"):
            autosave_journal_job(spark, input_dir, output, 2, max_writes)
    for _ in range(2):
        journal_df = autosave_journal_job(spark, input_dir, output, 2, max_writes)
        assert collect_rows(journal_df) == [
            (1, 2, 2, 2, 1, 3),
            (2, 2, 5, 1, 0, 3),
            (3, 1, 6, 3, 2, 5),
        ]
    expected = [(url, 10.0) for url in ("old", None, "a", "b", "c")]
    assert_same_rows(read_master(spark, output).select("url", "price"), expected)


def test_master_scan_count_is_independent_of_write_count(spark, tmp_path, monkeypatch):
    original_read, scanned_paths = key_layout.read, []

    def spy_read(session, paths: list[str], *args):
        scanned_paths.extend(paths)
        return original_read(session, paths, *args)

    def count_master_scans(max_writes: int) -> int:
        output = str(tmp_path / f"out{max_writes}")
        assert (
            autosave_journal_job(spark, input_dir, output, 1, max_writes).count() == 4
        )
        return sum(path.startswith(f"{output}/master/") for path in scanned_paths)

    monkeypatch.setattr(key_layout, "read", spy_read)
    responses = [response(item(url)) for url in "abcd"]
    input_dir = write_tables(
        tmp_path / "in", master_listings=[make_listing("a")], search_responses=responses
    )
    assert count_master_scans(max_writes=4) == count_master_scans(max_writes=1) > 0


def test_restart_with_different_interval_deduplicates_urls_and_preserves_order(
    spark, tmp_path, output, stop_at, many_partitions
):
    responses = [
        response(item("z"), item(None), item("y")),
        response(item("x"), item("z")),
    ]
    responses += [
        response(item("old"), item("w")),
        response(body=None),
        response(item("v")),
    ]
    responses.append(responses[1] | {"response_id": 2})
    master_rows = [
        make_listing("old"),
        make_listing(None),
        make_listing(None),
        make_listing(""),
        make_listing("old"),
    ]
    input_dir = write_tables(
        tmp_path / "in", master_listings=master_rows, search_responses=responses
    )
    stop_at("/journal/", skip=1)
    with pytest.raises(RuntimeError, match="on purpose"):
        autosave_journal_job(spark, input_dir, output, 1)
    journal_df = autosave_journal_job(spark, input_dir, output, 2)
    assert collect_rows(journal_df) == [
        (1, 1, 1, 2, 2, 5),
        (2, 2, 3, 4, 2, 7),
        (3, 2, 5, 1, 1, 8),
    ]
    master_df = read_master(spark, output).select("row_id", "url").orderBy("row_id")
    row_ids, urls = zip(*master_df.collect())
    assert urls == ("old", None, "", *"zyxwv") and len(set(row_ids)) == len(urls)


def test_archiving_recovers_from_failure_and_allows_relisting(
    spark, tmp_path, output, stop_at
):
    statuses = [("gone", 404, 3), ("gone", 410, 2), ("back", 404, 1), ("back", 200, 2)]
    statuses += [
        ("tie", 404, 4),
        ("down", 500, 5),
        ("also gone", 404, 6),
        ("unknown", 404, 1),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        master_listings=[
            make_listing(url) for url in ("gone", "back", "tie", "down", "also gone")
        ],
        crawl_listings=[make_listing("tie", captured_at=at(4))],
        listing_pages=[
            page(url, http_status=code, fetched_at=at(h)) for url, code, h in statuses
        ],
    )
    stop_at("/master/", skip=1)
    with pytest.raises(RuntimeError, match="on purpose"):
        retire_ended_listings_job(spark, input_dir, output)
    result_df = retire_ended_listings_job(spark, input_dir, output)
    expected = [
        ("gone", at(0), at(2), "archive"),
        ("also gone", at(0), at(6), "archive"),
    ]
    expected += [
        (url, at(h), None, "master")
        for url, h in (("back", 2), ("tie", 4), ("down", 0))
    ]
    assert_same_rows(
        result_df.select("url", "last_seen_at", "ended_at", "stored_in"), expected
    )

    later_input_dir = write_tables(
        tmp_path / "later", crawl_listings=[make_listing("gone", captured_at=at(9))]
    )
    append_new_listings(spark, later_input_dir, output)
    result_df = retire_ended_listings_job(spark, later_input_dir, output)
    assert result_df.count() == 5
    assert collect_rows(result_df.filter("stored_in = 'archive'"), "url") == [
        ("also gone",)
    ]


def test_restores_latest_complete_backup_in_either_format(
    spark, tmp_path, output, stop_at
):
    unchanged_row = make_listing(
        "same", price=NAN, title="", seller=" ", captured_at=at(0.001)
    )
    old_rows = [
        unchanged_row,
        make_listing("cut"),
        make_listing("cut", price=1.0),
        make_listing("gone"),
    ]
    export_master_backup(
        spark, write_tables(tmp_path / "in", master_listings=old_rows), output
    )
    expected_initial = [
        ("cut", 10.0, "added"),
        ("gone", 10.0, "added"),
        ("same", None, "added"),
    ]
    assert_same_rows(
        restore_master(spark, output).select("url", "price", "change_kind"),
        expected_initial,
    )

    folder = CrawlFolder(spark, output)
    new_rows = [
        unchanged_row,
        make_listing("cut", price=9.0),
        make_listing("new"),
        make_listing(None),
        make_listing(""),
    ]
    folder.master.replace(make_listings_df(spark, new_rows))
    folder.back_up_master()
    folder.master.replace(make_listings_df(spark, [make_listing("never backed up")]))
    stop_at("/backups/")
    with pytest.raises(RuntimeError, match="on purpose"):
        folder.back_up_master()
    paths_before = sorted((tmp_path / "out").rglob("*"))

    change_kinds = "same", "changed", "added", None, None
    expected = [
        (*map(row.get, LISTING_COLUMNS), kind)
        for row, kind in zip(new_rows, change_kinds)
    ]
    assert_same_rows(restore_master(spark, output, str(tmp_path / "new")), expected)
    assert read_master(spark, str(tmp_path / "new")).count() == 5
    expected_changes = [("cut", "changed"), ("gone", "removed"), ("new", "added")]
    assert collect_rows(compare_backups(spark, output)) == expected_changes
    assert sorted((tmp_path / "out").rglob("*")) == paths_before
    assert len({backup.stamp for backup in folder.backups()}) == 3


def test_current_export_returns_latest_complete_export(
    spark, tmp_path, output, stop_at
):
    def run_export(url: str) -> None:
        input_dir = write_tables(tmp_path / url, master_listings=[make_listing(url)])
        export_master_backup(spark, input_dir, output)

    folder = CrawlFolder(spark, output)
    assert folder.current_export() is None
    run_export("first")
    run_export("second")
    stop_at("/csv_export/")
    with pytest.raises(RuntimeError, match="on purpose"):
        run_export("unfinished")
    assert collect_rows(
        read_master_csv(spark, folder.current_export().path), "url"
    ) == [("second",)]


def test_restore_fails_without_complete_backup(spark, tmp_path, output):
    (tmp_path / "backups" / "20240101000000").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no complete backup"):
        restore_master(spark, str(tmp_path), output)
    assert not (tmp_path / "out").exists()
