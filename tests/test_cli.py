"""Test the command-line interface."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from offerloom.cli import build_parser, main
from offerloom.jobs import COMMANDS
from tests.builders import UPC_A, make_listing, write_tables
from tests.compare import collect_rows


def test_help_lists_every_job():
    usage = build_parser().format_help()
    assert all(name in usage for name in COMMANDS)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in COMMANDS if f"- `{name}`: " not in readme] == []


def test_options_are_parsed_as_job_parameter_types():
    parse_args = build_parser().parse_args
    plan_args = parse_args(
        "collection_plan_job in --output-dir out --below 9 --account-limits 1 2".split()
    )
    assert (plan_args.data_dir, plan_args.output_dir) == ("in", "out")
    assert (plan_args.below, plan_args.account_limits) == (9, [1, 2])
    enrich_args = parse_args(
        "enrich_codes_job in --fetched-before 2024-04-02T10:00".split()
    )
    assert enrich_args.fetched_before == datetime(2024, 4, 2, 10)


def test_writes_result_and_fails_if_directory_exists(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", master_listings=[make_listing("u")])
    command = [
        "low_sample_upcs",
        data_dir,
        "--below",
        "3",
        "--result-dir",
        str(tmp_path / "result"),
    ]
    main(command)
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [(UPC_A, 1, 2)]
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
