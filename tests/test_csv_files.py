"""Test reading CSV files from disk. All records, including the malformed ones, are synthetic."""

import csv
import io
import random

from offerloom.plans.csv_jobs import migrate_csv_masters
from offerloom.plans.pricing import fair_prices
from offerloom.sources.csv_files import read_csv_files
from offerloom.sources.files import Location
from tests.builders import UPC_A
from tests.compare import assert_same_rows


def test_records_are_reassembled_across_file_splits(
    spark, tmp_path, many_partitions, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(17)

    def make_record() -> str:
        buffer = io.StringIO()
        fields = ["".join(rng.choices('aé ,"\n', k=rng.randrange(4))) for _ in range(3)]
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    files = {
        ("a", "cut.csv", "\n"): [
            "h",
            '1,"cut off',
            "2,fine",
            '3,"a, b"',
            'stray"',
            '4,"cut off',
        ],
        ("a", "master.csv", "\n"): [make_record() for _ in range(300)],
        ("a/x/crawl", "master.csv", "\n"): ["URL,Title", "u,t"],
        ("a/y/crawl", "master.csv", "\n"): ["Title,URL", "t,v"],
        ("b 1+1%", "master.csv", "\r\n"): [make_record() for _ in range(300)],
    }
    expected = []
    for (folder, name, line_ending), records in files.items():
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / name).write_bytes(
            "".join(r + line_ending for r in records).encode()
        )
        expected += [(folder, name, text) for text in records]

    rows = sorted(read_csv_files(Location(spark, str(tmp_path))).collect())
    assert len({row.record_id for row in rows}) == len(rows)
    assert [row[1:] for row in rows] == expected


def test_legacy_csv_folder_migrates_to_master_usable_for_pricing(spark, tmp_path):
    crawl_dir = tmp_path / "csv" / "old"
    crawl_dir.mkdir(parents=True)
    (crawl_dir / "master.csv").write_text(
        f',UPC,URL,Price,Title\n0,{UPC_A[1:]}.0,a,12.993.5,"x\ny"\n'
    )
    (crawl_dir / "20240101000000_backup.csv").write_text(
        f"URL,UPC,Price\na,no upc,1\nb,{UPC_A},3.51\n"
    )
    migrate_csv_masters(spark, str(tmp_path), str(tmp_path))
    prices_df = fair_prices(spark, str(tmp_path)).select(
        "upc", "mean_price", "n_listings"
    )
    assert_same_rows(prices_df, [(UPC_A, 10.0, 2)])
