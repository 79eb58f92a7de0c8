"""CSV import and export jobs for the master."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from offerloom.operators import legacy_csv
from offerloom.operators.keyed import first_per_key
from offerloom.operators.legacy_csv import FILE_KEY, MASTER_FILE, REPAIR_FLAGS
from offerloom.schemas import LISTING_COLUMNS
from offerloom.sources.crawl_folder import CSV_BACKUPS, CSV_EXPORT, CrawlFolder
from offerloom.sources.master_csv import read_master_csv, write_master_csv
from offerloom.sources.saved_table import FULL, next_save
from offerloom.sources.scratch import materialize, scratch_scope
from offerloom.sources.tables import read_csv_records, read_master


def import_master_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load legacy CSV files into one typed table, parsing each file with its own header.

    Saves and returns ``imported_listings``; malformed records go to ``csv_quarantine``.
    """
    folder = CrawlFolder(spark, output_dir)
    with _stage_parsed_records(folder, read_csv_records(spark, data_dir)) as parsed:
        return folder.publish("imported_listings", legacy_csv.get_valid_rows(parsed))


def repair_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair concatenated prices, swapped titles and conditions, and codes written as numbers."""
    repaired = legacy_csv.repair_rows(
        legacy_csv.parse_records(read_csv_records(spark, data_dir))
    )
    return repaired.select(
        "record_id", "url", "upc", "price", "title", "condition_id", *REPAIR_FLAGS
    )


def migrate_csv_masters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and merge all legacy crawl CSV files into one master, then save and return it.

    Rows are deduplicated by URL, preferring ``master.csv``. Falling back to staging files and
    backups recovers listings lost when a crawl overwrote its master. Malformed records go to
    ``csv_quarantine``.
    """
    folder = CrawlFolder(spark, output_dir)
    source_priority = [col("file_name") != MASTER_FILE, "record_id"]
    with _stage_parsed_records(folder, read_csv_records(spark, data_dir)) as parsed:
        repaired = legacy_csv.repair_rows(parsed).filter(isnotnull("url"))
        merged = first_per_key(repaired, ["url"], source_priority)
        return folder.publish_master(merged.withColumnRenamed("record_id", "row_id"))


def restore_from_backups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the master from the latest backup of each crawl, then save and return it.

    Rows are deduplicated by URL, keeping the first record. Malformed records go to
    ``csv_quarantine``.
    """
    folder = CrawlFolder(spark, output_dir)
    records = legacy_csv.get_latest_backup_records(read_csv_records(spark, data_dir))
    with _stage_parsed_records(folder, records) as parsed:
        merged = legacy_csv.merge_backups(legacy_csv.get_valid_rows(parsed))
        restored = folder.publish_master(
            merged.withColumnRenamed("record_id", "row_id")
        )
    return restored.select(*LISTING_COLUMNS, *FILE_KEY, "n_folders")


def backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows added, removed or changed between consecutive backups of each crawl."""
    return legacy_csv.diff_backups(read_csv_records(spark, data_dir))


def export_master_backup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the master as CSV, replacing ``csv_export`` and adding a backup to ``csv_backups``.

    Returns the backup as read back from its files.
    """
    folder = CrawlFolder(spark, output_dir)
    master = read_master(spark, data_dir)
    with next_save(folder.location / CSV_EXPORT, FULL) as export:
        write_master_csv(master, export.location.path)
    with folder.new_backup(CSV_BACKUPS) as backup:
        write_master_csv(master, backup.path)
    return read_master_csv(spark, backup.path)


@contextmanager
def _stage_parsed_records(
    folder: CrawlFolder, records: DataFrame
) -> Iterator[DataFrame]:
    """Yield parsed records, materialized until the context exits, and quarantine malformed ones."""
    with scratch_scope():
        malformed_text = when(isnotnull("reason"), col("record_text"))
        parsed = legacy_csv.parse_records(records).withColumn(
            "record_text", malformed_text
        )
        staged = materialize(parsed)
        folder.publish("csv_quarantine", legacy_csv.get_rejected_records(staged))
        yield staged
