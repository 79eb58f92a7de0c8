"""Master table recovery from the Parquet or CSV backups written by the jobs.

These functions take a crawl folder, not a folder of input tables. Incomplete backups are skipped,
and backups are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerloom.operators.master import with_change_kind
from offerloom.schemas import LISTING_COLUMNS
from offerloom.sources.crawl_folder import CrawlFolder


def restore_master(
    spark: SparkSession, backup_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore a crawl folder's latest complete backup as the master in ``output_dir``.

    Returns the restored master, with ``change_kind`` as in :func:`compare_backups`. Raises
    ``FileNotFoundError`` without writing anything if there is no complete backup.
    """
    previous_df, latest_df = _read_last_two_backups(spark, backup_dir)
    restored_df = CrawlFolder(spark, output_dir).publish_master(latest_df)
    diff_df = with_change_kind(restored_df.select(*LISTING_COLUMNS), previous_df)
    return diff_df.filter(~col("change_kind").eqNullSafe("removed"))


def compare_backups(spark: SparkSession, backup_dir: str) -> DataFrame:
    """List the URLs added, removed or changed in a crawl folder's latest complete backup.

    The baseline is the previous complete backup, or an empty table if there is none.
    """
    previous_df, latest_df = _read_last_two_backups(spark, backup_dir)
    diff_df = with_change_kind(latest_df.select(*LISTING_COLUMNS), previous_df)
    return diff_df.filter(col("change_kind") != "same").select("url", "change_kind")


def _read_last_two_backups(
    spark: SparkSession, backup_dir: str
) -> tuple[DataFrame, DataFrame]:
    backups = CrawlFolder(spark, backup_dir).backups()
    complete_backups = (backup for backup in reversed(backups) if backup.is_complete())
    latest = next(complete_backups, None)
    previous = next(complete_backups, None)
    if latest is None:
        raise FileNotFoundError(f"there is no complete backup in {backup_dir}")
    return previous.read() if previous else latest.read().limit(0), latest.read()
