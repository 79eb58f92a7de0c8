"""The output directory of a crawl: its master table, backups, reports and streaming checkpoints."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offerloom.operators.master import deduplicate_by_url
from offerloom.schemas import SAVED_MASTER, conform_to_schema
from offerloom.session import apply_defaults
from offerloom.sources.files import Location
from offerloom.sources.master_csv import read_master_csv
from offerloom.sources.saved_table import (
    COMMIT_MARKER,
    VersionedTable,
    list_active_versions,
)
from offerloom.sources.scratch import new_scratch_path

MASTER_TABLE, CSV_EXPORT = "master", "csv_export"
# Backups are named after their creation time in UTC.
BACKUP_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"
PARQUET_BACKUPS = "backups"
CSV_BACKUPS = "csv_backups"


@dataclass(frozen=True)
class Backup:
    """A snapshot of the master table, stored in the Parquet or CSV backup directory."""

    stamp: str
    parent: str
    location: Location

    def is_complete(self) -> bool:
        return (self.location / COMMIT_MARKER).exists()

    def read(self) -> DataFrame:
        """Read the backup as a master table with one row per URL."""
        spark = self.location.spark
        path = self.location.path
        if self.parent == CSV_BACKUPS:
            return conform_to_schema(
                deduplicate_by_url(read_master_csv(spark, path)), SAVED_MASTER
            )
        return spark.read.schema(SAVED_MASTER).parquet(path)


class CrawlFolder:
    """Storage for all job outputs of a crawl. The path defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        apply_defaults(spark)
        self.spark = spark
        self.location = Location(spark, path or new_scratch_path(spark))
        self.master = self.table(
            MASTER_TABLE, SAVED_MASTER, key=["url"], found_by="url"
        )

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        found_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(self.location / name, schema, key, found_by)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new full version of the named table and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def publish_master(self, df: DataFrame) -> DataFrame:
        """Like :meth:`publish`, but for the master table. ``df`` may contain extra columns."""
        table = replace(self.master, schema=df.schema)
        table.replace(df)
        self.master.version = table.version
        return table.read()

    def n_finished_runs(self, job: str) -> int:
        return len((self.location / "runs" / job).names())

    @contextmanager
    def run(self, job: str) -> Iterator[str]:
        """Yield the job's current run ID, such as ``upc_topup-3``.

        The run is marked finished only when the block succeeds. A job restarted after an
        interruption therefore reuses the ID and can identify the output it has already written.
        """
        run_id = f"{job}-{self.n_finished_runs(job) + 1}"
        yield run_id
        self.master.compact_if_fragmented()
        (self.location / "runs" / job / run_id).touch()

    def current_export(self) -> Location | None:
        """Return the directory of the latest committed CSV export of the master table, if any."""
        versions = list_active_versions(self.location / CSV_EXPORT)
        return versions[-1].location if versions else None

    def backups(self) -> list[Backup]:
        """List all Parquet and CSV backups, including incomplete ones, oldest first."""
        all_backups = (
            Backup(name, parent, self.location / parent / name)
            for parent in (PARQUET_BACKUPS, CSV_BACKUPS)
            for name in (self.location / parent).names()
            if re.fullmatch("[0-9]{14}", name)
        )
        return sorted(all_backups, key=lambda backup: backup.stamp)

    def next_backup(self, parent: str) -> Location:
        """Return an unused path, timestamped now or one second after the last backup if later."""
        backup_times = (
            datetime.strptime(backup.stamp, BACKUP_TIMESTAMP_FORMAT)
            for backup in self.backups()
        )
        min_timestamp = max(backup_times, default=datetime.min) + timedelta(seconds=1)
        timestamp = max(datetime.now(timezone.utc).replace(tzinfo=None), min_timestamp)
        return self.location / parent / timestamp.strftime(BACKUP_TIMESTAMP_FORMAT)

    @contextmanager
    def new_backup(self, parent: str) -> Iterator[Location]:
        """Yield a new backup directory and write its commit marker if the block succeeds."""
        backup = self.next_backup(parent)
        yield backup
        (backup / COMMIT_MARKER).touch()

    def back_up_master(self) -> None:
        """Write a snapshot of the master table to a plain Parquet directory under ``backups``."""
        with self.new_backup(PARQUET_BACKUPS) as backup:
            self.master.read().write.parquet(backup.path)
