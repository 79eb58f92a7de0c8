"""Versioned Parquet tables with atomic commits, so writes can be interrupted safely."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from offerloom.operators.keyed import first_per_key, lookup, prefilter_by_keys
from offerloom.schemas import BOOLEAN, LONG, conform_to_schema, build_schema
from offerloom.sources import key_layout
from offerloom.sources.files import Location

FULL, APPEND, UPSERT = "full", "append", "upsert"
COMMIT_MARKER = "_COMPLETE"
# Above this many active versions, the small ones are compacted together.
MAX_VERSIONS = 32
# Rewrite the whole table when merge-on-read changes exceed this fraction of the base data size.
MAX_CHANGED_SHARE = 0.25

_VERSION_NAME_PATTERN = re.compile(
    rf"v([0-9]{{10}})-({FULL}|{APPEND}|{UPSERT})(?:-since([0-9]+))?"
)
_CHANGE_FIELDS = build_schema(_save_no=LONG, _deleted=BOOLEAN).fields


class ConcurrentWriteError(RuntimeError):
    """Another job has written to the table since this job read it. The job is safe to retry."""


@dataclass(frozen=True)
class TableVersion:
    """An immutable, numbered directory of a table, visible to readers once committed.

    It covers versions ``since`` through ``number``. The two are equal unless it compacts others.
    """

    number: int
    kind: str
    location: Location
    since: int


@contextmanager
def next_save(
    table: Location, kind: str, since: int | None = None
) -> Iterator[TableVersion]:
    """Yield the next table version to write and commit it if the block succeeds.

    Uncommitted version numbers are skipped, so nothing is overwritten or deleted.
    """
    number = _get_latest_version_number(_list_all_versions(table)) + 1
    name = f"v{number:010d}-{kind}" + (f"-since{since}" if since else "")
    version = TableVersion(number, kind, table / name, since or number)
    yield version
    (version.location / COMMIT_MARKER).touch()


def list_active_versions(table: Location) -> list[TableVersion]:
    """List committed, non-superseded versions from the last full snapshot onward, oldest first."""
    versions = []
    for version in reversed(_list_all_versions(table)):
        is_superseded = versions and version.number >= versions[-1].since
        if not is_superseded and (version.location / COMMIT_MARKER).exists():
            versions.append(version)
            if version.kind == FULL:
                break
    return versions[::-1]


def _list_all_versions(table: Location) -> list[TableVersion]:
    matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, table.names()))
    return [
        TableVersion(int(m[1]), m[2], table / m[0], int(m[3] or m[1])) for m in matches
    ]


def _get_latest_version_number(versions: list[TableVersion]) -> int:
    return versions[-1].number if versions else 0


def _split_at_first_upsert(
    versions: list[TableVersion],
) -> tuple[list[TableVersion], list[TableVersion]]:
    """Split versions into the append-only base and the deltas from the first upsert onward."""
    base_versions = list(takewhile(lambda v: v.kind != UPSERT, versions))
    return base_versions, versions[len(base_versions) :]


@dataclass
class VersionedTable:
    """A merge-on-read table made up of its latest full snapshot and subsequent changes.

    Writes are atomic and store only the changed rows, regardless of table size. A write fails if
    another writer has committed since ``version``, the one first read (optimistic concurrency).
    The file layout is optimized for point lookups on the ``found_by`` column.
    """

    location: Location
    schema: StructType
    key: Sequence[str] = ()
    found_by: str | None = None
    version: int | None = None

    def exists(self) -> bool:
        return bool(self._saves())

    def refresh(self) -> None:
        """Accept other writers' commits. Data read before this call must not be written back."""
        self.version = None

    def read(self) -> DataFrame:
        """Read the current snapshot, empty before the first commit. Later commits are not visible."""
        return self._read(None)

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read the rows whose ``found_by`` value appears in ``df``. Evaluates ``df`` eagerly."""
        lookup_keys = df.select(self.found_by).distinct()
        key_filter = key_layout.build_key_filter(lookup_keys, self.found_by)
        candidates = self._read(key_filter)
        if key_filter is None:
            candidates = prefilter_by_keys(candidates, lookup_keys, self.found_by)
        return lookup(candidates, lookup_keys, [self.found_by], "left_semi")

    def highest(self, column: str) -> int:
        """Return an integer column's high-water mark: a non-negative upper bound on its values.

        The result is cached in a marker file, so each version is scanned for it only once.
        The latest version is scanned first, so Parquet can skip older pages with no higher value.
        """
        cache_dir = self.location / f"_highest_{column}"
        cached_version, high_water_mark = map(
            int, max(cache_dir.names(), default="0-0").split("-")
        )
        if new_versions := [v for v in self._saves() if v.number > cached_version]:
            for versions in filter(None, (new_versions[-1:], new_versions[:-1])):
                candidates = self._scan(versions, self.schema).filter(
                    col(column) > high_water_mark
                )
                if max_row := candidates.select(column).orderBy(desc(column)).first():
                    high_water_mark = max_row[column]
            (cache_dir / f"{new_versions[-1].number:010d}-{high_water_mark}").touch()
        return high_water_mark

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Replace all rows with ``df``. ``clustered`` speeds up lookups at the cost of a shuffle."""
        with self._next_save(FULL) as version:
            key_layout.write(
                conform_to_schema(df, self.schema),
                version.location,
                self.found_by,
                clustered,
            )

    def append(self, df: DataFrame) -> None:
        """Append rows. In a keyed table, their keys must not already exist."""
        self._save_changes(APPEND, df, lit(False))

    def upsert(self, df: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert one row per key, deleting the keys of rows that match ``delete_where``."""
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        if self.exists():
            self._save_changes(UPSERT, df, is_deleted)
        else:
            self.replace(df.filter(~is_deleted))

    def compact_if_fragmented(self, max_saves: int = MAX_VERSIONS) -> None:
        """Rewrite a heavily changed table, or else compact recent versions if there are too many.

        Compaction starts at a version no larger than all later ones combined, so each row is
        rewritten O(log n) times and small versions never trigger the rewrite of a large one.
        """
        versions = self._saves()
        sizes = [v.location.size() for v in versions]
        n_base = len(_split_at_first_upsert(versions)[0])
        if sum(sizes[n_base:]) > MAX_CHANGED_SHARE * sum(sizes[:n_base]):
            self.replace(self.read(), clustered=True)
        elif len(versions) > max_saves:
            start_indices = (
                i for i in range(1, len(versions)) if sizes[i] <= sum(sizes[i + 1 :])
            )
            if (start := next(start_indices, None)) is not None:
                self._merge(versions[start:])

    def _saves(self) -> list[TableVersion]:
        versions = list_active_versions(self.location)
        if self.version is None:
            self.version = _get_latest_version_number(versions)
        return versions

    @contextmanager
    def _next_save(self, kind: str, since: int | None = None) -> Iterator[TableVersion]:
        """Yield the next version. On conflict, the earlier writer fails unless it has committed."""
        self._saves()
        with next_save(self.location, kind, since) as new_version:
            yield new_version
            has_newer_version = (
                _get_latest_version_number(_list_all_versions(self.location))
                > new_version.number
            )
            if (
                has_newer_version
                or _get_latest_version_number(self._saves()) != self.version
            ):
                raise ConcurrentWriteError(
                    f"another job is writing to {self.location.path}"
                )
        self.version = new_version.number

    def _read(self, key_filter: Column | None) -> DataFrame:
        base_versions, delta_versions = _split_at_first_upsert(self._saves())
        base = self._scan(base_versions, self.schema, key_filter)
        if not delta_versions:
            return base
        changes = self._changes(delta_versions, key_filter)
        latest = first_per_key(changes, self.key, [desc("_save_no")]).filter(
            ~col("_deleted")
        )
        # Appended keys are new, so only upserts can have replaced an earlier row.
        upserts = self._changes(
            [v for v in delta_versions if v.kind == UPSERT], key_filter
        )
        unchanged = lookup(base, upserts.select(*self.key), self.key, "left_anti")
        return unchanged.unionByName(latest.select(*self.schema.names))

    def _merge(self, versions: list[TableVersion]) -> None:
        changes, kind = self._changes(versions), APPEND
        if any(version.kind == UPSERT for version in versions):
            changes = first_per_key(changes, self.key, [desc("_save_no")])
            kind = UPSERT
        with self._next_save(kind, versions[0].since) as version:
            key_layout.write(changes, version.location, self.found_by, clustered=True)

    def _save_changes(self, kind: str, df: DataFrame, is_deleted: Column) -> None:
        with self._next_save(kind) as version:
            changes = df.withColumns(
                {"_save_no": lit(version.number), "_deleted": is_deleted}
            )
            key_layout.write(
                conform_to_schema(changes, self._change_schema),
                version.location,
                self.found_by,
            )

    @property
    def _change_schema(self) -> StructType:
        return StructType(self.schema.fields + _CHANGE_FIELDS)

    def _changes(
        self, versions: list[TableVersion], key_filter: Column | None = None
    ) -> DataFrame:
        return self._scan(versions, self._change_schema, key_filter)

    def _scan(
        self,
        versions: list[TableVersion],
        schema: StructType,
        key_filter: Column | None = None,
    ) -> DataFrame:
        spark = self.location.spark
        if not versions:
            return conform_to_schema(spark.range(0).select(), schema).filter(lit(False))
        return key_layout.read(
            spark, [v.location.path for v in versions], schema, key_filter
        )
