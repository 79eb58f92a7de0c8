"""Input tables, each stored as a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from offerloom import schemas
from offerloom.operators.master import deduplicate_by_url
from offerloom.session import apply_defaults
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.csv_files import read_csv_files
from offerloom.sources.files import Location

# Typical size in bytes of a Parquet row group, the smallest unit that a task reads.
_ROW_GROUP = 128 * 2**20


@dataclass(frozen=True)
class InputTable:
    """An input table and its schema. ``has_documents`` flags rows that are expensive to parse.

    Reading a table also applies the session's runtime defaults, which the jobs rely on.
    """

    name: str
    schema: StructType
    has_documents: bool = False

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return self._location(spark, data_dir).exists()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        apply_defaults(spark)
        location = self._location(spark, data_dir)
        return self._spread(
            spark.read.schema(self.schema).parquet(location.path), location
        )

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a stream that processes new files as they arrive."""
        apply_defaults(spark)
        location = self._location(spark, data_dir)
        # The file stream source accepts a folder or a glob pattern, but not a plain file path.
        pattern = Location(spark, data_dir) / f"{{{self.name}}}.parquet"
        source = pattern if location.is_file() else location
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return self._spread(reader.parquet(source.path), location)

    def _location(self, spark: SparkSession, data_dir: str) -> Location:
        return Location(spark, data_dir) / f"{self.name}.parquet"

    def _spread(self, df: DataFrame, location: Location) -> DataFrame:
        """Repartition a single-file document table that has too few row groups to use all cores.

        Larger tables are parsed in their input partitions, so their documents are never shuffled.
        """
        n_cores = location.spark.sparkContext.defaultParallelism
        if (
            self.has_documents
            and location.is_file()
            and location.size() < n_cores * _ROW_GROUP
        ):
            return df.repartition(n_cores)
        return df


MASTER_LISTINGS = InputTable("master_listings", schemas.MASTER)
SIGHTINGS = InputTable("crawl_listings", schemas.SIGHTINGS)
RESPONSES = InputTable("search_responses", schemas.RESPONSES, has_documents=True)
PAGES = InputTable("listing_pages", schemas.PAGES, has_documents=True)
SCRAPE_RESULTS = InputTable("scrape_results", schemas.SCRAPE_RESULTS)
SEARCH_TERMS = InputTable("search_terms", schemas.SEARCH_TERMS)
CSV_RECORDS = InputTable("csv_records", schemas.CSV_RECORDS)


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``csv_records`` table, falling back to the files in the ``csv`` folder."""
    if CSV_RECORDS.exists(spark, data_dir):
        return CSV_RECORDS.read(spark, data_dir)
    return read_csv_files(Location(spark, data_dir) / "csv")


def has_master(spark: SparkSession, data_dir: str) -> bool:
    """Return whether a master table exists for :func:`read_master` to read."""
    return CrawlFolder(spark, data_dir).master.exists() or MASTER_LISTINGS.exists(
        spark, data_dir
    )


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all master rows, including duplicate URLs.

    A master saved by jobs in ``data_dir`` takes precedence over the ``master_listings`` table.
    """
    saved_master = CrawlFolder(spark, data_dir).master
    if saved_master.exists():
        return saved_master.read().select(*schemas.MASTER.names)
    return MASTER_LISTINGS.read(spark, data_dir)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first master row for each non-null URL. A saved master requires no shuffle."""
    saved_master = CrawlFolder(spark, data_dir).master
    if saved_master.exists():
        listings = saved_master.read().select(*schemas.MASTER.names)
    else:
        listings = deduplicate_by_url(MASTER_LISTINGS.read(spark, data_dir))
    return listings.filter(isnotnull("url"))
