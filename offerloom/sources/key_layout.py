"""Sort Parquet files by key hash so that point lookups skip nearly all pages.

Parquet stores min/max statistics for every page, and Spark pushes short IN filters down to them.
This requires only sorted data and a small page size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, xxhash64
from pyspark.sql.types import StructType

from offerloom.schemas import LONG
from offerloom.session import IN_FILTER_PUSHDOWN_THRESHOLD
from offerloom.sources.files import Location

ROWS_PER_PAGE = 256
# Above this many keys the filter gets too large, so the table's key column is scanned instead.
MAX_PUSHED_KEYS = 2000

_HASH = "_key_hash"


def write(
    df: DataFrame, folder: Location, key: str | None, clustered: bool = False
) -> None:
    """Write a new Parquet directory. If ``clustered``, all rows for a key go to the same file."""
    if key is None:
        df.write.parquet(folder.path)
        return
    df = df.withColumn(_HASH, xxhash64(key))
    if clustered:
        df = df.repartitionByRange(_HASH)
    writer = df.sortWithinPartitions(_HASH).write
    writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(folder.path)


def build_key_filter(lookup_keys: DataFrame, key: str) -> Column | None:
    """Build a :func:`read` filter for the distinct ``lookup_keys``, or return None if too many."""
    hashes = [
        f"{row[0]}L"
        for row in lookup_keys.select(xxhash64(key)).take(MAX_PUSHED_KEYS + 1)
    ]
    if len(hashes) > MAX_PUSHED_KEYS:
        return None
    chunks = (
        hashes[i : i + IN_FILTER_PUSHDOWN_THRESHOLD]
        for i in range(0, len(hashes), IN_FILTER_PUSHDOWN_THRESHOLD)
    )
    return expr(
        " OR ".join(f"{_HASH} IN ({', '.join(chunk)})" for chunk in chunks) or "false"
    )


def read(
    spark: SparkSession, paths: list[str], schema: StructType, pages: Column | None
) -> DataFrame:
    """Read ``paths`` with the optional pushdown filter ``pages``. Unsorted data is read in full."""
    if pages is None:
        return spark.read.schema(schema).parquet(*paths)
    df = spark.read.schema(StructType([*schema]).add(_HASH, LONG)).parquet(*paths)
    return df.filter(pages | isnull(_HASH)).drop(_HASH)
