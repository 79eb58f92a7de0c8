"""Read and write the master table in a CSV format that round-trips safely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from offerloom.functions.prices import is_finite
from offerloom.functions.times import MINUTE_TIMESTAMP_FORMAT
from offerloom.schemas import CSV_HEADERS, MASTER

# Fields may contain newlines, so each file must be read by a single task. Keep the files small.
ROWS_PER_FILE = 1_000_000

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": MINUTE_TIMESTAMP_FORMAT,
}


def write_master_csv(master: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, with ``row_id`` in an unnamed first column."""
    cleaned = master.withColumn("price", when(is_finite("price"), col("price")))
    renamed = cleaned.select("row_id", *CSV_HEADERS).toDF("", *CSV_HEADERS.values())
    renamed.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files written by :func:`write_master_csv`. Empty fields become null."""
    return (
        spark.read.schema(MASTER)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
