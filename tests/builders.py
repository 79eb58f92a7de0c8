"""Test data builders. All sellers, URLs, codes and pages are synthetic."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.functions.response_xml import ITEM_FIELDS
from offerloom.sources import tables

UPC_A = "012345678905"
UPC_B = "111111111117"
UPC_C = "222222222224"
NAN, INFINITY = float("nan"), float("inf")

SCHEMAS = {
    table.name: table.schema
    for table in vars(tables).values()
    if isinstance(table, tables.InputTable)
}
_file_counter = count()


def at(hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` hours after 00:00 on Monday, 1 April 2024."""
    return datetime(2024, 4, 1) + timedelta(hours=hours)


def make_listing(url: str | None, **overrides) -> dict:
    defaults = dict(
        upc=UPC_A,
        price=10.0,
        title="acme kettle",
        condition_id="1000",
        feedback="9000",
        seller="Shop",
        username="ann",
        ean=" ",
        captured_at=at(),
        url_check=" ",
    )
    return {"url": url, **defaults, **overrides}


def item(
    url: str | None, price_text: str | None = "10.0", **overrides: str | None
) -> str:
    """Build an ``<item>`` XML element, omitting fields that are None."""
    defaults = dict(
        title="Acme Kettle",
        username="ann",
        feedback="9000",
        listing_type="FixedPrice",
        condition_id="1000",
    )
    xml_by_parent: dict[str, str] = {}
    for name, text in {
        "url": url,
        "price_text": price_text,
        **defaults,
        **overrides,
    }.items():
        parent, _, leaf = ITEM_FIELDS[name].rpartition("/")
        if text is not None:
            xml_by_parent[parent] = (
                xml_by_parent.get(parent, "") + f"<{leaf}>{text}</{leaf}>"
            )
    elements = (
        f"<{name}>{xml}</{name}>" if name else xml
        for name, xml in xml_by_parent.items()
    )
    return f"<item>{''.join(elements)}</item>"


def body(*items: str, total: object = 1) -> str:
    pagination = (
        f"<paginationOutput><totalEntries>{total}</totalEntries></paginationOutput>"
    )
    return f"<searchResponse>{''.join(items)}{'' if total is None else pagination}</searchResponse>"


def response(*items: str, **overrides) -> dict:
    defaults = dict(
        search_id=1,
        query_kind="keyword",
        query_key="kettle",
        search_mode="cursor",
        page_no=1,
        account_no=1,
        captured_at=at(),
    )
    return {"body": body(*items), **defaults, **overrides}


def page(url: str, upc: str | None = UPC_A, **overrides) -> dict:
    """Build a page row containing ``upc``, or a failed fetch if ``upc`` is None."""
    html = None if upc is None else f"<p>UPC: <b>{upc}</b></p>".encode()
    return {
        "url": url,
        "fetched_at": at(),
        "http_status": html and 200,
        "html": html,
        **overrides,
    }


def write_tables(folder: Path, fill: bool = True, **rows_by_table: list[dict]) -> str:
    """Append a Parquet file to each named table and return the folder path.

    Rows without an ID are numbered from 1. If ``fill`` is set, missing tables are created empty.
    """
    for name, schema in SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        if name in rows_by_table or (fill and not table_dir.exists()):
            rows = enumerate(rows_by_table.get(name, []), 1)
            rows_with_ids = [{schema.names[0]: row_id, **row} for row_id, row in rows]
            table_dir.mkdir(parents=True, exist_ok=True)
            path = table_dir / f"part-{next(_file_counter):05d}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema)), path
            )
    return str(folder)


def make_df(
    spark: SparkSession, rows: list[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_listings_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)]
    return make_df(spark, rows_with_ids, SCHEMAS["master_listings"])


def evaluate(
    spark: SparkSession, expression: Column, values, value_type: str = "string"
) -> list:
    """Evaluate ``expression`` for each of ``values``, supplied as the column ``value``."""
    df = make_df(spark, [(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(expression).collect()]
