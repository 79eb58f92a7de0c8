"""Explicit schemas. Nothing is inferred, so product codes stay strings and keep leading zeros."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by name, filling missing columns with null and dropping extras."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


_LISTING_TYPES = dict(
    upc=STRING,
    url=STRING,
    price=DOUBLE,
    title=STRING,
    condition_id=STRING,
    feedback=STRING,
    seller=STRING,
    username=STRING,
    ean=STRING,
    captured_at=TIMESTAMP,
    url_check=STRING,
)
LISTING_COLUMNS = tuple(_LISTING_TYPES)
CODE_COLUMNS = ("upc", "ean", "url_check")

# Maps each listing column to its CSV header name.
CSV_HEADERS = {
    "upc": "UPC",
    "url": "URL",
    "price": "Price",
    "title": "Title",
    "condition_id": "Condition",
    "feedback": "Feedback",
    "seller": "Seller",
    "username": "Username",
    "ean": "EAN",
    "captured_at": "Timestamp",
    "url_check": "URLcheck",
}

MASTER = build_schema(row_id=LONG, **_LISTING_TYPES)

# Adds lineage: the runs that inserted a listing, updated it and set its codes, and their sources.
SAVED_MASTER = build_schema(
    row_id=LONG,
    **_LISTING_TYPES,
    added_by=STRING,
    updated_by=STRING,
    coded_by=STRING,
    query_key=STRING,
    page_no=INT,
    response_id=LONG,
    item_no=INT,
    sighting_id=LONG,
    page_id=LONG,
)

SIGHTINGS = build_schema(sighting_id=LONG, **_LISTING_TYPES)

RESPONSES = build_schema(
    response_id=LONG,
    search_id=LONG,
    query_kind=STRING,
    query_key=STRING,
    search_mode=STRING,
    page_no=INT,
    account_no=INT,
    captured_at=TIMESTAMP,
    body=STRING,
)

PAGES = build_schema(
    page_id=LONG, url=STRING, fetched_at=TIMESTAMP, http_status=INT, html=BinaryType()
)

SCRAPE_RESULTS = build_schema(
    scrape_id=LONG,
    url=STRING,
    upc=STRING,
    ean=STRING,
    url_check=STRING,
    scraped_at=TIMESTAMP,
)

SEARCH_TERMS = build_schema(term_id=LONG, query_kind=STRING, query_key=STRING)

CSV_RECORDS = build_schema(
    record_id=LONG, folder=STRING, file_name=STRING, record_text=STRING
)
