"""Parse stored search responses into listing rows.

Response bodies are parsed map-side, so only the extracted fields are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    struct,
    to_json,
    transform,
    when,
)

from offerloom import sentinels
from offerloom.functions import response_xml as xml
from offerloom.functions.times import to_minute
from offerloom.operators.keyed import first_per_key, with_column_evaluated_once
from offerloom.operators.ordered import number_rows

# query_kind values: the type of search term
KEYWORD, STORE, UPC = "keyword", "store", "upc"
# search_mode values: paginate by increasing minimum price, by page number, or fetch one page per code
CURSOR = "cursor"
PAGED = "paged"
LOOKUP = "lookup"

# Pagination continues while a search reports a full page of listings and is within the call limit.
FULL_PAGE_SIZE = 200
CALL_LIMIT = 5000

SEARCH_KEY = ("query_kind", "query_key")
CALL_ORDER = ("page_no", "response_id")
ITEM_ORDER = ("response_id", "item_no")

# Fields that strict parsing requires and lenient parsing fills with a sentinel when missing.
_DETAIL_COLUMNS = ("condition_id", "feedback", "username")


def filter_by_search(
    responses: DataFrame, kind: str | None = None, mode: str | None = None
) -> DataFrame:
    """Filter responses by query kind, search mode, or both."""
    for column, value in (("query_kind", kind), ("search_mode", mode)):
        if value is not None:
            responses = responses.filter(col(column) == value)
    return responses


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each body with its parsed ``items`` and ``total_entries`` (null for a failed call)."""
    return _parse_bodies(responses).drop("body", "document")


def with_totals(responses: DataFrame) -> DataFrame:
    """Replace each body with ``total_entries``, like :func:`parse_responses` but skipping items."""
    parsed_df = with_column_evaluated_once(
        responses, "document", xml.parse_body("body", with_items=False)
    )
    total = xml.total_entries(col("document"))
    return parsed_df.withColumn("total_entries", total).drop("body", "document")


def deduplicate_responses(df: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``."""
    return first_per_key(df, ["response_id"], ["response_id"])


def explode_items(parsed_df: DataFrame) -> DataFrame:
    """Return one row per item, with its raw field values."""
    return parsed_df.select("response_id", inline("items"))


def extract_listings(parsed_df: DataFrame, strict: bool | Column = False) -> DataFrame:
    """Return one row per valid item, with the listing columns and ``item_no`` added.

    Lenient parsing requires ``total_entries`` and fills missing seller details and conditions with
    sentinels. Strict parsing does not require a total but drops items missing any of those fields.
    ``strict`` may be a boolean column evaluated per response.
    """
    item = col("item")
    strict = lit(strict)
    has_details = concat(*(item[name] for name in _DETAIL_COLUMNS)).isNotNull()
    queried_upc = when(col("query_kind") == UPC, col("query_key"))
    lookup_status = when(col("search_mode") == LOOKUP, sentinels.LOOKED_UP)
    listing_cols = {
        "upc": queried_upc.otherwise(sentinels.NO_UPC),
        "url": lower(item["url"]),
        "price": xml.total_price(item),
        "title": lower(item["title"]),
        **{
            name: coalesce(item[name], lit(sentinels.UNFOUND))
            for name in _DETAIL_COLUMNS
        },
        "seller": coalesce(item["seller"], lit(sentinels.NO_STORE)),
        "ean": lit(sentinels.BLANK),
        "url_check": lookup_status.otherwise(sentinels.BLANK),
        "item_no": item["item_no"],
    }
    eligible_df = parsed_df.filter(strict | isnotnull("total_entries"))
    return (
        eligible_df.withColumn("captured_at", to_minute("captured_at"))
        .withColumn("item", explode("items"))
        .filter(xml.item_rejection_reason(item).isNull() & (~strict | has_details))
        .withColumns(listing_cols)
        .drop("items", "item")
    )


def with_offers(parsed_df: DataFrame) -> DataFrame:
    """Replace ``items`` with ``offers``: selected fields of each item that lenient parsing accepts."""

    def to_offer(item: Column) -> Column:
        offer = struct(
            item["item_no"].alias("item_no"),
            lower(item["url"]).alias("url"),
            xml.total_price(item).alias("price"),
            item["listing_type"].alias("listing_type"),
        )
        return when(
            isnotnull("total_entries") & xml.item_rejection_reason(item).isNull(), offer
        )

    return parsed_df.withColumn(
        "offers", array_compact(transform("items", to_offer))
    ).drop("items")


def get_response_prices(offers_df: DataFrame) -> DataFrame:
    """Return each response's search ID, page number, total and offer ``prices`` in item order."""
    prices = col("offers.price").alias("prices")
    return offers_df.select(
        "response_id", "search_id", "page_no", "total_entries", prices
    )


def cursor_calls(responses: DataFrame) -> DataFrame:
    """Parse the stored responses of cursor searches and apply :func:`get_response_prices`."""
    return get_response_prices(
        with_offers(parse_responses(filter_by_search(responses, mode=CURSOR)))
    )


def get_rejected_items(responses: DataFrame) -> DataFrame:
    """Return the records rejected by lenient parsing, with the ``reason`` and ``raw`` body or item.

    An invalid response produces a single row with ``item_no`` 0.
    """
    failure_reason = (
        when(isnull("body") | (col("body") == ""), "no_body")
        .when(~xml.is_well_formed(col("document")), "malformed")
        .when(isnull("total_entries"), "no_total")
    )
    exploded_df = _parse_bodies(responses).select(
        "response_id",
        *SEARCH_KEY,
        failure_reason.alias("failure"),
        "body",
        explode_outer(when(isnotnull("total_entries"), col("items"))).alias("item"),
    )
    is_item = isnotnull("item")
    validated_df = exploded_df.select(
        "response_id",
        coalesce("item.item_no", lit(0)).alias("item_no"),
        *SEARCH_KEY,
        when(is_item, xml.item_rejection_reason(col("item")))
        .otherwise(col("failure"))
        .alias("reason"),
        when(is_item, to_json("item")).otherwise(col("body")).alias("raw"),
    )
    return validated_df.filter(isnotnull("reason")).dropDuplicates(list(ITEM_ORDER))


def has_more_pages(
    total_entries: Column | str,
    n_calls: Column | str,
    page_size: int = FULL_PAGE_SIZE,
    call_limit: int = CALL_LIMIT,
) -> Column:
    """Check whether pagination continues after call number ``n_calls`` reports ``total_entries``."""
    n_calls = col(n_calls) if isinstance(n_calls, str) else n_calls
    return (coalesce(total_entries, lit(0)) >= page_size) & (n_calls <= call_limit)


def compute_paging_decisions(
    parsed_df: DataFrame, page_size: int = FULL_PAGE_SIZE, call_limit: int = CALL_LIMIT
) -> DataFrame:
    """Number the responses within each search and flag whether another call should follow."""
    calls_df = parsed_df.select(
        "response_id",
        "search_id",
        "page_no",
        coalesce("total_entries", lit(0)).alias("total_entries"),
        size("items").cast("bigint").alias("n_items"),
    ).distinct()
    return number_rows(calls_df, "call_no", CALL_ORDER, ["search_id"]).select(
        "response_id",
        "search_id",
        "call_no",
        "total_entries",
        "n_items",
        has_more_pages("total_entries", "call_no", page_size, call_limit).alias(
            "has_more"
        ),
    )


def _parse_bodies(responses: DataFrame) -> DataFrame:
    document = col("document")
    return with_column_evaluated_once(
        responses, "document", xml.parse_body("body")
    ).withColumns(
        {"total_entries": xml.total_entries(document), "items": xml.items(document)}
    )
