"""Parsing of search response XML into items, item fields and the reported total."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_xml,
    lit,
    rlike,
    struct,
    transform,
    when,
)

from offerloom.functions.prices import parse_amount
from offerloom.functions.text import (
    extract_full_match_group,
    has_content,
    is_full_match,
)

# Path of each field, relative to the item element.
ITEM_FIELDS = {
    "title": "title",
    "url": "viewItemURL",
    "seller": "storeInfo/storeName",
    "username": "sellerInfo/sellerUserName",
    "feedback": "sellerInfo/feedbackScore",
    "price_text": "sellingStatus/convertedCurrentPrice",
    "shipping_text": "shippingInfo/shippingServiceCost",
    "listing_type": "listingInfo/listingType",
    "condition_id": "condition/conditionId",
}

_ENVELOPE = "paginationOutput struct<totalEntries string>, _unparsed string"
_ITEMS = """item array<struct<
    title string,
    viewItemURL string,
    storeInfo struct<storeName string>,
    sellerInfo struct<sellerUserName string, feedbackScore string>,
    sellingStatus struct<convertedCurrentPrice string>,
    shippingInfo struct<shippingServiceCost string>,
    listingInfo struct<listingType string>,
    condition struct<conditionId string>>>"""
_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_unparsed",
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
}

# ``from_xml`` stops at the end of the root element, so it would accept trailing garbage or a second
# document. This pattern allows only whitespace, comments and processing instructions after the root.
_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_PROLOG = rf"(?:[^<]++|{_COMMENT_OR_PI}|<!(?!--))*+"
_ROOT_TAG = r"""<([^\s/>]++)(?:"[^"]*+"|'[^']*+'|[^/>])*+"""
_ROOT_CONTENT = rf"(?:[^<]++|<(?![!?]|/\1\s*>)|<!\[CDATA\[.*?\]\]>|{_COMMENT_OR_PI})*+"
_SINGLE_ROOT_DOCUMENT = rf"(?s){_PROLOG}{_ROOT_TAG}(?:/>|>{_ROOT_CONTENT}</\1\s*>)(?:\s++|{_COMMENT_OR_PI})*+"
# The full check takes half as long as parsing, so two cheap searches give typical bodies a fast path.
_EXPECTED_ROOT_START = r"\A(?:<\?xml[^>]*>)?\s*<searchResponse>"
_PREMATURE_ROOT_END = r"</searchResponse(?!>\s*\z)"


def parse_body(body: Column | str, with_items: bool = True) -> Column:
    """Parse XML into a struct for :func:`is_well_formed`, :func:`total_entries` and :func:`items`."""
    schema = f"{_ITEMS}, {_ENVELOPE}" if with_items else _ENVELOPE
    is_fast_path = rlike(body, lit(_EXPECTED_ROOT_START)) & ~rlike(
        body, lit(_PREMATURE_ROOT_END)
    )
    return when(
        is_fast_path | is_full_match(body, _SINGLE_ROOT_DOCUMENT),
        from_xml(body, schema, _OPTIONS),
    )


def is_well_formed(document: Column) -> Column:
    """Return whether the body parsed as a single complete XML document."""
    return document.isNotNull() & document["_unparsed"].isNull()


def total_entries(document: Column) -> Column:
    """Return the total listing count reported by the response, or null if the API call failed."""
    total = extract_full_match_group(
        document["paginationOutput"]["totalEntries"], r"\s*([0-9]{1,18})\s*"
    )
    return when(is_well_formed(document), total.cast("bigint"))


def items(document: Column) -> Column:
    """Return the items directly under the root, or an empty array if the body is malformed.

    Each item is a struct of ``item_no`` and the raw ``ITEM_FIELDS`` (null if missing or blank).
    """

    def extract_field(element: Column, path: str) -> Column:
        leaf = reduce(getitem, path.split("/"), element)
        return when(has_content(leaf), leaf)

    def flatten_item(element: Column, index: Column) -> Column:
        fields = (
            extract_field(element, path).alias(name)
            for name, path in ITEM_FIELDS.items()
        )
        return struct((index + 1).alias("item_no"), *fields)

    elements = when(is_well_formed(document), document["item"])
    return coalesce(transform(elements, flatten_item), array())


def total_price(item: Column) -> Column:
    """Return price plus shipping (0 if missing), or null if either is not numeric."""
    shipping = coalesce(item["shipping_text"], lit("0"))
    return parse_amount(item["price_text"]) + parse_amount(shipping)


def item_rejection_reason(item: Column) -> Column:
    """Return the item's first validation failure, or null if it is a valid listing."""
    price = item["price_text"]
    shipping = item["shipping_text"]
    return (
        when(price.isNull(), "no_price")
        .when(item["title"].isNull(), "no_title")
        .when(item["url"].isNull(), "no_url")
        .when(parse_amount(price).isNull(), "bad_price")
        .when(shipping.isNotNull() & parse_amount(shipping).isNull(), "bad_shipping")
    )
