"""The response queries in DuckDB SQL.

DuckDB has no XML parser, so bodies are parsed with regular expressions. This is sufficient for the
bodies the crawler stores; XML edge cases are tested against a real parser instead.
"""

from offerloom.plans.pages_sql import decoded
from offerloom.plans.shared_sql import LISTING_SELECT_LIST, NOT_SPACE, SPACE


def _leaf_text_sql(element: str) -> str:
    raw = f"regexp_extract(item, '(?is)<{element}(?: [^>]*)?>(.*?)</{element}>', 1)"
    text = f"CASE WHEN raw LIKE '<![CDATA[%' THEN raw[10:-4] ELSE {decoded('raw')} END"
    text_list = f"list_transform([{raw}], lambda raw: {text})"
    return (
        f"list_filter({text_list}, lambda leaf: regexp_matches(leaf, '{NOT_SPACE}'))[1]"
    )


def _parse_number_sql(text: str) -> str:
    pattern = rf"{SPACE}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{SPACE}*"
    value = f"try_cast({text} AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


CALLS = rf"""
SELECT *, CASE WHEN well_formed THEN try_cast(regexp_extract(
    body, '(?i)<totalEntries>{SPACE}*([0-9]{{1,18}}){SPACE}*</totalEntries>', 1) AS BIGINT)
  END AS total
FROM (
  SELECT DISTINCT *,
    coalesce(regexp_matches(body, '(?i)</searchResponse>\s*$'), false) AS well_formed
  FROM search_responses)
"""

_ITEMS = f"""
SELECT *, {_parse_number_sql("price_text")} AS item_price, {_parse_number_sql("shipping_text")} AS shipping
FROM (
  SELECT * EXCLUDE (item),
    {_leaf_text_sql("title")} AS title, {_leaf_text_sql("viewItemURL")} AS url, {_leaf_text_sql("storeName")} AS seller,
    {_leaf_text_sql("sellerUserName")} AS username, {_leaf_text_sql("feedbackScore")} AS feedback,
    {_leaf_text_sql("convertedCurrentPrice")} AS price_text, {_leaf_text_sql("shippingServiceCost")} AS shipping_text,
    {_leaf_text_sql("listingType")} AS listing_type, {_leaf_text_sql("conditionId")} AS condition_id
  FROM (
    SELECT * EXCLUDE (body, items), unnest(items) AS item,
      generate_subscripts(items, 1)::INT AS item_no
    FROM (
      SELECT *, regexp_extract_all(body, '(?is)<item>(.*?)</item>', 1) AS items
      FROM ({CALLS}) WHERE well_formed)))
"""


def _listing_rows_sql(predicate: str) -> str:
    return f"""
    SELECT response_id, item_no, search_id, query_kind, query_key, search_mode, page_no,
      listing_type,
      CASE WHEN query_kind = 'upc' THEN query_key ELSE 'no upc' END AS upc,
      lower(url) AS url, item_price + coalesce(shipping, 0) AS price, lower(title) AS title,
      coalesce(condition_id, 'unfound') AS condition_id, coalesce(feedback, 'unfound') AS feedback,
      coalesce(seller, 'no store') AS seller, coalesce(username, 'unfound') AS username, ' ' AS ean,
      date_trunc('minute', captured_at) AS captured_at,
      CASE WHEN search_mode = 'lookup' THEN 'no' ELSE ' ' END AS url_check
    FROM ({_ITEMS}) i
    WHERE i.title IS NOT NULL AND i.url IS NOT NULL AND item_price IS NOT NULL
      AND (shipping_text IS NULL OR shipping IS NOT NULL) AND {predicate}
    """


LENIENT_ROWS = _listing_rows_sql("total IS NOT NULL")

STRICT_ROWS = _listing_rows_sql(
    "i.feedback IS NOT NULL AND i.username IS NOT NULL AND i.condition_id IS NOT NULL"
)

RESPONSE_ITEMS = f"""
SELECT response_id, item_no, title, url, seller, username, feedback, price_text, shipping_text,
  listing_type, condition_id
FROM ({_ITEMS})
"""

PARSE_ITEMS_LENIENT = (
    f"SELECT response_id, item_no, {LISTING_SELECT_LIST} FROM ({LENIENT_ROWS})"
)

PARSE_ITEMS_STRICT = (
    f"SELECT response_id, item_no, {LISTING_SELECT_LIST} FROM ({STRICT_ROWS})"
)

REJECTED_ITEMS = f"""
SELECT response_id, 0 AS item_no, query_kind, query_key,
  CASE WHEN coalesce(body, '') = '' THEN 'no_body' WHEN NOT well_formed THEN 'malformed'
    ELSE 'no_total' END AS reason
FROM ({CALLS}) WHERE total IS NULL
UNION ALL
SELECT response_id, item_no, query_kind, query_key,
  CASE WHEN price_text IS NULL THEN 'no_price' WHEN title IS NULL THEN 'no_title'
    WHEN url IS NULL THEN 'no_url' WHEN item_price IS NULL THEN 'bad_price'
    WHEN shipping_text IS NOT NULL AND shipping IS NULL THEN 'bad_shipping' END AS reason
FROM ({_ITEMS}) WHERE total IS NOT NULL AND reason IS NOT NULL
"""

MORE_PAGES = f"""
SELECT *, total_entries >= 200 AND call_no <= 5000 AS has_more
FROM (
  SELECT response_id, search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY page_no, response_id) AS call_no,
    coalesce(total, 0) AS total_entries, coalesce(n, 0) AS n_items
  FROM ({CALLS})
  LEFT JOIN (SELECT response_id, count(*) AS n FROM ({_ITEMS}) GROUP BY 1) USING (response_id))
"""

PRICE_CURSOR = f"""
WITH pages AS (
  SELECT response_id, list(price ORDER BY item_no) AS prices FROM ({LENIENT_ROWS}) GROUP BY 1),
seen AS (
  SELECT response_id, search_id, page_no,
    flatten(list(coalesce(prices, [])) OVER (PARTITION BY search_id ORDER BY page_no, response_id))
      AS so_far
  FROM ({CALLS}) LEFT JOIN pages USING (response_id) WHERE search_mode = 'cursor'),
folded AS (
  SELECT *, list_reduce(list_prepend(1.0::DOUBLE, so_far),
    lambda c, p: CASE WHEN p >= c THEN p + 0.5 ELSE c END) AS cursor_after
  FROM seen)
SELECT response_id, search_id, page_no,
  lag(cursor_after, 1, 1.0)
    OVER (PARTITION BY search_id ORDER BY page_no, response_id) AS cursor_before,
  cursor_after
FROM folded
"""

LISTING_FILTER = f"""
SELECT response_id, item_no, search_mode, url, price,
  CASE search_mode WHEN 'cursor' THEN cursor_before WHEN 'paged' THEN 25 END AS min_price
FROM ({LENIENT_ROWS}) LEFT JOIN ({PRICE_CURSOR}) USING (response_id)
WHERE listing_type = 'FixedPrice' AND CASE search_mode
  WHEN 'cursor' THEN price BETWEEN cursor_before AND 150 WHEN 'paged' THEN price >= 25 ELSE true END
"""
