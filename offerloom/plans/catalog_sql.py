"""DuckDB reference queries for the catalogue jobs and reports."""

from offerloom.plans.shared_sql import (
    DEDUPLICATED_MASTER,
    LISTINGS,
    SPACE,
    is_valid_code_sql,
)

_CODE_SENTINELS = "('no upc', 'not a number', 'not in text', ' ')"


def _profile_sql(column: str, is_sentinel: str = "false", sound: str = "true") -> str:
    is_usable = f"NOT {is_sentinel} AND {column}::VARCHAR <> '' AND {sound}"
    return f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS n_null,
      count({column}) FILTER ({is_sentinel}) AS n_sentinel,
      count({column}) FILTER (NOT {is_sentinel} AND NOT ({is_usable})) AS n_bad,
      count({column}) FILTER ({is_usable}) AS n_usable,
      count(DISTINCT {column}) FILTER ({is_usable}) AS n_distinct
    FROM master_listings
    """


def _most_frequent_sql(column: str, condition: str) -> str:
    return f"""
    SELECT upc, {column} FROM coded WHERE {condition} GROUP BY upc, {column}
    QUALIFY row_number() OVER (PARTITION BY upc ORDER BY count(*) DESC, {column}) = 1
    """


CATALOG_COVERAGE = f"""
SELECT count(*) AS n_listings, count(*) FILTER (upc = 'no upc') AS n_pending,
  count(*) FILTER (coded) AS n_coded, count(DISTINCT upc) FILTER (coded) AS n_upcs,
  count(DISTINCT upc) FILTER (coded AND n >= 3) AS n_covered_upcs,
  count(*) FILTER (coded AND n >= 3) AS n_covered_listings
FROM (SELECT upc, {is_valid_code_sql("upc")} AS coded, count(*) OVER (PARTITION BY upc) AS n FROM ({LISTINGS}))
"""

PRODUCT_CATALOG = f"""
WITH coded AS (SELECT * FROM ({LISTINGS}) WHERE {is_valid_code_sql("upc")}),
products AS (
  SELECT upc, count(*) AS n_listings, count(DISTINCT nullif(username, 'unfound')) AS n_sellers,
    min(captured_at) AS first_seen, max(captured_at) AS last_seen
  FROM coded GROUP BY upc HAVING count(*) >= 3)
SELECT upc, title, ean, n_listings, n_sellers, first_seen, last_seen
FROM products
LEFT JOIN ({_most_frequent_sql("title", "length(title) > 0")}) USING (upc)
LEFT JOIN ({_most_frequent_sql("ean", is_valid_code_sql("ean"))}) USING (upc)
"""

CODE_VALIDATION = f"""
SELECT *, CASE WHEN code IN {_CODE_SENTINELS} THEN 'sentinel'
    WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'not_digits'
    WHEN length(code) NOT BETWEEN 8 AND 14 THEN 'bad_length'
    WHEN ltrim(code, '0') = '' THEN 'all_zeros'
    WHEN list_sum(list_transform(range(1, length(code) + 1),
      lambda i: try_cast(code[-i] AS INT) * CASE WHEN i % 2 = 0 THEN 3 ELSE 1 END)) % 10 <> 0
    THEN 'bad_check_digit' ELSE 'ok' END AS verdict,
  CASE WHEN verdict = 'ok' THEN lpad(code, 14, '0') END AS gtin
FROM (
  SELECT code_label, code, count(*) AS n_rows
  FROM (SELECT unnest(['UPC', 'EAN']) AS code_label, unnest([upc, ean]) AS code
    FROM master_listings)
  WHERE code IS NOT NULL GROUP BY ALL)
"""

CODE_CONFLICTS = f"""
WITH claims AS (
  SELECT DISTINCT url, ltrim(upc, '0') AS code
  FROM (SELECT url, upc FROM master_listings UNION ALL SELECT url, upc FROM crawl_listings
    UNION ALL SELECT url, upc FROM scrape_results)
  WHERE url IS NOT NULL AND {is_valid_code_sql("upc")} AND code <> '')
SELECT url, count(*) AS n_codes, string_agg(code, ',' ORDER BY code) AS codes, upc AS master_upc
FROM claims LEFT JOIN ({DEDUPLICATED_MASTER}) USING (url) GROUP BY url, upc HAVING count(*) > 1
"""

PRODUCT_CODE_CLUSTERS = f"""
WITH RECURSIVE pairs AS (
  SELECT CASE WHEN {is_valid_code_sql("upc")} THEN nullif(ltrim(upc, '0'), '') END AS a,
    CASE WHEN {is_valid_code_sql("ean")} THEN nullif(ltrim(ean, '0'), '') END AS b
  FROM master_listings),
links AS (SELECT DISTINCT unnest([a, b]) AS here, unnest([b, a]) AS there FROM pairs),
reach AS (
  SELECT here AS code, here AS other FROM links WHERE here IS NOT NULL
  UNION
  SELECT code, there FROM reach JOIN links ON here = other WHERE there IS NOT NULL)
SELECT code, min(other) AS family_code, count(*) AS family_size FROM reach GROUP BY code
"""

RELISTED_DUPLICATES = f"""
SELECT url, price, first_value(url) OVER offer AS original_url,
  first_value(price) OVER offer AS original_price, count(*) OVER offer AS n_listings
FROM (SELECT *, trim(regexp_replace(lower(title), '{SPACE}+', ' ', 'g'), ' ') AS plain
  FROM ({LISTINGS}))
WHERE plain <> '' AND username <> 'unfound'
WINDOW offer AS (PARTITION BY username, plain, condition_id ORDER BY row_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY url <> original_url
"""

MASTER_QUALITY_PROFILE = "UNION ALL".join(
    [
        _profile_sql("upc", f"(upc IN {_CODE_SENTINELS})", is_valid_code_sql("upc")),
        _profile_sql("url"),
        _profile_sql("price", sound="isfinite(price)"),
        _profile_sql("title"),
        _profile_sql("condition_id", "(condition_id = 'unfound')"),
        _profile_sql(
            "feedback",
            "(feedback = 'unfound')",
            "regexp_full_match(feedback, '-?[0-9]{1,18}')",
        ),
        _profile_sql("seller", "(seller = 'no store')"),
        _profile_sql("username", "(username = 'unfound')"),
        _profile_sql("ean", f"(ean IN {_CODE_SENTINELS})", is_valid_code_sql("ean")),
        _profile_sql("captured_at"),
        _profile_sql("url_check", "(url_check = ' ')", "url_check IN ('yes', 'no')"),
    ]
)
