"""The catalogue searches in DuckDB SQL."""

from offerloom.plans.shared_sql import LISTINGS, NOT_SPACE, PRICED_LISTINGS, words

SEARCH_LISTINGS = f"""
WITH searches AS (
  SELECT DISTINCT query_kind, query_key FROM search_terms
  WHERE regexp_matches(query_key, '{NOT_SPACE}')),
listings AS ({LISTINGS})
SELECT query_kind, query_key, url, price
FROM (SELECT *, unnest({words("query_key")}) AS word FROM searches WHERE query_kind = 'keyword')
JOIN (SELECT url, price, unnest({words("title")}) AS word FROM listings) USING (word)
GROUP BY query_kind, query_key, url, price HAVING count(*) = len({words("query_key")})
UNION ALL
SELECT searches.*, url, price FROM searches JOIN listings ON seller = query_key
WHERE query_kind = 'store'
UNION ALL
SELECT searches.*, url, price FROM searches JOIN listings ON upc = query_key
WHERE query_kind = 'upc'
"""

SEARCH_RESULT_PAGES = f"""
SELECT *, row_number() OVER (PARTITION BY query_kind, query_key ORDER BY price, url) AS result_no,
  (result_no + 99) // 100 AS page_no,
  count(*) OVER (PARTITION BY query_kind, query_key) AS total_entries
FROM ({SEARCH_LISTINGS}) WHERE query_kind <> 'upc' AND isfinite(price) AND price >= 25
"""

CHEAPEST_FIRST_PAGE = f"""
SELECT upc, (row_number() OVER (PARTITION BY upc ORDER BY price, url))::INT AS result_no,
  url, price, username
FROM ({PRICED_LISTINGS}) WHERE price BETWEEN 1 AND 150 QUALIFY result_no <= 100
"""

PRICE_CURSOR_PAGING = f"""
WITH RECURSIVE pages AS (
  SELECT query_kind, query_key, 0 AS page_no, 1.0::DOUBLE AS min_price,
    1.0::DOUBLE AS next_min_price,
    200::BIGINT AS total_entries, list(price ORDER BY price) AS prices
  FROM ({SEARCH_LISTINGS}) WHERE price BETWEEN 1 AND 150 GROUP BY query_kind, query_key
  UNION ALL
  SELECT query_kind, query_key, page_no + 1, next_min_price,
    list_reduce(list_prepend(next_min_price, remaining[:200]),
      lambda c, p: CASE WHEN p >= c THEN p + 0.5 ELSE c END),
    len(remaining), remaining
  FROM (
    SELECT *, list_filter(prices, lambda p: p >= next_min_price) AS remaining
    FROM pages WHERE total_entries >= 200))
SELECT * EXCLUDE (prices), least(total_entries, 200) AS n_items,
  len(list_filter(prices[201:], lambda p: p < next_min_price)) AS n_skipped
FROM pages WHERE page_no > 0
"""
