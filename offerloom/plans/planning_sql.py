"""The planning queries in DuckDB SQL."""

from offerloom.plans.responses_sql import CALLS, LENIENT_ROWS
from offerloom.plans.shared_sql import LISTINGS, NOT_SPACE, is_valid_code_sql, words

_COUNTS = "SELECT upc, count(*) AS n_listings FROM master_listings WHERE upc IS NOT NULL GROUP BY 1"

UPC_COUNTS = f"""
SELECT *, row_number() OVER (ORDER BY n_listings DESC, upc) AS rank_no FROM ({_COUNTS})
"""

COLLECTION_PLAN_JOB = f"""
SELECT *, CASE WHEN queue_no <= 5001 THEN 1 ELSE 2 END AS account_no
FROM (
  SELECT *, row_number() OVER (ORDER BY n_listings DESC, upc) AS queue_no
  FROM ({_COUNTS}) WHERE n_listings < 30)
WHERE queue_no <= 100005
"""

LOW_SAMPLE_UPCS = (
    f"SELECT *, 50 - n_listings AS n_missing FROM ({_COUNTS}) WHERE n_listings < 50"
)

UPC_BATCHES = """
SELECT *, (queue_no - 1) // 220 AS batch_no
FROM (
  SELECT upc, min(row_id) AS first_row_id, row_number() OVER (ORDER BY min(row_id)) AS queue_no
  FROM master_listings GROUP BY upc)
"""

STALE_UPCS = f"""
SELECT upc, n_listings, last_queried_at,
  row_number() OVER (ORDER BY last_queried_at NULLS FIRST, n_listings, upc) AS queue_no
FROM ({_COUNTS}) LEFT JOIN (
  SELECT query_key AS upc, max(captured_at) AS last_queried_at
  FROM ({CALLS}) WHERE query_kind = 'upc' AND total IS NOT NULL GROUP BY 1) USING (upc)
WHERE {is_valid_code_sql("upc")}
"""

PENDING_URLS = f"SELECT url FROM ({LISTINGS}) WHERE upc = 'no upc'"

SCRAPE_QUEUE = f"""
SELECT url, count(DISTINCT page_id) AS failed_fetches, max(fetched_at) AS last_attempt_at
FROM ({PENDING_URLS}) LEFT JOIN listing_pages USING (url)
WHERE url NOT IN (SELECT url FROM scrape_results WHERE upc IS NOT NULL)
GROUP BY url HAVING count(html) = 0
"""

PAGE_REQUEST_GRID = f"""
WITH grid AS (
  SELECT *, unnest(range(1, CASE query_kind WHEN 'keyword' THEN 100 ELSE 101 END))::INT AS page_no
  FROM (
    SELECT DISTINCT query_kind, query_key FROM search_terms
    WHERE query_kind IN ('keyword', 'store') AND regexp_matches(query_key, '{NOT_SPACE}')))
SELECT query_kind, query_key, page_no, count(response_id) AS n_calls, count(total) > 0 AS answered
FROM grid LEFT JOIN (SELECT * FROM ({CALLS}) WHERE search_mode = 'paged')
  USING (query_kind, query_key, page_no)
GROUP BY ALL
"""

SEARCH_YIELD = f"""
WITH found AS ({LENIENT_ROWS}),
effort AS (
  SELECT query_kind, query_key, count(DISTINCT search_id) AS n_searches, count(*) AS n_calls,
    count(*) - count(total) AS n_failed
  FROM ({CALLS}) GROUP BY ALL),
gain AS (
  SELECT query_kind, query_key, count(*) AS n, count(DISTINCT url) AS n_distinct,
    count(DISTINCT url) FILTER (response_id = first_id AND NOT known) AS n_new
  FROM (
    SELECT *, min(response_id) OVER (PARTITION BY url) AS first_id,
      EXISTS (SELECT 1 FROM master_listings m WHERE m.url = found.url) AS known
    FROM found)
  GROUP BY ALL)
SELECT effort.*, coalesce(n, 0) AS n_rows, coalesce(n_distinct, 0) AS n_urls,
  coalesce(n_new, 0) AS n_new_urls, coalesce(n_new, 0) / n_calls AS new_per_call
FROM effort LEFT JOIN gain USING (query_kind, query_key)
"""

KEYWORD_SUGGESTIONS = f"""
SELECT word, count(DISTINCT upc) AS n_products, count(*) AS n_listings,
  (row_number() OVER (ORDER BY count(DISTINCT upc) DESC, word))::INT AS suggestion_no
FROM (
  SELECT upc, unnest({words("title")}) AS word FROM master_listings
  WHERE {is_valid_code_sql("upc")} AND upc IN (SELECT upc FROM ({LOW_SAMPLE_UPCS})))
WHERE word NOT IN (
  SELECT {words("query_key")}[1] FROM search_terms
  WHERE query_kind = 'keyword' AND len({words("query_key")}) = 1)
GROUP BY word QUALIFY suggestion_no <= 100
"""

CALL_SCHEDULE_JOB = f"""
WITH totals AS (
  SELECT query_kind, query_key, total AS total_entries FROM ({CALLS})
  WHERE search_mode = 'paged' AND total IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY query_kind, query_key ORDER BY captured_at DESC, response_id DESC) = 1),
firsts AS (SELECT query_kind, query_key, min(term_id) AS term_id FROM search_terms GROUP BY ALL)
SELECT *, ((call_no - 1) // 10000 + 1)::INT AS day_no,
  ((call_no - 1) // 5000 % 2 + 1)::INT AS account_no
FROM (
  SELECT query_kind, query_key, page_no, total_entries,
    row_number() OVER (ORDER BY term_id, page_no) AS call_no
  FROM ({PAGE_REQUEST_GRID})
  JOIN firsts USING (query_kind, query_key) LEFT JOIN totals USING (query_kind, query_key)
  WHERE NOT answered AND (page_no - 1) * 100 < coalesce(total_entries, 1))
"""
