"""DuckDB reference queries for the crawl jobs."""

from offerloom.plans.pages_sql import EXTRACT_CODES, IS_LATEST_PAGE, PAGE_CODES
from offerloom.plans.planning_sql import COLLECTION_PLAN_JOB, UPC_BATCHES
from offerloom.plans.responses_sql import LENIENT_ROWS, STRICT_ROWS
from offerloom.plans.shared_sql import (
    DEDUPLICATED_MASTER,
    LISTING_SELECT_LIST,
    low,
    is_trusted_seller_sql,
    is_valid_code_sql,
)


def new_listings_sql(listings_sql: str, order_by: str = "response_id, item_no") -> str:
    """Build a query for the first listing of each URL that is not already in the master."""
    return f"""
    SELECT * FROM ({listings_sql}) ANTI JOIN master_listings USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY {order_by}) = 1
    """


def _append_listings_sql(listings_sql: str) -> str:
    return f"""
    SELECT {LISTING_SELECT_LIST}, false AS is_new FROM ({DEDUPLICATED_MASTER})
    UNION ALL SELECT {LISTING_SELECT_LIST}, true FROM ({new_listings_sql(listings_sql)})
    """


def _enrich_codes_sql(listings_sql: str) -> str:
    return f"""
    SELECT m.* REPLACE (coalesce(c.upc, m.upc) AS upc, coalesce(c.ean, m.ean) AS ean,
      coalesce(c.url_check, m.url_check) AS url_check), c.url IS NOT NULL AS just_coded
    FROM ({listings_sql}) m LEFT JOIN ({EXTRACT_CODES}) c
      ON c.url = CASE WHEN m.upc = 'no upc' THEN m.url END
    """


def _sample_job_sql(kind: str, last_page: int) -> str:
    listings_sql = f"""
    SELECT * FROM ({STRICT_ROWS}) SEMI JOIN search_terms USING (query_kind, query_key)
    WHERE query_kind = '{kind}' AND search_mode = 'paged' AND page_no BETWEEN 1 AND {last_page}
    """
    return f"SELECT {LISTING_SELECT_LIST}, query_key, page_no FROM ({_enrich_codes_sql(new_listings_sql(listings_sql))})"


CURSOR_ROWS = f"SELECT * FROM ({LENIENT_ROWS}) WHERE search_mode = 'cursor'"

_KEYWORD_ROWS = f"{CURSOR_ROWS} AND query_kind = 'keyword'"
_TOP_UP_ROWS = f"""
{CURSOR_ROWS} AND query_kind = 'upc' AND query_key IN (SELECT upc FROM ({COLLECTION_PLAN_JOB}))
"""
_LOOKUP_ROWS = f"""
SELECT * FROM ({STRICT_ROWS}) JOIN ({UPC_BATCHES}) USING (upc)
WHERE query_kind = 'upc' AND search_mode = 'lookup'
"""
_ALL_ROWS = f"{CURSOR_ROWS} UNION ALL SELECT * FROM ({STRICT_ROWS}) WHERE search_mode <> 'cursor'"

KEYWORD_CRAWL_JOB = f"SELECT {LISTING_SELECT_LIST}, is_new FROM ({_enrich_codes_sql(_append_listings_sql(_KEYWORD_ROWS))})"

UPC_TOPUP_JOB = f"SELECT {LISTING_SELECT_LIST}, is_new FROM ({_enrich_codes_sql(_append_listings_sql(_TOP_UP_ROWS))})"

KEYWORD_SAMPLE_JOB = _sample_job_sql("keyword", 99)

STORE_SAMPLE_JOB = _sample_job_sql("store", 100)

UPC_LOOKUP_JOB = f"""
SELECT {LISTING_SELECT_LIST}, batch_no FROM ({new_listings_sql(_LOOKUP_ROWS, "batch_no, response_id, item_no")})
"""

ENRICH_CODES_JOB = (
    f"SELECT {LISTING_SELECT_LIST} FROM ({_enrich_codes_sql(DEDUPLICATED_MASTER)})"
)

RESUME_ENRICHMENT_JOB = f"""
WITH codes AS ({PAGE_CODES}),
settling AS (
  SELECT * FROM (
    (SELECT *, 1 AS run FROM codes WHERE fetched_at < '2024-04-15' QUALIFY {IS_LATEST_PAGE})
    UNION ALL (SELECT *, 2 FROM codes QUALIFY {IS_LATEST_PAGE}))
  QUALIFY run = min(run) OVER (PARTITION BY url))
SELECT url, coalesce(c.upc, m.upc) AS upc, coalesce(c.ean, m.ean) AS ean,
  CASE WHEN run IS NULL THEN url_check ELSE 'yes' END AS url_check, run AS settled_in_run
FROM ({DEDUPLICATED_MASTER}) m LEFT JOIN settling c USING (url) WHERE m.upc = 'no upc'
"""

CRAWL_TO_LEADS = f"""
SELECT url, upc, price, avg(price) OVER (PARTITION BY upc) AS mean_price,
  try_cast(feedback AS BIGINT) AS feedback_score, is_new, just_coded
FROM ({_enrich_codes_sql(_append_listings_sql(_ALL_ROWS))})
WHERE url IS NOT NULL AND {is_valid_code_sql("upc")} AND isfinite(price)
QUALIFY {low("price", "mean_price")} AND {is_trusted_seller_sql("feedback")}
"""
