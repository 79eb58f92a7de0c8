"""DuckDB reference SQL for the final results of the master streams."""

from offerloom.plans.crawl_jobs_sql import CURSOR_ROWS, new_listings_sql
from offerloom.plans.pages_sql import PAGE_CODES
from offerloom.plans.shared_sql import DEDUPLICATED_MASTER, LISTING_SELECT_LIST

AUTOSAVE_INGEST_STREAM = f"""
SELECT {LISTING_SELECT_LIST}, NULL::BIGINT AS response_id FROM ({DEDUPLICATED_MASTER})
UNION ALL SELECT {LISTING_SELECT_LIST}, response_id FROM ({new_listings_sql(CURSOR_ROWS)})
"""

ENRICH_CODES_STREAM = f"""
SELECT coalesce(c.upc, m.upc) AS upc, m.url, price, title, condition_id, feedback, seller, username,
  coalesce(c.ean, m.ean) AS ean, captured_at,
  CASE WHEN page_id IS NULL THEN url_check ELSE 'yes' END AS url_check, page_id
FROM ({DEDUPLICATED_MASTER}) m LEFT JOIN (
  SELECT * FROM ({PAGE_CODES}) QUALIFY page_id = min(page_id) OVER (PARTITION BY url)
) c ON c.url = CASE WHEN m.upc = 'no upc' THEN m.url END
"""
