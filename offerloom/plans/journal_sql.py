"""DuckDB reference query for the autosave journal."""

from offerloom.plans.crawl_jobs_sql import CURSOR_ROWS, new_listings_sql
from offerloom.plans.shared_sql import DEDUPLICATED_MASTER

AUTOSAVE_JOURNAL_JOB = f"""
WITH numbered AS (
  SELECT response_id, (row_number() OVER (ORDER BY response_id) + 499) // 500 AS save_no
  FROM (SELECT DISTINCT response_id FROM search_responses WHERE search_mode = 'cursor')),
saves AS (
  SELECT save_no, count(*) AS n_responses, max(response_id) AS last_response_id,
    coalesce(sum(n_found), 0)::BIGINT AS n_rows, coalesce(sum(n_new), 0)::BIGINT AS n_added
  FROM numbered
  LEFT JOIN (SELECT response_id, count(*) AS n_found FROM ({CURSOR_ROWS}) GROUP BY 1)
    USING (response_id)
  LEFT JOIN (SELECT response_id, count(*) AS n_new FROM ({new_listings_sql(CURSOR_ROWS)}) GROUP BY 1)
    USING (response_id)
  GROUP BY save_no)
SELECT *, ((SELECT count(*) FROM ({DEDUPLICATED_MASTER})) + sum(n_added) OVER (ORDER BY save_no))::BIGINT
  AS n_listings
FROM saves
"""
