"""DuckDB reference SQL for the final results of the call streams."""

from offerloom.plans.responses_sql import CALLS, PRICE_CURSOR

CURSOR_STATE_STREAM = f"""
SELECT search_id, last(cursor_after ORDER BY page_no, response_id) AS min_price,
  count(*) AS n_calls,
  NOT (last(coalesce(total, 0) ORDER BY page_no, response_id) >= 200 AND count(*) <= 5000)
    AS is_done
FROM ({PRICE_CURSOR}) JOIN ({CALLS}) USING (search_id, page_no, response_id) GROUP BY search_id
"""

QUOTA_USAGE_STREAM = """
SELECT account_no, captured_at::DATE AS call_date, count(*) AS n_calls,
  count(*) - count(body) AS n_unanswered, max(captured_at) AS last_call_at,
  greatest(5000 - count(*), 0) AS calls_left, count(*) > 5000 AS over_quota
FROM (SELECT DISTINCT * FROM search_responses) GROUP BY 1, 2
"""
