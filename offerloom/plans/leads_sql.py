"""The lead queries in DuckDB SQL."""

from offerloom.plans.pricing_sql import FAIR_PRICES
from offerloom.plans.shared_sql import (
    LISTINGS,
    PRICED_LISTINGS,
    low,
    is_trusted_seller_sql,
    is_valid_code_sql,
)

_WITH_MEAN = f"SELECT *, avg(price) OVER (PARTITION BY upc) AS mean_price FROM ({PRICED_LISTINGS})"

_LEADS = f"""
SELECT * FROM ({_WITH_MEAN}) WHERE {low("price", "mean_price")} AND {is_trusted_seller_sql("feedback")}
"""

PRICE_LEADS_JOB = f"""
SELECT url, upc, price, mean_price, try_cast(feedback AS BIGINT) AS feedback_score FROM ({_LEADS})
"""

LEADS_BY_CONDITION = f"""
SELECT url, upc, condition_id, price, avg(price) OVER alike AS mean_price,
  count(*) OVER alike AS n_listings
FROM ({PRICED_LISTINGS}) WHERE condition_id <> 'unfound'
WINDOW alike AS (PARTITION BY upc, condition_id)
QUALIFY {low("price", "mean_price")} AND {is_trusted_seller_sql("feedback")}
"""

PRICE_DROP_LEADS = f"""
SELECT url, m.upc, m.price AS old_price, s.price AS new_price, mean_price, s.captured_at AS seen_at
FROM ({_WITH_MEAN}) m JOIN (
  SELECT * FROM crawl_listings WHERE isfinite(price)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, sighting_id DESC) = 1
) s USING (url)
WHERE NOT {low("m.price", "mean_price")} AND {low("s.price", "mean_price")}
  AND {is_trusted_seller_sql("s.feedback")} AND (m.captured_at IS NULL OR s.captured_at > m.captured_at)
"""

LEADS_AS_OF_CAPTURE = f"""
WITH timed AS (
  SELECT *, avg(price) OVER (PARTITION BY upc) AS final_mean FROM ({PRICED_LISTINGS})
  WHERE captured_at IS NOT NULL)
SELECT l.url, l.upc, l.captured_at, l.price, count(*) AS n_earlier, avg(e.price) AS earlier_mean,
  l.final_mean, {low("l.price", "l.final_mean")} AS still_lead
FROM timed l JOIN timed e ON e.upc = l.upc AND e.captured_at < l.captured_at
WHERE {is_trusted_seller_sql("l.feedback")}
GROUP BY l.url, l.upc, l.captured_at, l.price, l.final_mean
HAVING {low("l.price", "avg(e.price)")}
"""

RESALE_MARGINS = f"""
SELECT l.url, l.upc, l.price, r.url AS rival_url, r.price AS rival_price,
  r.price - l.price AS margin
FROM ({_LEADS}) l LEFT JOIN ({PRICED_LISTINGS}) r ON r.upc = l.upc AND r.price > l.price
  AND NOT coalesce(r.username = l.username AND l.username <> 'unfound', false)
QUALIFY row_number() OVER (PARTITION BY l.url ORDER BY r.price, r.url) = 1
"""

SELLER_SCORECARD = f"""
SELECT username, count(*) AS n_listings, count(DISTINCT upc) FILTER ({is_valid_code_sql("upc")}) AS n_products,
  first(try_cast(feedback AS BIGINT) ORDER BY captured_at DESC NULLS LAST, row_id DESC)
    FILTER (regexp_full_match(feedback, '-?[0-9]{{1,18}}')) AS feedback_score,
  avg(price / mean_price) FILTER (isfinite(price) AND mean_price > 0) AS price_index,
  count(*) FILTER (url IN (SELECT url FROM ({_LEADS}))) AS n_leads
FROM ({LISTINGS}) LEFT JOIN (SELECT upc, mean_price FROM ({FAIR_PRICES})) USING (upc)
WHERE username <> 'unfound' GROUP BY username
"""
