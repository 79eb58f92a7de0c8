"""The price queries in DuckDB SQL."""

from offerloom.plans.master_jobs_sql import APPEND_NEW_LISTINGS
from offerloom.plans.shared_sql import (
    LISTINGS,
    PRICED_LISTINGS,
    PRICE_AGGREGATES,
    is_valid_code_sql,
)

FAIR_PRICES = f"SELECT upc, {PRICE_AGGREGATES} FROM ({PRICED_LISTINGS}) GROUP BY upc"

FAIR_PRICES_BY_EAN = f"""
SELECT ean, {PRICE_AGGREGATES} FROM ({LISTINGS}) WHERE {is_valid_code_sql("ean")} AND isfinite(price) GROUP BY ean
"""

FAIR_PRICES_ANY_CODE = f"""
SELECT ltrim(CASE WHEN {is_valid_code_sql("upc")} THEN upc WHEN {is_valid_code_sql("ean")} THEN ean END, '0')
  AS product_code,
  {PRICE_AGGREGATES}, count(*) FILTER (NOT {is_valid_code_sql("upc")}) AS n_by_ean
FROM ({LISTINGS}) WHERE isfinite(price) AND product_code <> '' GROUP BY 1
"""

INCREMENTAL_FAIR_PRICES = f"""
SELECT upc, {PRICE_AGGREGATES}, count(sighting_id) AS n_added
FROM ({APPEND_NEW_LISTINGS}) WHERE url IS NOT NULL AND {is_valid_code_sql("upc")} AND isfinite(price)
GROUP BY upc
"""

CLIPPED_FAIR_PRICES = f"""
WITH RECURSIVE clipping AS (
  SELECT upc, list(price) AS kept, count(*) AS n_listings, 0 AS n_rounds
  FROM ({PRICED_LISTINGS}) GROUP BY upc
  UNION ALL
  SELECT upc, inside, n_listings, n_rounds + 1
  FROM (
    SELECT *, list_filter(kept, lambda p: abs(p - mean) - 3 * deviation <= 1e-7) AS inside
    FROM (
      SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation
      FROM clipping WHERE len(kept) > 1))
  WHERE len(inside) < len(kept))
SELECT upc, list_avg(kept) AS mean_price, list_min(kept) AS min_price, list_max(kept) AS max_price,
  len(kept) AS n_kept, n_listings - len(kept) AS n_removed, n_rounds
FROM clipping QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY upc)
"""

WEEKLY_PRICE_TREND = f"""
WITH dated AS (
  SELECT upc, price, date_trunc('week', captured_at)::DATE AS week_start FROM ({PRICED_LISTINGS})
  WHERE captured_at IS NOT NULL),
weeks AS (
  SELECT upc, week_start, count(*) AS n_listings, avg(price) AS mean_price,
    median(price) AS median_price, min(price) AS min_price
  FROM dated GROUP BY ALL)
SELECT *,
  (SELECT avg(price) FROM dated d WHERE d.upc = w.upc AND d.week_start = w.week_start - 7)
    AS previous_mean,
  (SELECT avg(price) FROM dated d
   WHERE d.upc = w.upc AND d.week_start BETWEEN w.week_start - 21 AND w.week_start) AS moving_mean
FROM weeks w
"""

LISTING_PRICE_HISTORY = """
WITH marked AS (
  SELECT *, price IS DISTINCT FROM lag(price)
    OVER (PARTITION BY url ORDER BY captured_at, sighting_id) AS starts
  FROM (SELECT DISTINCT * FROM crawl_listings WHERE isfinite(price))),
numbered AS (
  SELECT *, count(*) FILTER (starts)
    OVER (PARTITION BY url ORDER BY captured_at, sighting_id) AS period_no
  FROM marked),
periods AS (
  SELECT url, period_no, price, min(captured_at) AS valid_from, count(*) AS n_sightings
  FROM numbered GROUP BY ALL)
SELECT url, period_no, price, lag(price) OVER by_url AS previous_price, valid_from,
  lead(valid_from) OVER by_url AS valid_to, n_sightings
FROM periods WINDOW by_url AS (PARTITION BY url ORDER BY period_no)
"""
