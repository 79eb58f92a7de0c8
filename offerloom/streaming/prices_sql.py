"""DuckDB reference SQL for the final results of the price streams."""

from offerloom.plans.pricing_sql import FAIR_PRICES
from offerloom.plans.shared_sql import (
    DEDUPLICATED_MASTER,
    PRICE_AGGREGATES,
    low,
    is_trusted_seller_sql,
    is_valid_code_sql,
)

FAIR_PRICES_STREAM = f"""
SELECT upc, {PRICE_AGGREGATES}
FROM (
  SELECT * FROM crawl_listings WHERE {is_valid_code_sql("upc")} AND isfinite(price)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, sighting_id DESC) = 1)
GROUP BY upc
"""

LEAD_ALERTS_STREAM = f"""
SELECT s.url, sighting_id, f.upc, s.price, mean_price,
  try_cast(s.feedback AS BIGINT) AS feedback_score, s.captured_at
FROM crawl_listings s
LEFT JOIN ({DEDUPLICATED_MASTER}) m ON m.url = s.url
JOIN ({FAIR_PRICES}) f ON f.upc = CASE WHEN {is_valid_code_sql("s.upc")} THEN s.upc ELSE m.upc END
WHERE isfinite(s.price) AND {low("s.price", "mean_price")} AND {is_trusted_seller_sql("s.feedback")}
QUALIFY row_number() OVER (PARTITION BY s.url ORDER BY sighting_id) = 1
"""
