"""DuckDB reference SQL for the final result of the pairing stream."""

from offerloom.plans.pages_sql import PAGE_CODES

SIGHTING_CODES_STREAM = f"""
SELECT DISTINCT sighting_id, page_id, url, price, p.upc, p.ean,
  (epoch_us(fetched_at) - epoch_us(captured_at)) // 1000000 AS delay_seconds
FROM crawl_listings s JOIN ({PAGE_CODES}) p USING (url)
WHERE s.upc = 'no upc' AND fetched_at BETWEEN captured_at AND captured_at + INTERVAL 24 HOURS
"""
