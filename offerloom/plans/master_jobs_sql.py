"""The results of the master table maintenance jobs in DuckDB SQL."""

from offerloom.plans.shared_sql import DEDUPLICATED_MASTER, LISTING_SELECT_LIST

_FIRST_SIGHTINGS = """
SELECT * FROM crawl_listings QUALIFY row_number() OVER (PARTITION BY url ORDER BY sighting_id) = 1
"""

FIRST_RUN_MASTER = f"SELECT {LISTING_SELECT_LIST} FROM ({_FIRST_SIGHTINGS})"

APPEND_NEW_LISTINGS = f"""
SELECT {LISTING_SELECT_LIST}, NULL::BIGINT AS sighting_id FROM ({DEDUPLICATED_MASTER})
UNION ALL
SELECT {LISTING_SELECT_LIST}, sighting_id FROM ({_FIRST_SIGHTINGS}) ANTI JOIN master_listings USING (url)
"""

MERGE_CODES = f"""
SELECT coalesce(s.upc, m.upc) AS upc, url, price, title, condition_id, feedback, seller, username,
  coalesce(s.ean, m.ean) AS ean, captured_at, coalesce(s.url_check, m.url_check) AS url_check
FROM ({DEDUPLICATED_MASTER}) m LEFT JOIN (
  SELECT * FROM scrape_results
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC, scrape_id DESC) = 1
) s USING (url)
"""

REFRESH_MASTER_LATEST = f"""
WITH latest AS (
  SELECT * FROM crawl_listings
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, sighting_id DESC) = 1)
SELECT m.upc, m.url, CASE WHEN NOT isnan(s.price) THEN s.price ELSE m.price END AS price,
  coalesce(s.title, m.title) AS title, coalesce(s.condition_id, m.condition_id) AS condition_id,
  coalesce(s.feedback, m.feedback) AS feedback, coalesce(s.seller, m.seller) AS seller,
  coalesce(s.username, m.username) AS username, m.ean,
  coalesce(s.captured_at, m.captured_at) AS captured_at, m.url_check,
  CASE WHEN s.url IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM ({DEDUPLICATED_MASTER}) m
LEFT JOIN latest s ON s.url = m.url AND s.captured_at > coalesce(m.captured_at, '-infinity')
UNION ALL
SELECT {LISTING_SELECT_LIST}, 'inserted' FROM latest ANTI JOIN master_listings USING (url)
"""

COMPACT_MASTER = f"""
SELECT row_id, {LISTING_SELECT_LIST}, count(*) OVER (PARTITION BY url) AS n_copies FROM master_listings
QUALIFY row_id = min(row_id) OVER (PARTITION BY url)
"""

RETIRE_ENDED_LISTINGS_JOB = f"""
WITH seen AS (
  SELECT {LISTING_SELECT_LIST}, greatest(captured_at,
    (SELECT max(s.captured_at) FROM crawl_listings s WHERE s.url = m.url),
    (SELECT max(fetched_at) FROM listing_pages p WHERE p.url = m.url AND http_status = 200)
  ) AS last_seen_at
  FROM ({DEDUPLICATED_MASTER}) m)
SELECT *, CASE WHEN ended_at IS NULL THEN 'master' ELSE 'archive' END AS stored_in
FROM (
  SELECT *, (
    SELECT min(fetched_at) FROM listing_pages p
    WHERE p.url = seen.url AND http_status IN (404, 410)
      AND coalesce(fetched_at > last_seen_at, true)) AS ended_at
  FROM seen)
"""
