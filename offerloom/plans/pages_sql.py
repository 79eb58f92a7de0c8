"""The page queries in DuckDB SQL."""

from offerloom.plans.shared_sql import SPACE

# Match well-formed UTF-8 byte sequences in hex-encoded input.
_UTF8_CONTINUATION_PATTERN = "[89AB][0-9A-F]"
_UTF8_PATTERN = (
    f"[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F]){_UTF8_CONTINUATION_PATTERN}"
    f"|(?:E0[AB][0-9A-F]|ED[89][0-9A-F]|E[1-9A-CEF]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}"
    f"|(?:F0[9AB][0-9A-F]|F48[0-9A-F]|F[1-3]{_UTF8_CONTINUATION_PATTERN}){_UTF8_CONTINUATION_PATTERN}{_UTF8_CONTINUATION_PATTERN}"
)
_MARKUP_PATTERN = "|".join(
    [
        "(?is)<!--.*?(?:-->|$)",
        *(rf"<{tag}(?:$|[\s/>].*?(?:</{tag}\s*>|$))" for tag in ("script", "style")),
        "<[a-z/!?][^>]*>?",
    ]
)


def decoded(text: str) -> str:
    """Return a SQL expression that decodes the HTML entities in ``text`` in a single pass."""
    return f"""coalesce(array_to_string(list_transform(
      regexp_extract_all({text}, '&#?[0-9A-Za-z]+;|&|[^&]+'), lambda piece: CASE
        WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(try_cast(piece[3:-2] AS INT))
        WHEN regexp_full_match(piece, '(?i)&#x[0-9a-f]+;')
          THEN chr(try_cast('0x' || piece[4:-2] AS INT))
        WHEN piece = '&amp;' THEN '&' WHEN piece = '&lt;' THEN '<' WHEN piece = '&gt;' THEN '>'
        WHEN piece = '&quot;' THEN '"' WHEN piece = '&apos;' THEN ''''
        WHEN piece = '&nbsp;' THEN chr(160)
        WHEN piece = '&copy;' THEN chr(169) WHEN piece = '&middot;' THEN chr(183)
        ELSE piece END), ''), '')"""


def _extract_code_sql(label: str) -> str:
    substring_sql = f"substring(plain_text, instr(plain_text, '{label}') + 3, 20)"
    cleaned_sql = f"replace(replace({substring_sql}, chr(10), ''), ':', '')"
    return f"""CASE WHEN instr(plain_text, '{label}') = 0 THEN 'not in text'
      WHEN regexp_full_match({cleaned_sql}, '{SPACE}*[0-9]+{SPACE}*')
        THEN regexp_extract({cleaned_sql}, '[0-9]+')
      ELSE 'not a number' END"""


_PAGE_TEXTS = f"""
SELECT page_id, url, fetched_at, {decoded("stripped")} AS plain_text
FROM (
  SELECT *, regexp_replace(decode(unhex(coalesce(array_to_string(
    regexp_extract_all(hex(html), '((?:{_UTF8_PATTERN})+)|..', 1), ''), ''))), '{_MARKUP_PATTERN}', '', 'g')
      AS stripped
  FROM (SELECT DISTINCT * FROM listing_pages WHERE html IS NOT NULL))
"""

PAGE_CODES = f"SELECT *, {_extract_code_sql('UPC')} AS upc, {_extract_code_sql('EAN')} AS ean FROM ({_PAGE_TEXTS})"

IS_LATEST_PAGE = (
    "row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1"
)

PAGE_TEXT = f"SELECT page_id, url, plain_text FROM ({_PAGE_TEXTS})"

EXTRACT_CODES = f"""
SELECT url, page_id, upc, ean, 'yes' AS url_check FROM ({PAGE_CODES}) QUALIFY {IS_LATEST_PAGE}
"""

RECOVER_MISSED_CODES = rf"""
SELECT url, code_label, old_value, regexp_extract(plain_text,
  '(?i)' || code_label || '(?::|{SPACE}|\x{{A0}})*([0-9]{{8,14}})(?:[^0-9]|$)', 1) AS code
FROM (
  SELECT url, plain_text, unnest(['UPC', 'EAN']) AS code_label, unnest([upc, ean]) AS old_value
  FROM (SELECT * FROM ({PAGE_CODES}) QUALIFY {IS_LATEST_PAGE}))
WHERE code <> '' AND code <> old_value
"""

WEEKLY_SCRAPE_REPORT = f"""
SELECT date_trunc('week', p.fetched_at)::DATE AS week_start, count(*) AS n_requests,
  count(DISTINCT p.url) AS n_urls, count(*) FILTER (html IS NULL) AS n_failed,
  count(*) FILTER (regexp_full_match(upc, '[0-9]+')) AS n_upc_found,
  count(*) FILTER (upc = 'not a number') AS n_not_a_number,
  count(*) FILTER (upc = 'not in text') AS n_not_in_text,
  count(*) FILTER (regexp_full_match(ean, '[0-9]+')) AS n_ean_found,
  n_upc_found / nullif(count(html), 0) AS upc_rate
FROM (SELECT DISTINCT * FROM listing_pages) p LEFT JOIN ({PAGE_CODES}) USING (page_id)
GROUP BY 1
"""

FETCH_OUTAGES = """
WITH ordered AS (
  SELECT *, row_number() OVER everything AS place, lead(fetched_at) OVER everything AS next_at,
    count(html) OVER everything AS n_successes
  FROM (SELECT DISTINCT * FROM listing_pages) WINDOW everything AS (ORDER BY fetched_at, page_id)),
failures AS (
  SELECT *, EXISTS (
    SELECT 1 FROM ordered later
    WHERE later.url = o.url AND later.place > o.place AND later.html IS NOT NULL
  ) AS recovered
  FROM ordered o WHERE html IS NULL)
SELECT first(page_id ORDER BY place) AS first_page_id, min(fetched_at) AS started_at,
  max(fetched_at) AS last_failure_at, last(next_at ORDER BY place) AS resumed_at,
  count(*) AS n_failures, count(DISTINCT url) AS n_urls,
  count(DISTINCT url) FILTER (recovered) AS n_urls_recovered
FROM failures GROUP BY n_successes
"""
