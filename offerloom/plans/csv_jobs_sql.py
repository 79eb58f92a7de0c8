"""DuckDB reference queries for the CSV jobs."""

from offerloom.plans.shared_sql import LISTING_SELECT_LIST

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_IS_BACKUP = r"regexp_full_match(file_name, '[0-9]{14}_backup\.csv')"


def _field_value_sql(header: str) -> str:
    return f"nullif(nullif(nullif(fields[list_position(names, '{header}')], ''), 'NA'), 'nan')"


_VALID_ROWS = rf"""
WITH split AS (
  SELECT *, CASE WHEN regexp_full_match(record_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*')
    THEN list_transform(regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1),
      lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
  FROM csv_records),
headed AS (
  SELECT *, first_value(fields) OVER in_file AS names FROM split
  WINDOW in_file AS (PARTITION BY folder, file_name ORDER BY record_id)
  QUALIFY row_number() OVER in_file > 1),
texts AS (
  SELECT record_id, folder, file_name, {_field_value_sql("UPC")} AS upc, {_field_value_sql("URL")} AS url,
    {_field_value_sql("Price")} AS price_text, {_field_value_sql("Title")} AS title,
    {_field_value_sql("Condition")} AS condition_id, {_field_value_sql("Feedback")} AS feedback,
    {_field_value_sql("Seller")} AS seller, {_field_value_sql("Username")} AS username,
    {_field_value_sql("EAN")} AS ean, {_field_value_sql("Timestamp")} AS stamp, {_field_value_sql("URLcheck")} AS url_check
  FROM headed WHERE len(fields) = len(names))
SELECT *,
  CASE WHEN regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?')
    THEN price_text::DOUBLE END AS price,
  CASE WHEN regexp_full_match(stamp, '[0-9]{{12}}')
    THEN try_strptime(stamp, '%Y%m%d%H%M') END AS captured_at
FROM texts
"""

IMPORT_MASTER_CSV = (
    f"SELECT record_id, folder, file_name, {LISTING_SELECT_LIST} FROM ({_VALID_ROWS})"
)

_REPAIRED_ROWS = rf"""
WITH judged AS (
  SELECT *, string_split(price_text, '.') AS parts,
    CASE WHEN length(parts[2]) > 2 THEN 2 ELSE 1 END AS places,
    CASE WHEN regexp_full_match(price_text, '[0-9]+(\.[0-9]+)?unfound') THEN price_text[:-8]::DOUBLE
      WHEN regexp_full_match(price_text, '[0-9]+\.[0-9][0-9]+\.[0-9]+')
      THEN (parts[1] || '.' || parts[2][:places])::DOUBLE
        + (parts[2][places + 1:] || '.' || parts[3])::DOUBLE
    END AS mended,
    coalesce(url_check = 'no' AND regexp_full_match(title, '[0-9]+|unfound'), false) AS swapped,
    CASE WHEN regexp_full_match(upc, '[0-9]+\.0') THEN upc[:-3] ELSE upc END AS whole,
    CASE WHEN regexp_full_match(whole, '[0-9]{{9,11}}') THEN lpad(whole, 12, '0')
      ELSE whole END AS code
  FROM ({_VALID_ROWS}))
SELECT record_id, folder, file_name, code AS upc, url, coalesce(mended, j.price) AS price,
  CASE WHEN swapped THEN j.condition_id ELSE j.title END AS title,
  CASE WHEN swapped THEN j.title ELSE j.condition_id END AS condition_id,
  feedback, seller, username, ean, captured_at, url_check,
  mended IS NOT NULL AS price_repaired, swapped, code IS DISTINCT FROM j.upc AS upc_repaired
FROM judged j
"""

REPAIR_LEGACY_ROWS = f"""
SELECT record_id, url, upc, price, title, condition_id, price_repaired, swapped, upc_repaired
FROM ({_REPAIRED_ROWS})
"""

MIGRATE_CSV_MASTERS = f"""
SELECT record_id AS row_id, * EXCLUDE (record_id) FROM ({_REPAIRED_ROWS}) WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY file_name = 'master.csv' DESC, record_id) = 1
"""

RESTORE_FROM_BACKUPS = f"""
SELECT {LISTING_SELECT_LIST}, folder, file_name, count(DISTINCT folder) OVER (PARTITION BY url) AS n_folders
FROM ({_VALID_ROWS}) SEMI JOIN (
  SELECT folder, max(file_name) AS file_name FROM csv_records WHERE {_IS_BACKUP} GROUP BY folder
) USING (folder, file_name)
WHERE url IS NOT NULL QUALIFY record_id = min(record_id) OVER (PARTITION BY url)
"""

BACKUP_DIFF = f"""
WITH files AS (
  SELECT *, lag(file_name) OVER (PARTITION BY folder ORDER BY file_name) AS previous
  FROM (SELECT DISTINCT folder, file_name FROM csv_records WHERE {_IS_BACKUP})
  QUALIFY previous IS NOT NULL),
contents AS (
  SELECT folder, file_name, url, upc, price, struct_pack({LISTING_SELECT_LIST}) AS listing
  FROM ({_VALID_ROWS}) WHERE url IS NOT NULL
  QUALIFY record_id = min(record_id) OVER (PARTITION BY folder, file_name, url)),
later AS (SELECT * FROM contents SEMI JOIN files USING (folder, file_name)),
earlier AS (
  SELECT c.* REPLACE (f.file_name AS file_name)
  FROM contents c JOIN files f ON f.folder = c.folder AND f.previous = c.file_name)
SELECT folder, file_name, url,
  CASE WHEN earlier.url IS NULL THEN 'added'
    WHEN later.url IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
  earlier.upc AS old_upc, later.upc AS new_upc, earlier.price AS old_price, later.price AS new_price
FROM later FULL JOIN earlier USING (folder, file_name, url)
WHERE later.listing IS DISTINCT FROM earlier.listing
"""

EXPORT_MASTER_BACKUP = """
SELECT row_id, nullif(upc, '') AS upc, nullif(url, '') AS url,
  CASE WHEN isfinite(price) THEN price END AS price, nullif(title, '') AS title,
  nullif(condition_id, '') AS condition_id, nullif(feedback, '') AS feedback,
  nullif(seller, '') AS seller, nullif(username, '') AS username, nullif(ean, '') AS ean,
  date_trunc('minute', captured_at) AS captured_at, nullif(url_check, '') AS url_check
FROM master_listings
"""
