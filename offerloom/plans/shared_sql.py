"""Shared DuckDB SQL fragments. Each input table is registered as a view of the same name."""

LISTING_SELECT_LIST = "upc, url, price, title, condition_id, feedback, seller, username, ean, captured_at, url_check"
# RE2's \s does not match the vertical tab.
SPACE = r"[ \t\n\v\f\r]"
NOT_SPACE = r"[^ \t\n\v\f\r]"


def is_valid_code_sql(code: str) -> str:
    return f"coalesce(regexp_full_match({code}, '[0-9]{{8,}}'), false)"


def words(text: str) -> str:
    return f"list_distinct(regexp_extract_all(lower({text}), '{NOT_SPACE}+'))"


def is_trusted_seller_sql(feedback: str) -> str:
    is_number = f"regexp_full_match({feedback}, '[0-9]{{1,18}}')"
    return f"({is_number} AND try_cast({feedback} AS BIGINT) > 5000)"


def low(price: str, mean: str) -> str:
    return f"({mean} - ({price} + 10) >= 1e-7)"


DEDUPLICATED_MASTER = """
SELECT * FROM master_listings QUALIFY row_number() OVER (PARTITION BY url ORDER BY row_id) = 1
"""

LISTINGS = f"SELECT * FROM ({DEDUPLICATED_MASTER}) WHERE url IS NOT NULL"

PRICED_LISTINGS = (
    f"SELECT * FROM ({LISTINGS}) WHERE {is_valid_code_sql('upc')} AND isfinite(price)"
)

PRICE_AGGREGATES = """
avg(price) AS mean_price, stddev_samp(price) AS std_price, min(price) AS min_price,
count(*) AS n_listings
"""
