"""Sentinel strings for missing or unknown values in listing columns."""

# upc and ean
NO_UPC = "no upc"
NOT_A_NUMBER = "not a number"
NOT_IN_TEXT = "not in text"

# feedback, username and condition_id
UNFOUND = "unfound"

# seller
NO_STORE = "no store"

# ean and url_check of a listing whose page has not been scraped
BLANK = " "

# url_check: the codes were scraped from the listing's page, or the listing came from a code lookup
SCRAPED = "yes"
LOOKED_UP = "no"

CODE_SENTINELS = (NO_UPC, NOT_A_NUMBER, NOT_IN_TEXT, BLANK)
