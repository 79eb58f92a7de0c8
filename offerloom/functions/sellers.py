"""Column expressions for a listing's seller fields."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif

from offerloom import sentinels
from offerloom.functions.text import extract_full_match_group


def feedback_score(feedback: Column | str = "feedback") -> Column:
    """Parse the feedback as an integer. Return null for ``unfound`` and other non-integer text."""
    return extract_full_match_group(feedback, "(-?[0-9]{1,18})").cast("bigint")


def username_or_null(username: Column | str = "username") -> Column:
    """Return the seller's username, or null if it is unknown."""
    return nullif(username, lit(sentinels.UNFOUND))
