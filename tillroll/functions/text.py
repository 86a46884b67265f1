"""Text expressions for mining product descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters, digits, '+' and '/' of the lower-cased
# text; runs without a letter are dropped.
TOKEN_PATTERN = r"[\p{L}\p{Nd}+/]+"
LETTER_PATTERN = r"\p{L}"


def tokens(col) -> Column:
    """Array of the tokens of a text column, in order, repeats kept."""
    text = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return F.filter(runs, lambda t: t.rlike(LETTER_PATTERN))


def contains_keyword(description, keyword) -> Column:
    """True when the upper-cased keyword occurs in the description, case-sensitively."""
    d = F.col(description) if isinstance(description, str) else description
    k = F.col(keyword) if isinstance(keyword, str) else keyword
    return F.contains(d, F.upper(k))
