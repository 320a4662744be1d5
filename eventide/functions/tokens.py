"""Word tokens for search, facets and alerts.

A token is a maximal run of letters, digits and underscores, optionally joined
by single apostrophes or dots, taken from the lower-cased text.  IP addresses
and decimals stay whole; IPv6 text splits at colons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token rule: letters, digits and underscore, joined by an apostrophe or a dot.
# Possessive, so that a value of many thousand joined parts needs no backtracking stack.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:['.][\p{L}\p{N}_]++)*+"


def tokens(text: Column) -> Column:
    """All tokens of a text column, in order, repeats kept; null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def query_tokens(query: str) -> Column:
    """The distinct tokens of a literal query (folded to a constant by the optimizer)."""
    return F.array_distinct(tokens(F.lit(query)))


def matches_any(field_tokens: Column, query: str) -> Column:
    """True when the field shares a token with the query.

    An empty query (one without tokens) matches everything, even absent fields;
    otherwise an absent field never matches.
    """
    q = query_tokens(query)
    return F.when(F.size(q) == 0, F.lit(True)).otherwise(
        F.coalesce(F.arrays_overlap(field_tokens, q), F.lit(False))
    )
