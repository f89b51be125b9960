"""Tokenising chat text with built-in regular expressions, so the work stays in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring tokens, matched left to right on the lower-cased text: a two- or three-character
# emoticon, a word of letters and digits with an optional apostrophe suffix, or "!".
TOKEN_PATTERN = r"[:;]-?[()]|[\p{L}\p{N}]+(?:'\p{L}+)?|!"

# Keywords: the word branch of the scoring pattern alone.
WORD_PATTERN = r"[\p{L}\p{N}]+(?:'\p{L}+)?"

# Common English function words left out of the keyword chart that ignores them.
STOPWORDS = (
    "a", "an", "and", "are", "at", "be", "but", "for", "i", "in", "is", "it", "me", "my",
    "of", "on", "or", "so", "that", "the", "this", "to", "was", "we", "what", "with", "you",
)


def scoring_tokens(text: Column | str) -> Column:
    """array<string> of scoring tokens of the lower-cased text; null for null text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def words(text: Column | str) -> Column:
    """array<string> of lower-cased words; null for null text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
