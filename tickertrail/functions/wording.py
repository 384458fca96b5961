"""Repost detection and tokenization of post text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    startswith,
    substring_index,
)

_REPOSTED_ACCOUNT_PATTERN = r"\ART @([A-Za-z0-9_]+):"
_LINKS_AND_HANDLES_PATTERN = r"\ART @\w*:?|https?://\S+|@[\w.]+|&\w+;"
# Matches a word with an optional preceding negation, or an emoji.
_WORD_PATTERN = r"(?:(?:no longer|not?|never|[a-z]++['’]t) )?[a-z\p{L}\p{M}]++|\p{So}"
_CASHTAG_PATTERN = r"\$[a-z]++(?:[._][a-z]++)*+"
_CLAUSE_END_PATTERN = (
    r"[,;:.!?](?=\s|\z)|\n|(?<![\w$])(?=(?:and|but|though|whereas|while)\b)"
)
# Pad each clause boundary with as many tokens as a typical clause contains.
_CLAUSE_PADDING = " ." * 10 + " "


def is_repost(text: Column | str) -> Column:
    """Return whether the text starts with the repost prefix; false for null text."""
    return coalesce(startswith(text, lit("RT @")), lit(False))


def extract_reposted_account(text: Column | str) -> Column:
    """Extract the source account of a repost, or null if the text is not a repost."""
    return nullif(regexp_extract(text, _REPOSTED_ACCOUNT_PATTERN, 1), lit(""))


def extract_reposted_text(text: Column | str) -> Column:
    """Return the text without its ``RT @account:`` prefix."""
    return regexp_replace(text, f"{_REPOSTED_ACCOUNT_PATTERN} ?", "")


def words(text: Column | str) -> Column:
    """Extract lowercase words from the full text, excluding links, cashtags and handles."""
    return regexp_extract_all(
        _normalize_text(text, rf"{_LINKS_AND_HANDLES_PATTERN}|\$[\w.]+"),
        lit(_WORD_PATTERN),
        0,
    )


def tokens(text: Column | str) -> Column:
    """Tokenize the full text into lowercase words and cashtags, padding clause ends with dots."""
    padded_text = regexp_replace(
        _normalize_text(text, _LINKS_AND_HANDLES_PATTERN),
        _CLAUSE_END_PATTERN,
        _CLAUSE_PADDING,
    )
    return regexp_extract_all(
        padded_text, lit(rf"{_CASHTAG_PATTERN}|{_WORD_PATTERN}|\.(?= )"), 0
    )


def is_word(token: Column) -> Column:
    """Return whether a token from `tokens` is neither a cashtag nor a padding dot."""
    return (token != ".") & ~token.startswith("$")


def is_negated(token: Column) -> Column:
    """Return whether a token from `tokens` is a negated word."""
    return token.contains(" ")


def strip_negation(token: Column) -> Column:
    """Remove the negation prefix, if any, from a token produced by `tokens`."""
    return substring_index(token, " ", -1)


def _normalize_text(text: Column | str, noise_pattern: str) -> Column:
    return lower(regexp_replace(coalesce(text, lit("")), noise_pattern, " "))
