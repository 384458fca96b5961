"""Normalization of user-entered symbols and cashtags into tickers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    lit,
    regexp_extract_all,
    transform,
    translate,
    upper,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A "$" not preceded by a letter or digit, then letters, optionally separated by single "." or "_".
_CASHTAG_PATTERN = r"(?<![A-Za-z0-9])\$([A-Za-z]++(?:[._][A-Za-z]++)*+)"


def to_ticker(symbol: Column | str) -> Column:
    """Trim and uppercase a symbol, returning an empty string if it is null or blank."""
    return coalesce(upper(btrim(symbol, lit(WHITE_SPACE))), lit(""))


def distinct_tickers(symbols: Column | str) -> Column:
    """Normalize and deduplicate an array of symbols, dropping nulls and blanks."""
    tickers = transform(symbols, to_ticker)
    return array_distinct(F.filter(tickers, lambda ticker: ticker != ""))


def flatten_symbols(symbols: Column | str) -> Column:
    """Join symbols in the legacy ``A, B`` format: no brackets or apostrophes, null as ``None``."""
    return translate(array_join(symbols, ", ", "None"), "[]'", "")


def extract_cashtags(text: Column | str) -> Column:
    """Extract the distinct tickers written as ``$TICKER`` in the text."""
    cashtags = regexp_extract_all(text, lit(_CASHTAG_PATTERN), 1)
    return array_distinct(transform(cashtags, upper))
