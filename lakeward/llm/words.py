"""Column expressions that split text into words. Null text yields an empty array."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeward.functions.expressions import ColumnOrName

# Any run of characters other than ASCII whitespace.
RAW_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Lowercase ASCII letters, digits and all non-ASCII characters. A negated class is much slower.
NORMALIZED_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def raw_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, preserving punctuation and case."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(RAW_WORD_PATTERN), 0)


def normalized_words(text: ColumnOrName) -> Column:
    """Split text into words, dropping ASCII punctuation and lowercasing only A to Z."""
    text = F.coalesce(text, F.lit(""))
    # On ASCII-only text, `lower` gives the same result as `translate` and is many times faster.
    lowercased = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowercased, F.lit(NORMALIZED_WORD_PATTERN), 0)


def window_starts(count: Column) -> Column:
    """Return the indices 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
