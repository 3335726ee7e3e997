"""Text cleaning and normalization functions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER_PATTERN = (
    r"\A *+[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+ *+\z"
)
# Characters allowed in the directory name of a state partition.
_PLAIN_CHARACTERS = "a-zA-Z0-9 "


def _clean_unless_matches(text: Column, pattern: str, cleaned: Column) -> Column:
    """Skip cleaning text that already matches ``pattern``; the check is several times faster."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text).otherwise(cleaned)


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def empty_to_null(text: Column) -> Column:
    """Convert ``''`` to null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column) -> Column:
    """Convert null to ``''``."""
    return F.coalesce(text, F.lit(""))


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing U+0020 spaces, preserving tabs and non-breaking spaces."""
    return F.trim(text)


def strip_special_characters(text: Column) -> Column:
    """Remove everything except ASCII letters, digits and spaces, without transliterating."""
    stripped = F.regexp_replace(text, f"[^{_PLAIN_CHARACTERS}]", "")
    return _clean_unless_matches(text, f"[{_PLAIN_CHARACTERS}]*+", stripped)


def extract_digits(text: Column) -> Column:
    """Extract the ASCII digits from the text."""
    return _clean_unless_matches(text, "[0-9]*+", F.regexp_replace(text, "[^0-9]+", ""))


def trim_and_lower(text: Column) -> Column:
    """Trim and lowercase the text, for comparing manually entered values."""
    return F.lower(F.trim(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    collapsed = F.regexp_replace(text, r"[\s\p{Z}]+", " ")
    return F.trim(_clean_unless_matches(text, "(?:[!-~]++ ?+)*+", collapsed))


def parse_double(text: Column) -> Column:
    """Parse text as a double; null unless it is a decimal number.

    A sign, an exponent and surrounding spaces are allowed. A plain cast would also accept ``NaN``,
    ``Infinity``, ``1d`` and hexadecimal notation.
    """
    return F.when(text.rlike(_DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def words(text: Column) -> Column:
    """Tokenize the text into lowercase sequences of letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase the text and keep only letters and decimal digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams; empty for text shorter than three code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
