"""Normalize phone numbers and URLs for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from taplake.functions.text import extract_digits, trim_and_lower

_MIN_PHONE_DIGITS = 7


def phone_key(phone: Column) -> Column:
    """Extract a phone number's digits; null for placeholders such as ``999`` or ``0000000000``."""
    digits = extract_digits(phone)
    has_different_digits = F.replace(digits, F.substring(digits, 1, 1)) != ""
    return F.when(
        (F.length(digits) >= _MIN_PHONE_DIGITS) & has_different_digits, digits
    )


def _strip_url_prefix(url: Column) -> Column:
    return F.regexp_replace(trim_and_lower(url), r"\A(https?://)?(www\.)?", "")


def site_key(url: Column) -> Column:
    """Lowercase a URL and strip its scheme, ``www.`` and trailing slashes; null without a dot."""
    normalized_url = F.rtrim(_strip_url_prefix(url), F.lit("/"))
    return F.when(normalized_url.contains("."), normalized_url)


def extract_website_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without ``www.``; null if it contains no dot."""
    host = F.regexp_extract(_strip_url_prefix(url), r"\A[^/?#:]*", 0)
    return F.when(host.contains("."), host)
