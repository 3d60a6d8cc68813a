"""Extraction of the URL components that identify a site."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_AND_USER_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?"
_HOST_AND_FOLDER_PATTERN = (
    _SCHEME_AND_USER_PATTERN + r"([^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"
)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, without user info or port. The URL scheme is optional."""
    return F.lower(F.regexp_extract(url, _HOST_AND_FOLDER_PATTERN, 1))


def extract_top_folder(url: Column) -> Column:
    """Return the first folder of the URL path, or an empty string for a root-level page."""
    return F.regexp_extract(url, _HOST_AND_FOLDER_PATTERN, 2)
