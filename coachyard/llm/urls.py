"""Extract the host and path of a URL. Both are empty if the input is null or has no ``://``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the host, after the first ``://`` and up to ``/``, ``?`` or ``#``; lowercase A-Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PATTERN, group), lit(""))
