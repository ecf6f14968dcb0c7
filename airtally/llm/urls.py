"""Spark SQL expressions for parsing and canonicalising URLs."""

import string

from airtally.functions.sql import literal

_URL_PARTS_PATTERN = literal(r"://([^/?#]*+)([^?#]*+)\??+([^#]*+)")

# Query parameters that track the traffic source and do not identify the page.
_TRACKING_PARAM_PATTERN = literal(r"(?i)^(?:utm_\w*|fbclid|gclid|msclkid|ref)(?:=|\z)")


def host(url: str) -> str:
    """Extract the authority (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing ASCII only."""
    return f"translate({_extract_url_part(url, 1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def path(url: str) -> str:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def extract_host(url: str) -> str:
    """Extract the hostname without userinfo, port or trailing dot."""
    return _remove_pattern(host(url), r"(?s)^.*@|\.?(?::[0-9]*+)?\z")


def canonicalise_url(url: str) -> str:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, userinfo, ``www.``, default ports, duplicate and trailing slashes, ``.`` segments,
    tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    canonical_host = _remove_pattern(
        _remove_pattern(host(url), r"(?s)^.*@|\.?(?::(?:80|443)?)?\z"), r"^www\."
    )
    canonical_path = _remove_pattern(path(url), r"/\.?(?=/|\z)")
    query_params = f"filter(split({_extract_url_part(url, 3)}, '&'), p -> p <> '' AND p NOT RLIKE {_TRACKING_PARAM_PATTERN})"
    query = (
        f"coalesce('?' || nullif(array_join(sort_array({query_params}), '&'), ''), '')"
    )
    return f"concat(nullif({canonical_host}, ''), {canonical_path}, {query})"


def _extract_url_part(url: str, group: int) -> str:
    return f"regexp_extract(coalesce(string({url}), ''), {_URL_PARTS_PATTERN}, {group})"


def _remove_pattern(text: str, pattern: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, '')"
