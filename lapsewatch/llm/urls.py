"""Column expressions for parsing, resolving and normalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters that identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_\w+|ref|gclid|fbclid)="


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    Only A-Z is lowercased. Like the path, the host is empty if the URL is null or has no ``://``.
    """
    return F.translate(
        _extract_group(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_group(url, _HOST_AND_PATH_PATTERN, 2)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL, following RFC 3986."""
    origin = _extract_group(base, r"(?s)\A.*?://[^/?#]*", 0)
    base_dir = F.regexp_replace(url_path(base), r"/[^/]*+\z", "")
    absolute_url = (
        F.when(reference.rlike(rf"\A{_SCHEME_PATTERN}"), reference)
        .when(
            reference.startswith("//"),
            F.concat(_extract_group(base, rf"\A{_SCHEME_PATTERN}", 0), reference),
        )
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(
            reference.startswith("?"),
            F.concat(_extract_group(base, r"\A[^?#]*", 0), reference),
        )
        .when(
            reference.rlike(r"\A(?:#|\z)"),
            F.concat(_extract_group(base, r"\A[^#]*", 0), reference),
        )
        .otherwise(F.concat(origin, base_dir, F.lit("/"), reference))
    )
    return F.transform(F.array(absolute_url), _remove_dot_segments)[0]


def normalize_url(url: Column) -> Column:
    """Normalize a URL to the form sites commonly redirect to, or return null if it has no host.

    Forces HTTPS and strips user info, default port, ``www.``, trailing slash, tracking parameters
    and fragment. The remaining query parameters are sorted.
    """
    params = F.filter(
        _sorted_query_params(url), lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    normalized = F.concat(
        F.lit("https://"),
        _normalize_host(url),
        _normalize_path(url),
        _build_query_string(params),
    )
    return F.when(url_host(url) != "", normalized)


def surt_key(url: Column) -> Column:
    """Build the SURT (reversed-host) key for a URL, e.g. ``org,example,blog)/post?id=1``.

    Sorting by this key groups a domain with its subdomains. The key is lowercase and omits the
    scheme, user info, default port, ``www.``, trailing slash and fragment. Whitespace is replaced
    with ``%20`` and query parameters are sorted. If the URL has no host, the host part is empty.
    """
    host = _normalize_host(url)
    labels = F.split(F.regexp_replace(host, r":\d*+\z", ""), r"\.")
    key = F.concat(
        F.array_join(F.reverse(labels), ","),
        _extract_group(host, r":\d++\z", 0),
        F.lit(")"),
        _normalize_path(url),
        _build_query_string(_sorted_query_params(F.lower(url))),
    )
    return F.regexp_replace(F.lower(key), r"[\x00-\x20]", "%20")


def _extract_group(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(text, F.lit("")), pattern, group)


def _normalize_host(url: Column) -> Column:
    return F.regexp_replace(
        url_host(url), r"(?s)\A(?:.*@)?(?:www\.)?|:(?:80|443)\z", ""
    )


def _normalize_path(url: Column) -> Column:
    return F.concat(F.lit("/"), F.regexp_replace(url_path(url), r"\A/|/\z", ""))


def _sorted_query_params(url: Column) -> Column:
    return F.sort_array(
        F.array_remove(F.split(_extract_group(url, r"\A[^?#]*+\?([^#]*)", 1), "&"), "")
    )


def _build_query_string(params: Column) -> Column:
    return F.regexp_replace(F.array_join(params, "&"), r"(?s)\A(?=.)", "?")


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/[^/]*+\z", "")
        child = F.concat(path, F.lit("/"), segment)
        return (
            F.when(segment == ".", path).when(segment == "..", parent).otherwise(child)
        )

    pattern = r"(?s)\A(.*?://[^/?#]*)/([^?#]*)(.*)"
    segments = F.split(
        F.regexp_replace(_extract_group(url, pattern, 2), r"(?<![^/])(\.\.?)\z", "$1/"),
        "/",
    )
    path = F.aggregate(segments, F.lit(""), apply_segment)
    cleaned = F.concat(
        _extract_group(url, pattern, 1), path, _extract_group(url, pattern, 3)
    )
    return F.when(url_path(url).rlike(r"/\.\.?(?:/|\z)"), cleaned).otherwise(url)
