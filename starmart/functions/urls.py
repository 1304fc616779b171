"""Extract URL components using string operations.

Tracking data often contains malformed URLs that a parser rejects, so nothing is validated or
decoded: the scheme is optional, and ports and fragments are not stripped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import Expression, as_column

# Schemes stripped from a URL, in this order, before extracting its host or path.
_HOST_SCHEMES = ("android-app://", "http://", "https://")
_PATH_SCHEMES = ("http://", "https://")


def url_host(url: Expression) -> Column:
    """Extract the host: the text between the scheme and the first ``/`` or ``?``."""
    return F.regexp_extract(_strip_schemes(url, _HOST_SCHEMES), "^[^/?]*", 0)


def url_path(url: Expression) -> Column:
    """Extract the path: the text between the first ``/`` after the scheme and the query string.

    A bare host is returned as the path; a host with only a query string yields an empty path.
    """
    return F.regexp_extract(
        _strip_schemes(url, _PATH_SCHEMES), r"^[^/?]*\z|(?<=/)[^?]*", 0
    )


def url_parameter(url: Expression, name: str) -> Column:
    """Extract the value between the first ``name=`` and the next ``&``; null if missing or empty.

    The name also matches as a suffix: ``source`` matches ``utm_source``.
    """
    after_name = F.split_part(as_column(url), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.substring_index(after_name, "&", 1), F.lit(""))


def _strip_schemes(url: Expression, schemes: tuple[str, ...]) -> Column:
    stripped_url = as_column(url)
    for scheme in schemes:
        stripped_url = F.replace(stripped_url, F.lit(scheme))
    return stripped_url
