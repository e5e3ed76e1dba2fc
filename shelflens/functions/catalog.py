"""Column expressions for basic catalog fields: image locations, categories and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_remote(location_col: str = "image_url") -> Column:
    """Check whether a location is an HTTP(S) URL. Case-sensitive, so ``HTTP://x`` is a path; null for null input."""
    return F.expr(
        f"startswith({location_col}, 'http://') OR startswith({location_col}, 'https://')"
    )


def host(url_col: str = "image_url") -> Column:
    """Extract the lowercase host of a URL, without the port; null if there is no ``://``."""
    return F.expr(
        f"if(contains({url_col}, '://'), lower(regexp_extract({url_col}, '://([^/?#:]*)', 1)), NULL) AS host"
    )


def category(name_col: str = "category_name") -> Column:
    """Normalize a shop-entered category name by trimming and lowercasing it; null if blank."""
    return F.expr(f"nullif(lower(trim({name_col})), '') AS category")


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month in UTC, regardless of the session time zone."""
    utc_date = (
        f"date_from_unix_date(int({_periods_since_epoch(timestamp_col, 86_400)}))"
    )
    return F.expr(f"trunc({utc_date}, 'month') AS month")


def period_start(timestamp_col: str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``seconds`` in UTC."""
    return F.expr(
        f"timestamp_seconds({_periods_since_epoch(timestamp_col, seconds)} * {seconds})"
    )


def _periods_since_epoch(timestamp_col: str, seconds: int) -> str:
    return f"floor(unix_seconds({timestamp_col}) / {seconds})"
