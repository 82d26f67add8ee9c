"""Object keys: file paths relative to the source folder or the target store."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.functions.parsing import parse_date

_KEY_DATE_PATTERN = r"(\d{8}|\d{4}-\d\d-\d\d)"
_EXTENSION_PATTERN = r"\.(?:parquet|csv)\z"
_HOURLY_FILE_PATTERN = r"^(\d{4}-\d\d-\d\d)(?:/\1)?_bars_([01]\d|2[0-3])\.csv\z"


def extract_relative_key(file_uri: Column, folder_path: str) -> Column:
    """Return the URL-decoded key relative to ``folder_path``, an absolute path with no scheme."""
    encoded_path = F.regexp_replace(file_uri, r"^[^:/]+:(//[^/]*)?", "")
    # A plus sign is literal in a path, but url_decode would convert it to a space.
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(folder_path.rstrip("/")) + 2))


def source_key_date(key: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of a source key; null if missing or invalid."""
    return parse_date(F.substring(key, 1, 10))


def source_key_hour(key: Column) -> Column:
    """Extract ``HH`` from ``D/D_bars_HH.csv`` or ``D_bars_HH.csv``; null for other keys."""
    return F.when(
        key.rlike(_HOURLY_FILE_PATTERN), F.regexp_extract(key, _HOURLY_FILE_PATTERN, 2)
    )


def report_key(
    day: Column,
    prefix: str = "daily/",
    pattern: str = "yyyyMMdd",
    file_format: str = "parquet",
) -> Column:
    """Build a report key for a one-file-per-day store, such as ``daily/20210914.parquet``."""
    return F.concat(
        F.lit(prefix), F.date_format(day, pattern), F.lit(f".{file_format}")
    )


def day_file_date(
    key: Column, prefix: str = "daily/", pattern: str | None = None
) -> Column:
    """Parse the date from a report key, ``daily/<date>.<ext>``; null for other keys.

    The date must be valid and match ``pattern``, or by default ``yyyyMMdd`` or ``yyyy-MM-dd``.
    The extension must be ``parquet`` or ``csv``.
    """
    if pattern:
        return F.try_to_date(
            _extract_after_prefix(key, prefix, f"(.+){_EXTENSION_PATTERN}"), pattern
        )
    return _parse_key_date(key, prefix, _KEY_DATE_PATTERN + _EXTENSION_PATTERN)


def partition_file_date(
    key: Column, prefix: str = "daily/", date_column: str = "date"
) -> Column:
    """Parse the date from ``daily/date=<date>/<name>.<ext>``; null for hidden or other files."""
    return _parse_key_date(
        key,
        prefix,
        rf"{re.escape(date_column)}={_KEY_DATE_PATTERN}/[^/_.][^/]*{_EXTENSION_PATTERN}",
    )


def _parse_key_date(key: Column, prefix: str, suffix_regex: str) -> Column:
    text = _extract_after_prefix(key, prefix, suffix_regex)
    return parse_date(F.regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)", "$1-$2-$3"))


def _extract_after_prefix(key: Column, prefix: str, suffix_regex: str) -> Column:
    """Extract group 1 of ``suffix_regex`` after the prefix, collapsing repeated slashes first."""
    normalized_key = F.regexp_replace(key, "/+", "/")
    return F.regexp_extract(
        normalized_key, f"^{re.escape(prefix.strip('/'))}/{suffix_regex}", 1
    )
