"""Scalar column expressions: titles, pipe lists, runtimes, hashes, times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year is written as four digits in parentheses, e.g. "Alpha (1995)".
YEAR_PATTERN = r"\((\d{4})\)"
# Everything before the first year group.
BEFORE_YEAR_PATTERN = r"^(.*?)\(\d{4}\)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_year(title) -> Column:
    """Year of the first ``(dddd)`` in the title as an int, else NULL."""
    digits = F.regexp_extract(_col(title), YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))


def clean_title(title) -> Column:
    """Text before the first ``(dddd)``, trimmed; the whole title trimmed if none."""
    t = _col(title)
    head = F.regexp_extract(t, BEFORE_YEAR_PATTERN, 1)
    has_year = F.regexp_extract(t, YEAR_PATTERN, 1) != ""
    return F.trim(F.when(has_year, head).otherwise(t))


def pipe_list(text) -> Column:
    """Split pipe-joined text into trimmed, non-blank entries; NULL gives []."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), r"\|")
    trimmed = F.transform(parts, lambda x: F.trim(x))
    return F.filter(trimmed, lambda x: x != "")


def cast_list(text) -> Column:
    """Cleaned cast list: like :func:`pipe_list`, and the text 'nan' is empty."""
    t = _col(text)
    return F.when(t == "nan", F.array().cast("array<string>")).otherwise(pipe_list(t))


def runtime_number(text) -> Column:
    """Runtime text as a double: '112' and '112.0' give 112; junk gives NULL.

    NaN and infinite values count as junk, like a failed numeric parse.
    """
    value = F.trim(_col(text)).try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def in_rating_range(rating) -> Column:
    """Rating between 0.5 and 5.0 inclusive (non-NULL)."""
    r = _col(rating)
    return r.isNotNull() & (r >= 0.5) & (r <= 5.0)


def half_star(rating) -> Column:
    """Rating on the half-star scale 0.5, 1.0, ..., 5.0."""
    r = _col(rating)
    return in_rating_range(r) & (F.floor(r * 2) == r * 2)


def keyed_unit_hash(*parts) -> Column:
    """Stable pseudo-random number in [0, 1) from a key.

    The key text is the parts joined with ':'; the first 8 hex digits of its
    md5 are read as an unsigned integer and divided by 2^32. The value does
    not depend on partitioning or file order.
    """
    text = F.concat_ws(":", *[(p if isinstance(p, Column) else F.lit(p)).cast("string")
                              for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_seconds(ts_ntz) -> Column:
    """Seconds since the epoch of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("SECOND", _epoch(), _col(ts_ntz))


def seconds_to_timestamp(seconds) -> Column:
    """UTC wall-clock ``timestamp_ntz`` of epoch seconds; independent of the session zone."""
    return F.timestamp_add("SECOND", _col(seconds), _epoch())
