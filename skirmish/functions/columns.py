"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EXACT = T.DecimalType(20, 0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """Key under which stored text compares equal: letter case and trailing spaces ignored."""
    return F.lower(F.rtrim(col(c)))


def ratio(numerator: str | Column, denominator: str | Column, scale: int = 4,
          factor: int = 1) -> Column:
    """``factor * n / d`` rounded half away from zero to ``scale`` places, as a double.

    Computed on exact decimals so that ties round the way a database rounds
    exact values; NULL when the denominator is zero or NULL.
    """
    n = col(numerator).cast(_EXACT)
    if factor != 1:
        n = n * F.lit(factor).cast(_EXACT)
    d = col(denominator).cast(_EXACT)
    # A double-width quotient keeps enough places that rounding it once is exact.
    return F.round(F.try_divide(n.cast(T.DecimalType(23, 0)), F.nullif(d, F.lit(0).cast(_EXACT))), scale).cast("double")


def percent(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole to 2 places, half away from zero; NULL for a zero whole."""
    return ratio(part, whole, scale=2, factor=100)


def mean_half_up(total: str | Column, count: str | Column, scale: int = 1) -> Column:
    """Exact mean of integers rounded half up (50.25 -> 50.3); NULL for no values."""
    return ratio(total, count, scale=scale)


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since 1970 of a ``timestamp_ntz``, independent of the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, col(c))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def clock(seconds: str | Column) -> Column:
    """Whole seconds as ``HH:MM:SS``; hours take at least two digits and are not capped."""
    s = col(seconds)
    return F.when(s.isNotNull(), F.format_string("%02d:%02d:%02d", F.floor(s / 3600),
                                                 F.floor(s % 3600 / 60), s % 60))


def duration_label(seconds: str | Column) -> Column:
    """``1h 5m`` from an hour up, ``12m`` from a minute up, else ``45s``."""
    s = col(seconds)
    return (F.when(s >= 3600, F.format_string("%dh %dm", F.floor(s / 3600), F.floor(s % 3600 / 60)))
            .when(s >= 60, F.format_string("%dm", F.floor(s / 60)))
            .otherwise(F.format_string("%ds", s)))


def title_case(c: str | Column) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the others."""
    runs = F.regexp_extract_all(col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(runs, lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r)),
        "",
    )


def like_escape(c: str | Column) -> Column:
    """Make a backslash in a LIKE pattern match itself; ``%`` and ``_`` stay wildcards."""
    return F.replace(col(c), F.lit("\\"), F.lit("\\\\"))


def contains_pattern(text: str | Column, pattern: Column) -> Column:
    """``text ILIKE '%' || pattern || '%'``, wildcards kept, backslash literal."""
    return F.ilike(col(text), F.concat(F.lit("%"), like_escape(pattern), F.lit("%")))


def name_search(text: str | Column, search: str | None) -> Column:
    """Filter for an optional case-insensitive substring search with LIKE wildcards."""
    if not search:
        return F.lit(True)
    return F.ilike(col(text), F.concat(F.lit("%"), like_escape(F.lit(search)), F.lit("%")))


def strip_text(c: str | Column) -> Column:
    """Remove surrounding white space (any Unicode white space, not only blanks)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")
