"""Reusable column expressions. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineqa.functions.columns import READING_TIME_FORMATS

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(c, formats=READING_TIME_FORMATS) -> Column:
    """Trimmed text parsed by the first format that fits, as a zone-less timestamp.

    Unparseable text (empty, 'N/A', impossible dates) gives NULL. The session
    zone should be UTC (see ``lineqa.session.build_session``) so that the
    zone-less value is carried through unchanged.
    """
    text = F.trim(_col(c))
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats]).cast("timestamp_ntz")


def is_finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def finite_or_null(c) -> Column:
    """The value as a double when finite, else NULL."""
    x = _col(c).cast("double")
    return F.when(is_finite(x), x)


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values (infinities included) are kept."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_missing(c) -> Column:
    """NULL or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def hash_key(c, seed: int | str | None = 42) -> Column:
    """Reproducible sort key: the first 8 hex digits of md5('<seed>:' + value)
    read as an unsigned integer. It depends only on the value, never on the
    partitioning or the order of rows."""
    text = _col(c).cast("string")
    if seed is not None:
        text = F.concat(F.lit(f"{seed}:"), text)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def sha_prefix(c, n: int = 6) -> Column:
    """First n hex digits of sha256 of the value; a stable short tag."""
    return F.substring(F.sha2(_col(c).cast("string"), 256), 1, n)


def minutes_between(start, end) -> Column:
    """(end - start) in minutes as a double, microseconds included."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return micros.cast("double") / F.lit(60_000_000.0)


def json_number(c, key: str) -> Column:
    """A key of a JSON object text read as a double. A missing key, a non-number
    or unparseable text gives NULL."""
    raw = F.get_json_object(_col(c), f"$['{key}']")
    # get_json_object returns strings unquoted; only accept JSON number syntax.
    number = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
    return F.when(raw.rlike(number), raw.try_cast("double"))


def upper_trim_or(c, default: str) -> Column:
    """Trimmed, upper-cased text, with NULL replaced by a default."""
    return F.coalesce(F.upper(F.trim(_col(c))), F.lit(default))


def lower_trim(c) -> Column:
    return F.lower(F.trim(_col(c)))
