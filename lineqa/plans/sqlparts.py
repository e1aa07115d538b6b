"""SQL fragments (DuckDB dialect) shared by the reference statements of the jobs."""

# The reading time: trimmed text parsed by the first accepted format, no zone.
READING_TS = ("coalesce(try_strptime(trim(reading_time), '%Y-%m-%d %H:%M:%S'), "
              "try_strptime(trim(reading_time), '%Y-%m-%dT%H:%M:%S.%f'), "
              "try_strptime(trim(reading_time), '%m/%d/%Y %H:%M'))")


def finite(x: str) -> str:
    """SQL predicate: non-null, not NaN, not infinite."""
    return f"({x} IS NOT NULL AND isfinite(CAST({x} AS DOUBLE)))"


def hash_key(x: str, seed: int = 42) -> str:
    """First 8 hex digits of md5('<seed>:' || x) as an unsigned integer."""
    return f"CAST(('0x' || left(md5('{seed}:' || CAST({x} AS VARCHAR)), 8)) AS UBIGINT)"


def minutes(a: str, b: str) -> str:
    """(b - a) in minutes, microseconds included."""
    return f"((epoch_us({b}) - epoch_us({a})) / 60000000.0)"
