"""Scalar column helpers.

Each helper returns a :class:`~pyspark.sql.Column` built only from Spark
built-in functions, so it stays inside whole-stage code generation.  They
encode the warehouse conventions the reports and facts share: boundary
counting time differences, truncating integer means, half-away-from-zero
percentages, the ``-1`` unknown member and deterministic surrogate keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

__all__ = [
    "before", "ts_lit", "ntz_lit", "floor_mark", "FLOOR_MARK", "boundary_diff", "int_mean",
    "percent", "percent_of_double", "round2", "mean2", "sum2", "decode_flag", "band", "unknown_member", "surrogate_key",
    "key_list", "format_count", "format_ts", "lenient_long", "blank_to_null",
    "row_id", "local_date", "first_real_date", "utc_date", "cut",
]

#: The mark a never-loaded table starts from.
FLOOR_MARK = "1900-01-01 00:00:00"


def _text(value: str | dt.datetime | dt.date) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(value)


def before(as_of: str, days: int = 0, hours: int = 0) -> str:
    """The time ``days`` and ``hours`` before ``as_of``, as text for a literal."""
    start = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days, hours=hours)
    return start.strftime("%Y-%m-%d %H:%M:%S.%f")


def ts_lit(value: str | dt.datetime) -> Column:
    """A zoned timestamp literal, read in the session time zone (UTC)."""
    return F.lit(_text(value)).cast("timestamp")


def ntz_lit(value: str | dt.datetime) -> Column:
    """A wall-clock (``timestamp_ntz``) literal."""
    return F.lit(_text(value)).cast("timestamp_ntz")


def floor_mark() -> Column:
    """The ``1900-01-01`` mark as a wall-clock timestamp."""
    return ntz_lit(FLOOR_MARK)


def cut(col: Column | str, unit: str) -> Column:
    """Truncate a timestamp to ``unit`` keeping it a zoned timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc(unit, c.cast("timestamp"))


def boundary_diff(unit: str, start: Column | str, end: Column | str) -> Column:
    """Count ``unit`` boundaries crossed from ``start`` to ``end``.

    Both sides are cut to the unit first, so 10:59 to 11:01 is one hour.
    Works for zoned and wall-clock timestamps in a UTC session.
    """
    return F.timestamp_diff(unit.upper(), cut(start, unit), cut(end, unit))


def int_mean(col: str) -> Column:
    """Mean of an integer column as ``sum div count``, truncated toward zero."""
    return F.expr(f"CASE WHEN count(`{col}`) > 0 THEN sum(`{col}`) div count(`{col}`) END")


def percent(numerator: Column, denominator: Column, precision: int = 5, scale: int = 2) -> Column:
    """``100 * n / d`` as ``decimal(precision, scale)``, rounded half away from zero.

    NULL when the denominator is 0 or NULL, or when the value does not fit.
    Integer inputs are divided exactly, in decimals with 16 places.
    """
    scaled = numerator.cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)")
    exact = F.try_divide(scaled, denominator.cast("decimal(20,0)"))
    return F.when(denominator != 0, F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))


def percent_of_double(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """``100 * n / d`` for doubles as a decimal, half away from zero, NULL when it cannot be had."""
    ratio = F.when(denominator != 0, F.lit(100.0) * numerator / denominator)
    return F.round(ratio.try_cast("decimal(38,10)"), scale).try_cast(f"decimal({precision},{scale})")


def round2(col: Column | str) -> Column:
    """Round to two decimals, half away from zero."""
    return F.round(F.col(col) if isinstance(col, str) else col, 2)


def mean2(col: str) -> Column:
    """Mean of a double column rounded to two decimals, half away from zero.

    The values are averaged as exact decimals, so a mean that lies exactly on
    a half (0.795) rounds up instead of falling to either side by the order
    in which floating-point partial sums happen to combine.
    """
    return F.round(F.avg(F.col(col).cast("decimal(38,10)")), 2).cast("double")


def sum2(col: str) -> Column:
    """Sum of a double column rounded to two decimals, summed as exact decimals."""
    return F.round(F.sum(F.col(col).cast("decimal(38,10)")), 2).cast("double")


def decode_flag(col: Column | str, yes: str, no: str, yes_value=1) -> Column:
    """Map a flag to a label; any other value, NULL included, takes ``no``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == yes_value, F.lit(yes)).otherwise(F.lit(no))


def band(col: Column, cuts: list[tuple[Column, str]], otherwise: str) -> Column:
    """First-match banding: ``cuts`` is a list of (condition, label)."""
    expr = None
    for cond, label in cuts:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def unknown_member(col: Column | str, data_type: DataType | str, sentinel=None) -> Column:
    """NULL (or ``sentinel``) becomes the unknown member ``-1`` in the column's type."""
    c = F.col(col) if isinstance(col, str) else col
    if sentinel is not None:
        c = F.when(c == F.lit(sentinel), F.lit(None)).otherwise(c)
    return F.coalesce(c.cast(data_type), F.lit(-1).cast(data_type))


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic surrogate key: parts as text, NULL as ``-1``, joined by ``~``, MD5."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("-1"))
             for c in cols]
    return F.md5(F.concat_ws("~", *parts))


def key_list(col: Column | str) -> Column:
    """Split a comma list of key columns, trim each part and drop empty parts."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.transform(F.split(c, ","), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda x: x != F.lit(""))


def format_count(col: Column | str) -> Column:
    """An integer with comma thousands separators and no decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 0)


def format_ts(col: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, pattern)


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_long(col: Column | str) -> Column:
    """Read a counter text leniently: a decimal number truncated toward zero, else 0, as for one too large."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    numeric = trimmed.rlike(_NUMBER)
    # Plain digits are cut at the point as text; only exponents need a double, which is exact enough to cut.
    whole = F.when(numeric & ~trimmed.rlike("[eE]"), F.regexp_replace(trimmed, r"\..*$", "").try_cast("bigint"))
    scaled = F.when(numeric & trimmed.rlike("[eE]"), trimmed.try_cast("double"))
    cut = F.when(F.abs(scaled) < 9.2e18, F.signum(scaled) * F.floor(F.abs(scaled))).try_cast("bigint")
    return F.coalesce(whole, cut, F.lit(0).cast("bigint"))


def blank_to_null(col: Column | str) -> Column:
    """Empty text becomes NULL; anything else is kept as it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def row_id(*cols: Column | str) -> Column:
    """A log row id derived from its identifying columns, stable across retries."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    h = F.sha2(F.concat_ws("\u0001", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def local_date(col: Column | str, zone: str = "Europe/Warsaw") -> Column:
    """The calendar date of a UTC wall-clock instant in ``zone``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.from_utc_timestamp(c.cast("timestamp"), zone))


def first_real_date(primary: Column | str, fallback: Column | str) -> Column:
    """``primary`` unless NULL or the blank date 1900-01-01, else ``fallback``."""
    p = F.col(primary) if isinstance(primary, str) else primary
    f = F.col(fallback) if isinstance(fallback, str) else fallback
    return F.coalesce(F.when(p != F.lit(dt.date(1900, 1, 1)), p), f)


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)
