"""Time parsing as column expressions.

Event times arrive as text.  The stored format is ``yyyy-MM-dd HH:mm:ss``, but
upstream systems parse it leniently: every field may have any number of digits,
out-of-range fields roll over into the next unit, and trailing text is ignored.
So ``2018-03-99 44:55:49`` means ``2018-06-08 20:55:49``.  These expressions
reproduce that rule with native Spark arithmetic (no Python UDF), and also give
the strict reading and the epoch-millisecond fallback used by article fields.
All results are wall-clock ``timestamp_ntz`` values; epochs are read in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date-time layout of stored event times.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_TIME_PREFIX = r"^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+"
_DATE_PREFIX = r"^[0-9]+-[0-9]+-[0-9]+"
_EXACT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Field values beyond these bounds always land outside years 1-9999, so they
# are rejected before any date arithmetic can overflow.
_MAX_MONTHS = 120_000
_MAX_DAYS = 3_700_000
_MAX_HOURS = 88_000_000
_MAX_MINUTES = 5_300_000_000
_MAX_SECONDS = 320_000_000_000
_MAX_EPOCH_DIGITS = 15
# Seconds from 1970-01-01 to 0001-01-01 and to 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(text: Column, prefix: str) -> list[Column]:
    """64-bit integer fields of the matched prefix (null when a field has too many digits)."""
    parts = F.split(F.regexp_extract(text, prefix, 0), "[- :]")
    n = 6 if prefix is _DATE_TIME_PREFIX else 3
    return [F.try_element_at(parts, F.lit(i + 1)).try_cast("bigint") for i in range(n)]


def _first_of_month(y: Column, mo: Column) -> Column:
    """Days since 1970-01-01 of year-01-01 plus (month - 1) months; null when out of bounds.

    Each field appears once, so the expression stays small after inlining.
    """
    months = F.when(y.between(0, 9999), y - 1970) * 12 + F.when(mo.between(0, _MAX_MONTHS), mo - 1)
    return F.unix_date(F.add_months(F.lit(_dt.date(1970, 1, 1)), months.cast("int"))).cast("long")


def _day_seconds(d: Column) -> Column:
    return F.when(d.between(0, _MAX_DAYS), d - 1).cast("long") * 86400


def lenient_timestamp(text: Column | str) -> Column:
    """Lenient ``Y-M-D h:m:s`` parse with roll-over; null when the text does not start so."""
    y, mo, d, h, mi, s = _fields(_col(text), _DATE_TIME_PREFIX)
    seconds = (
        _first_of_month(y, mo) * 86400
        + _day_seconds(d)
        + F.when(h.between(0, _MAX_HOURS), h) * 3600
        + F.when(mi.between(0, _MAX_MINUTES), mi) * 60
        + F.when(s.between(0, _MAX_SECONDS), s)
    )
    return _ntz_from_epoch_seconds(seconds)


def strict_timestamp(text: Column | str) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss`` with every field in range, else null."""
    t = _col(text)

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    # make_timestamp accepts second 60 (rolling to the next minute) and year 0.
    exact = t.rlike(_EXACT) & (part(1, 4) >= 1) & (part(18, 2) <= 59)
    return F.when(
        exact,
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def lenient_date(text: Column | str) -> Column:
    """Lenient ``Y-M-D`` prefix parse with roll-over, rest ignored."""
    y, mo, d = _fields(_col(text), _DATE_PREFIX)
    days = _first_of_month(y, mo) + F.when(d.between(0, _MAX_DAYS), d - 1)
    ok = days.between(_MIN_EPOCH_SECONDS // 86400, _MAX_EPOCH_SECONDS // 86400)
    return F.when(ok, F.date_from_unix_date(days.cast("int")))


def epoch_millis_seconds(text: Column | str) -> Column:
    """Whole epoch seconds of an all-digit millisecond text, else null."""
    t = _col(text)
    digits = F.regexp_extract(t, r"^0*([0-9]+)\z", 1)
    ok = (digits != "") & (F.length(digits) <= _MAX_EPOCH_DIGITS)
    return F.when(ok, F.floor(digits.try_cast("long") / 1000))


def _ntz_from_epoch_seconds(seconds: Column) -> Column:
    ok = (seconds >= _MIN_EPOCH_SECONDS) & (seconds <= _MAX_EPOCH_SECONDS)
    return F.when(ok, F.timestamp_add("SECOND", seconds.cast("long"), _epoch()))


def _written_or_number(text: Column) -> tuple[Column, Column]:
    """The text as a date with '-' and as a number; one of them is null.

    Both are then read and the one result kept: within a condition, the steps that the
    fields of a date have in common would be repeated for each field.
    """
    dashed = text.contains("-")
    return F.when(dashed, text), F.when(~dashed, text)


def normalize_timestamp(text: Column | str) -> Column:
    """Mixed time field: text with '-' is lenient date-time, digits are epoch ms (UTC)."""
    written, number = _written_or_number(_col(text))
    return F.greatest(lenient_timestamp(written), _ntz_from_epoch_seconds(epoch_millis_seconds(number)))


def normalize_date(text: Column | str) -> Column:
    """Mixed day field: text with '-' is a lenient date prefix, digits are epoch ms (UTC)."""
    written, number = _written_or_number(_col(text))
    secs = epoch_millis_seconds(number)
    ok = (secs >= _MIN_EPOCH_SECONDS) & (secs <= _MAX_EPOCH_SECONDS)
    from_epoch = F.when(ok, F.date_from_unix_date(F.floor(secs / 86400).cast("int")))
    return F.greatest(lenient_date(written), from_epoch)


def day_keys(ts: Column | str) -> list[Column]:
    """Text partition keys year, month, day (zero padded) of a timestamp."""
    c = _col(ts)
    return [
        F.date_format(c, "yyyy").alias("year"),
        F.date_format(c, "MM").alias("month"),
        F.date_format(c, "dd").alias("day"),
    ]


def midnight(ts: Column | str) -> Column:
    """The timestamp's day at 00:00:00, as ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a wall-clock timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), _col(ts))


def to_ntz(value: str | _dt.date | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from a date, datetime or ISO text."""
    value = as_datetime(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_datetime(value: str | _dt.date | _dt.datetime) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return value


def as_date(value: str | _dt.date | _dt.datetime) -> _dt.date:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.datetime):
        return value.date()
    return value


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour a timestamp falls in, as ``timestamp_ntz`` (no time zone involved)."""
    secs = epoch_seconds(ts)
    return F.timestamp_add("SECOND", secs - F.pmod(secs, F.lit(3600)), _epoch())
