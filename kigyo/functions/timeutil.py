"""Time helpers that do not depend on the session time zone.

Business rules are stated in UTC calendar days.  ``unix_micros`` and
``timestamp_micros`` are zone-free, so these expressions give the same answer
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
UTC = _dt.timezone.utc


def as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_instant(value: str | _dt.datetime) -> _dt.datetime:
    """A timezone-aware UTC datetime; naive values are read as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def epoch_micros(value: str | _dt.datetime) -> int:
    delta = as_instant(value) - _dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(value: str | _dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(as_date(value))


def day_start_lit(day: str | _dt.date, days_back: int = 0) -> Column:
    """00:00 UTC of ``day`` minus ``days_back`` days, as a timestamp literal."""
    d = as_date(day) - _dt.timedelta(days=days_back)
    return instant_lit(_dt.datetime(d.year, d.month, d.day, tzinfo=UTC))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(3_600_000_000)).cast("int")


def utc_iso(ts: Column) -> Column:
    """ISO-8601 text with a '+00:00' offset and microseconds, like Python's isoformat()."""
    d = utc_date(ts)
    micros_of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    secs = (micros_of_day / F.lit(1_000_000)).cast("long")
    frac = F.pmod(micros_of_day, F.lit(1_000_000))
    hms = F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        F.pmod((secs / 60).cast("int"), F.lit(60)),
        F.pmod(secs, F.lit(60)).cast("int"),
    )
    frac_txt = F.when(frac == 0, F.lit("")).otherwise(F.format_string(".%06d", frac))
    return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T"), hms, frac_txt, F.lit("+00:00"))


def date_range(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    s, e = as_date(start), as_date(end)
    return [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]
