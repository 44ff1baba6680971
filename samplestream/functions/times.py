"""Sample time parsing and calendar parts, independent of the session time zone.

Accepted texts, with no trimming: a date ``YYYY-M-D`` or compact ``YYYYMMDD``,
optionally followed by ``T`` or one space and a time ``HH:MM``, ``HH:MM:SS``
or compact ``HHMMSS``, an optional fraction of a second, then an optional
``Z`` or ``+HH:MM``/``-HH:MM``.  The written wall clock is read as UTC and any
offset is ignored.  A date alone means midnight; anything else, impossible
dates included, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATTERN = (
    r"^(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{4})([0-9]{2})([0-9]{2}))"
    r"(?:[T ](?:([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?|([0-9]{2})([0-9]{2})([0-9]{2}))"
    r"(?:\.([0-9]{1,6})[0-9]*)?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


# Rewrites a matching text to "Y-M-D h:m:s.f" (both date forms and both time
# forms feed the same slots; groups that did not take part are empty).
_CANONICAL = "$1$4-$2$5-$3$6 $7$10:$8$11:$9$12.$13"


def parse_sample_time(text: Column) -> Column:
    """Parse a sample time text to a TIMESTAMP instant (wall clock read as UTC).

    One regular-expression rewrite produces ``Y-M-D h:m:s.f``; missing time
    parts become zeros and the text is parsed with an explicit UTC zone, so the
    session time zone never matters.  Impossible dates give null.
    """
    canonical = F.regexp_replace(text, _PATTERN, _CANONICAL)
    canonical = F.replace(canonical, F.lit(" ::."), F.lit(" 00:00:00."))
    canonical = F.replace(canonical, F.lit(":."), F.lit(":00."))
    parsed = F.concat(canonical, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(_PATTERN), parsed)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 UTC as a double, with microseconds."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Day of the week in UTC, Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)) + F.lit(3), F.lit(7)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    return F.month(utc_date(ts))


def month_start(ts: Column) -> Column:
    """The first day of the instant's calendar month in UTC."""
    return F.trunc(utc_date(ts), "month")


def hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text of the UTC wall clock."""
    micros = F.unix_micros(ts)
    minute = F.pmod(F.floor(micros / F.lit(60_000_000)), F.lit(60))
    second = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(60))
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
                    F.lpad(utc_hour(ts).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(minute.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(second.cast("string"), 2, "0"))


def utc_timestamp(value) -> Column:
    """A TIMESTAMP literal for a wall-clock text or naive datetime read as UTC."""
    import datetime as _dt
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.lit(value)
