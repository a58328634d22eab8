"""Calendar and time helpers on TIMESTAMP_NTZ columns (naive local time)."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(t) -> Column:
    """DATE of a naive timestamp."""
    return F.to_date(_col(t))


def ts_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime or an ISO string. It is built from text:
    a Python datetime literal would pass through the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(as_of) -> dt.datetime:
    return dt.datetime.combine(as_of.date(), dt.time())


def same_day_until(t, as_of: dt.datetime) -> Column:
    """t on the calendar date of as_of and no later than as_of, as a half-open range.

    Written as a range on the raw column so Parquet min/max statistics can skip row groups.
    """
    c = _col(t)
    return (c >= ts_literal(day_start(as_of))) & (c <= ts_literal(as_of))


def epoch_micros(t) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, read from its own date and clock, so
    the session time zone and its clock changes play no part."""
    c = _col(t)
    clock = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000
    return (F.unix_date(F.to_date(c)).cast("long") * 86_400_000_000 + clock
            + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long"))


def seconds_between(start, end) -> Column:
    """Whole seconds from one naive timestamp to another."""
    return (_col(end) - _col(start)).cast("interval second").cast("long")


def as_instant(t) -> Column:
    """A naive timestamp as a TIMESTAMP instant read in UTC, whatever the session zone, so
    event-time windows of one day start at the naive midnight."""
    return F.timestamp_micros(epoch_micros(t))


def instant_date(t) -> Column:
    """The UTC calendar date of a TIMESTAMP instant (inverse of ``as_instant`` for dates)."""
    return F.date_from_unix_date(F.call_function("div", F.unix_seconds(_col(t)), F.lit(86400)).cast("int"))


def date_instant(d) -> Column:
    """Midnight of a DATE as a TIMESTAMP instant read in UTC."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * 86400)


def round_to_second(t) -> Column:
    """Round a naive timestamp to the nearest whole second (half a second rounds up), with
    interval arithmetic on the naive value, so no session time zone is involved."""
    c = _col(t)
    sec = F.extract(F.lit("SECOND"), c)
    frac = sec - F.floor(sec)
    base = c - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), frac)
    return F.when(frac >= 0.5, base + F.expr("INTERVAL 1 SECOND")).otherwise(base)


def cooldown_cutoff(as_of: dt.datetime, days: int = 7) -> dt.datetime:
    """as_of minus the cooldown; a send at or before the cutoff is due again."""
    return as_of - dt.timedelta(days=days)
