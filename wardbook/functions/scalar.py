"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage generated code; none is a user-defined function.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written with '.' as the point and an optional leading minus.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# A national identity number: exactly sixteen ASCII digits.
NIK_TEXT = r"^[0-9]{16}\z"
# The date some source systems write for "unknown".
MARKER_TS = "1000-01-01 00:00:00"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_lower(c) -> Column:
    """Blank-trimmed, lower-cased text (the usual way status codes are compared)."""
    return F.lower(F.trim(col_(c)))


def collapse_blanks(c) -> Column:
    """Trim and collapse inner runs of blanks to one space."""
    return F.regexp_replace(F.trim(col_(c)), " +", " ")


def is_decimal_text(c) -> Column:
    """True when the blank-trimmed text is a decimal number ('.' as point)."""
    return F.coalesce(F.trim(col_(c)).rlike(DECIMAL_TEXT), F.lit(False))


def parse_decimal(c) -> Column:
    """The blank-trimmed text as a double when it is a decimal number, else NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def valid_nik(c) -> Column:
    """The trimmed national id when it is 16 digits and not all zeros, else NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(NIK_TEXT) & (t != F.lit("0" * 16)), t)


def digits_only(c) -> Column:
    return F.regexp_replace(col_(c), "[^0-9]", "")


def seconds_between(start, stop) -> Column:
    """Whole seconds from start to stop (truncated toward zero)."""
    return F.timestamp_diff("SECOND", col_(start), col_(stop))


def hms(seconds) -> Column:
    """Seconds as H:MM:SS with at least two hour digits and hours not wrapped at 24."""
    s = col_(seconds).cast("long")
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)


def clamped_hms(start, stop) -> Column:
    """Elapsed time from start to stop as HH:MM:SS, '00:00:00' when negative, NULL if either is NULL."""
    secs = seconds_between(start, stop)
    return F.when(secs.isNotNull(), hms(F.greatest(secs, F.lit(0))))


def hour_slot(ts, minutes: int) -> Column:
    """'HH:MM:SS' of ``ts`` plus ``minutes``, floored to the hour."""
    shifted = col_(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))
    return F.date_format(F.date_trunc("hour", shifted), "HH:00:00")


def null_marker_ts(c, marker: str = MARKER_TS) -> Column:
    """NULL in place of the 'unknown' marker timestamp."""
    c = col_(c)
    return F.when(c != F.lit(marker).cast("timestamp_ntz"), c)


def ts_lit(value: str) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def date_lit(value: str) -> Column:
    return F.lit(value).cast("date")


def previous_month(as_of: str) -> tuple[str, str]:
    """Inclusive start and exclusive end of the calendar month before ``as_of`` (ISO date)."""
    d = _dt.date.fromisoformat(as_of[:10])
    first_this = d.replace(day=1)
    last_prev = first_this - _dt.timedelta(days=1)
    return last_prev.replace(day=1).isoformat(), first_this.isoformat()


def shift_days(ts: str, days: int) -> str:
    """ISO timestamp ``ts`` moved by whole days (bounds are computed once, as constants)."""
    t = _dt.datetime.fromisoformat(ts)
    return (t + _dt.timedelta(days=days)).isoformat(sep=" ")


def payer_class(payplan) -> Column:
    """'BPJS' for public insurance (pay plan 71), else 'Non BPJS'."""
    return F.when(col_(payplan) == 71, "BPJS").otherwise("Non BPJS")


def missing_text(c) -> Column:
    """True when the text is NULL, blank after trimming, or '-'."""
    t = F.trim(col_(c))
    return t.isNull() | (t == "") | (t == "-")
