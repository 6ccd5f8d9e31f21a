"""Date parsing and rendering as column expressions (no session settings touched)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_us_date(text: Column) -> Column:
    """Month/day/year text to a date, tolerant as the tariff tables need.

    Optional leading white space, then M/d/yyyy (one or two digit month and
    day, four-digit year) not followed by a digit; later text is ignored.
    Anything else, or a date that does not exist, gives NULL.
    """
    token = F.regexp_extract(text, r"^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![0-9])", 1)
    return F.when(token != "", F.try_to_date(token, "M/d/yyyy"))


_ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?\z"
_US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}))?\z"


def _checked_date(y: Column, m: Column, d: Column, hh: Column, mi: Column, ss: Column) -> Column:
    date = F.try_to_date(
        F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd"
    )
    no_time = hh == ""
    time_ok = (
        (hh.cast("int") <= 23) & (mi.cast("int") <= 59) & (ss.cast("int") <= 59)
    )
    return F.when(no_time | time_ok, date)


def read_date_text(text: Column) -> Column:
    """Date from ISO text ``yyyy-M-d[( |T)H:m:s]`` or ``M/d/yyyy[ H:m:s]``.

    The whole text must match, years have four digits and the date (and time,
    when present) must exist; otherwise NULL.
    """
    def g(p: str, i: int) -> Column:
        return F.regexp_extract(text, p, i)

    iso = _checked_date(g(_ISO, 1), g(_ISO, 2), g(_ISO, 3), g(_ISO, 4), g(_ISO, 5), g(_ISO, 6))
    us = _checked_date(g(_US, 3), g(_US, 1), g(_US, 2), g(_US, 4), g(_US, 5), g(_US, 6))
    return F.when(text.rlike(_ISO), iso).when(text.rlike(_US), us)


def us_date_text(date: Column) -> Column:
    """A date rendered as MM/dd/yyyy."""
    return F.date_format(date, "MM/dd/yyyy")


def as_of_date(value: _dt.date | str | None = None) -> _dt.date:
    """The audit date, resolved once per run: the given value or today."""
    if value is None:
        return _dt.date.today()
    if isinstance(value, str):
        return _dt.date.fromisoformat(value)
    return value


def serial_datetime_text(serial: Column, date_system: Column) -> Column:
    """Spreadsheet serial day number to 'yyyy-MM-dd HH:mm:ss'.

    Serial 0 is 1899-12-30 in the 1900 system and 1904-01-01 in the 1904
    system; the fraction is the time of day, rounded to the second.
    """
    secs = F.round(serial * F.lit(86400.0)).cast("long")
    days = F.floor(secs / F.lit(86400)).cast("int")
    tod = secs - days.cast("long") * F.lit(86400)
    base = F.when(date_system == 1904, F.lit(_dt.date(1904, 1, 1))).otherwise(
        F.lit(_dt.date(1899, 12, 30))
    )
    day = F.date_add(base, days)
    hh = F.lpad((tod / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((tod % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((tod % 60).cast("int").cast("string"), 2, "0")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss)
