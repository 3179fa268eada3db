"""Text timestamps of the station loggers, read as wall-clock ``timestamp_ntz``.

Values are taken apart with a strict pattern and rebuilt with
``try_make_timestamp_ntz``, so the session time zone plays no part and text
that does not match (or names an impossible date) is null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LOCAL = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"
US_12_HOUR = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)$"


def _part(col: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(col, pattern, idx).try_cast("int")


def parse_iso_local(col: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as timestamp_ntz, null when it does not match."""
    ok = col.rlike(ISO_LOCAL)
    ts = F.try_make_timestamp_ntz(
        _part(col, ISO_LOCAL, 1), _part(col, ISO_LOCAL, 2), _part(col, ISO_LOCAL, 3),
        _part(col, ISO_LOCAL, 4), _part(col, ISO_LOCAL, 5), _part(col, ISO_LOCAL, 6),
    )
    return F.when(ok, ts)


def parse_us_12_hour(col: Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM`` as timestamp_ntz; 12 AM is midnight, 12 PM noon."""
    ok = col.rlike(US_12_HOUR)
    hour12 = _part(col, US_12_HOUR, 4)
    pm = F.regexp_extract(col, US_12_HOUR, 7) == "PM"
    hour = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    ts = F.try_make_timestamp_ntz(
        _part(col, US_12_HOUR, 3), _part(col, US_12_HOUR, 1), _part(col, US_12_HOUR, 2),
        hour, _part(col, US_12_HOUR, 5), _part(col, US_12_HOUR, 6),
    )
    return F.when(ok & hour12.between(1, 12), ts)


def wall_seconds(col: Column) -> Column:
    """Seconds of a timestamp_ntz since 1970 by the wall clock, in whatever session time zone."""
    days = F.datediff(col.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)
