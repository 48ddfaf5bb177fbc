"""Time expressions: epoch arithmetic and zone-named buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(_col(ts))


def zone_minute_bucket(ts: Column | str, zone: str = "Asia/Shanghai",
                       pattern: str = "yyyy-MM-dd-HH:mm") -> Column:
    """The wall-clock time of an instant in ``zone``, formatted as a bucket name.

    The result does not depend on the session time zone.
    """
    wall = F.from_utc_timestamp(_col(ts), zone)
    return F.date_format(F.to_utc_timestamp(wall, F.current_timezone()), pattern)


def iso_utc_text(ts: Column | str) -> Column:
    """An instant as ISO-8601 UTC text to the second, such as ``2026-05-04T00:00:10Z``."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
