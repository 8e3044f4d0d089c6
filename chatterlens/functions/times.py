"""Time parsing of landed payloads."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact shape of an API time: 2026-03-01T12:00:00Z (UTC, whole seconds).
API_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def strict_api_time(text: Column) -> Column:
    """TIMESTAMP of an exact ``yyyy-MM-ddTHH:mm:ssZ`` string, else null."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(text.rlike(API_TIME_SHAPE), parsed)


def lenient_api_time(text: Column) -> Column:
    """TIMESTAMP of an API time with or without fractional seconds."""
    return F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
                      strict_api_time(text))


def epoch_seconds_truncated(seconds: Column) -> Column:
    """Whole epoch seconds of a (possibly fractional) epoch, truncated toward 0."""
    return F.when(F.abs(seconds) < F.lit(9.2e18), seconds.cast("long"))


_HAS_ZONE = re.compile(r"([zZ]|[+-]\d{2}(:?\d{2})?)$")


def utc_instant(value: str | dt.datetime | None) -> Column:
    """An instant given in UTC, whatever the session time zone.

    Strings without a zone ('2026-04-01 00:00:00') are read as UTC; naive
    datetimes likewise. ``None`` is the current time.
    """
    if value is None:
        return F.current_timestamp()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.isoformat()).cast("timestamp")
    text = value.strip().replace(" ", "T", 1)
    if not _HAS_ZONE.search(text):
        text += "Z"
    return F.lit(text).cast("timestamp")


def utc_hour(ts: Column) -> Column:
    """The instant floored to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
