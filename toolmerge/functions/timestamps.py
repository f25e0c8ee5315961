"""Timestamps from text and from epoch milliseconds, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ISO date and time with ``T``, optional fraction, optional trailing ``Z``.
ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"

#: Date and time with ``T`` or a space, optional fraction, no zone.
ISO_OR_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def _as_utc(text: Column) -> Column:
    # An explicit offset makes the cast ignore the session time zone.
    return F.concat(F.regexp_replace(text, "Z$", ""), F.lit("+00:00")).try_cast("timestamp")


def iso_utc(text: Column) -> Column:
    """Zone-less ISO text (``T``, optional fraction and ``Z``) read as UTC; else NULL."""
    return F.when(F.regexp_like(text, F.lit(ISO_UTC)), _as_utc(text))


def iso_or_space_utc(text: Column) -> Column:
    """``YYYY-MM-DD[T ]HH:MM:SS[.f]`` read as UTC; any other text gives NULL."""
    return F.when(F.regexp_like(text, F.lit(ISO_OR_SPACE)), _as_utc(F.regexp_replace(text, " ", "T")))


def epoch_millis_to_seconds(millis: Column) -> Column:
    """Epoch milliseconds to a timestamp, the fraction of a second truncated toward zero."""
    ms = millis.cast("bigint")
    # ``%`` keeps the dividend's sign, so this drops the fraction toward zero.
    return F.timestamp_seconds(((ms - ms % 1000) / 1000).cast("bigint"))
