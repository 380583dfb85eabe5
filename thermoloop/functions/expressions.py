"""Built-in column expressions, kept independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoloop.schemas import HOUR_S, REV_BASE, SCORE_TICK_OFFSET_S

# Text that is a whole number: an optional minus sign and ASCII digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_utc(t: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime (naive input is taken as UTC)."""
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def epoch_s(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(_col(ts))


def from_epoch_s(seconds: Column | str) -> Column:
    return F.timestamp_seconds(_col(seconds))


def hour_bucket(ts: Column | str) -> Column:
    """UTC hour number of a timestamp: floor(epoch / 3600)."""
    return F.floor(epoch_s(ts) / F.lit(HOUR_S))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_s(ts) / F.lit(86400)).cast("int"))


def next_score_tick(seconds: Column) -> Column:
    """The first hh:05:00 instant strictly after ``seconds`` (epoch seconds), as epoch seconds."""
    return F.floor((seconds - F.lit(SCORE_TICK_OFFSET_S)) / F.lit(HOUR_S)) * HOUR_S + (
        SCORE_TICK_OFFSET_S + HOUR_S
    )


def rev_text(ts: Column | str) -> Column:
    """Newest-first key part: 9999999999 minus epoch seconds, as 10 digits."""
    return F.format_string("%010d", F.lit(REV_BASE) - epoch_s(ts))


def from_rev(text: Column | str) -> Column:
    """Timestamp from a 10-digit reversed epoch."""
    return F.timestamp_seconds(F.lit(REV_BASE) - _col(text).cast("long"))


def strict_int(text: Column | str, type_name: str = "int") -> Column:
    """Parse text as a whole number: optional '-' then digits, no white space.

    Anything else, and numbers out of range of the type, give null.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def round_half_up(x: Column) -> Column:
    """Round a double to a whole number with halves toward +infinity (-2.5 gives -2)."""
    return F.floor(x + F.lit(0.5))


def is_due_status(status: Column | str) -> Column:
    """A queue status that still waits for a score: null, or containing 'tbc' in any case."""
    s = _col(status)
    return s.isNull() | F.lower(s).contains("tbc")
