"""Time handling for chat records: the receipt-time text and the 10-minute chart buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Receipt-time text: date, "T", time, an optional fraction of 1 to 6 digits and an optional
# UTC suffix ("Z" or "+00:00"). Anything else has no event time.
RECEIPT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|\+00:00)?\z"

MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """Timestamp of a receipt-time text read as UTC; null for any other text or null.

    The explicit "Z" makes the cast independent of the session time zone, and try_cast turns
    impossible dates such as 2026-02-30 into null instead of failing the job.
    """
    core = F.regexp_extract(_col(text), RECEIPT_TIME_PATTERN, 1)
    return F.when(core != "", F.concat(core, F.lit("Z")).try_cast("timestamp"))


def floor_time(ts: Column | str, minutes: int) -> Column:
    """Floor a timestamp to a multiple of `minutes` since 1970-01-01T00:00Z (half-open buckets)."""
    step = minutes * MICROS_PER_MINUTE
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def bucket_start(ts: Column | str, minutes: int = 10) -> Column:
    return floor_time(ts, minutes)


def receipt_time_text(ts: Column | str) -> Column:
    """Render a receipt time as the chat client does: seconds, plus six fraction digits only
    when the microseconds are not zero. Expects a UTC session."""
    c = _col(ts)
    frac = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(c.isNull(), F.lit(None)).when(
        frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (expects a UTC session)."""
    return F.to_date(_col(ts))
