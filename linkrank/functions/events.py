"""Column expressions for crawler link observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Actions a valid observation may carry, exactly as written.
ACTIONS = ("add", "drop")
# Observations arriving later than this after they were seen are "late".
LATE_AFTER_SECONDS = 6 * 3600


def is_valid(dst: Column | None = None, action: Column | None = None) -> Column:
    """A resolvable target and an action of exactly ``add`` or ``drop``."""
    dst = F.col("dst_page") if dst is None else dst
    action = F.col("action") if action is None else action
    return dst.isNotNull() & action.isNotNull() & action.isin(*ACTIONS)


def invalid_reason() -> Column:
    """``no_target`` when the target is missing, else ``bad_action``; null when valid."""
    return F.when(F.col("dst_page").isNull(), F.lit("no_target")).when(~is_valid(), F.lit("bad_action"))


def lateness_seconds(arrival: Column | None = None, seen: Column | None = None) -> Column:
    """``arrival_time - event_time`` in seconds, microseconds kept."""
    arrival = F.col("arrival_time") if arrival is None else arrival
    seen = F.col("event_time") if seen is None else seen
    return (F.unix_micros(arrival) - F.unix_micros(seen)).cast("double") / F.lit(1e6)


def utc_day(ts: Column | None = None) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    ts = F.col("event_time") if ts is None else ts
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
