"""Time binning and local time expressions.

All calculations use epoch time, so results are independent of the session time zone. A day with a
daylight saving time (DST) transition has 92 or 100 bins.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_S = 900
HOUR_S = 3600
DAY_S = 86400
LOCAL_ZONE = "America/Chicago"
UTC = "UTC"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _local_timestamp_sql(timestamp_column: str, zone: str) -> str:
    return (
        timestamp_column
        if zone == UTC
        else f"from_utc_timestamp({timestamp_column}, '{ZoneInfo(zone).key}')"
    )


def _local_date_sql(timestamp_column: str, zone: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({_local_timestamp_sql(timestamp_column, zone)}) / {DAY_S})))"


def _second_of_day_sql(timestamp_column: str, zone: str) -> str:
    return (
        f"pmod(unix_seconds({_local_timestamp_sql(timestamp_column, zone)}), {DAY_S})"
    )


def _offset(timestamp_column: str, zone: str) -> str:
    return f"int(unix_seconds({_local_timestamp_sql(timestamp_column, zone)}) - unix_seconds({timestamp_column}))"


def timestamp_literal(timestamp: str | datetime, zone: str = LOCAL_ZONE) -> Column:
    """Build a timestamp literal, interpreting naive timestamps as local time in `zone`."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    aware = parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(zone))
    return F.expr(f"timestamp_micros({(aware - _EPOCH) // timedelta(microseconds=1)})")


def day_start(day: str | date, zone: str = LOCAL_ZONE, days_later: int = 0) -> Column:
    """Return the start of a day as a timestamp literal, which allows predicate pushdown."""
    parsed = date.fromisoformat(day) if isinstance(day, str) else day
    return timestamp_literal(
        datetime.combine(parsed + timedelta(days=days_later), time()), zone
    )


def bin_start(timestamp_column: str, width_s: int = BIN_S) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned bin."""
    seconds = f"unix_seconds({timestamp_column})"
    return F.expr(f"timestamp_seconds({seconds} - pmod({seconds}, {width_s}))")


def to_local_date(timestamp_column: str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to its local date in `zone`."""
    return F.expr(_local_date_sql(timestamp_column, zone))


def second_of_day(timestamp_column: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local time of day in whole seconds after 00:00."""
    return F.expr(_second_of_day_sql(timestamp_column, zone))


def microsecond_of_day(timestamp_column: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the local time of day in microseconds after 00:00."""
    return F.expr(
        f"pmod(unix_micros({_local_timestamp_sql(timestamp_column, zone)}), {DAY_S * 1_000_000})"
    )


def slot_of_day(
    timestamp_column: str, zone: str = LOCAL_ZONE, width_s: int = BIN_S
) -> Column:
    """Return the 15-minute slot index of the local time of day, or the hour with `width_s=HOUR_S`."""
    return F.expr(f"int({_second_of_day_sql(timestamp_column, zone)} div {width_s})")


def hour_of_day(timestamp_column: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the fractional local hour (hour + minute / 60), ignoring seconds."""
    second = _second_of_day_sql(timestamp_column, zone)
    return F.expr(f"{second} div 3600 + ({second} div 60 % 60) / 60D")


def utc_offset(timestamp_column: str, zone: str = LOCAL_ZONE) -> Column:
    """Return the UTC offset in seconds, positive when local time is ahead of UTC."""
    return F.expr(_offset(timestamp_column, zone))


def format_local_time_sql(timestamp_column: str, zone: str = LOCAL_ZONE) -> str:
    """Build SQL to format local time like `2024-11-03 01:30:00-0600`. The offset disambiguates DST overlaps."""
    second = _second_of_day_sql(timestamp_column, zone)
    offset = _offset(timestamp_column, zone)
    return f"""format_string('%s %02d:%02d:%02d%s%02d%02d', string({_local_date_sql(timestamp_column, zone)}),
                             {second} div 3600, {second} div 60 % 60, {second} % 60,
                             if({offset} < 0, '-', '+'), abs({offset}) div 3600, abs({offset}) div 60 % 60)"""


def week_start(date_column: str) -> Column:
    """Return the Monday on or before a date."""
    return F.expr(f"date_sub({date_column}, weekday({date_column}))")


def is_weekend(date_column: str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.expr(f"weekday({date_column}) >= 5")
