"""Event time carried in a payload's rawDatetime key.

The producer writes ``yyyy-MM-ddTHH:mm:ss`` followed by a dot and one to six
fraction digits, as UTC wall-clock time.  Only that exact shape naming a real
date and time counts; everything else falls back to another clock (the broker
time, for captured records).  The value is assembled with
``try_make_timestamp_ntz`` from the matched fields, so no session time zone
takes part and impossible dates (month 13, 30 February) give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}\z"


def parse_event_time(text: Column) -> Column:
    """TIMESTAMP_NTZ from producer event-time text, or null if it is not exact."""
    def part(start: int, length: int, kind: str = "int") -> Column:
        return F.substring(text, start, length).cast(kind)
    # One match; in a text of this shape every field has its place.
    return F.when(text.rlike(EVENT_TIME_REGEX), F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 9, "decimal(8,6)")))


def payload_event_time(parsed: Column) -> Column:
    """Event time from a parsed payload (see ``decode.parse_payload``).

    Only a JSON string under ``rawDatetime`` counts; the last one wins when
    the key repeats.  A corrupt payload gives null.
    """
    raw = parsed.getField("rawDatetime")
    text = F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(raw, "$", "string"))
    return F.when(parsed.getField("_corrupt_record").isNull(), parse_event_time(text))


def trunc_hour(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, without any zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def trunc_minute(ts: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the minute, without any zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def day_text(ts: Column) -> Column:
    """The yyyy-MM-dd text of a timestamp's wall-clock date."""
    return wall_clock_text(ts, "day")


def wall_clock_text(ts: Column, unit: str) -> Column:
    """``ts`` as yyyy, yyyy-MM, yyyy-MM-dd or yyyy-MM-dd-HH text, built from
    its wall-clock fields.  (``date_format`` would pass a TIMESTAMP_NTZ
    through the session time zone and shift hours that fall in a daylight
    saving gap.)"""
    fields = {"year": ("%04d", [F.year(ts)]),
              "month": ("%04d-%02d", [F.year(ts), F.month(ts)]),
              "day": ("%04d-%02d-%02d", [F.year(ts), F.month(ts), F.dayofmonth(ts)]),
              "hour": ("%04d-%02d-%02d-%02d", [F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts)])}
    fmt, parts = fields[unit]
    return F.when(ts.isNotNull(), F.format_string(fmt, *parts))


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock time ``ts``,
    computed from its fields, so no time zone takes part."""
    return (F.unix_date(ts.cast("date")).cast("bigint") * F.lit(86_400_000_000)
            + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint"))


def micros_between(start: Column, end: Column) -> Column:
    """end minus start in microseconds, on wall-clock values."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """end minus start in seconds, as a double, at microsecond precision."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def ntz_literal(moment) -> Column:
    """A wall-clock ``datetime`` as a TIMESTAMP_NTZ literal, independent of
    the session and Python time zones."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
