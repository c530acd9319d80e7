"""Time parsing and formatting that does not depend on the session time zone.

Event times are text in ``yyyy-MM-dd HH:mm:ss`` and are read as UTC. Spark
parses timestamps in the session zone, so the parser appends an explicit
``Z`` offset instead; formatting goes through epoch arithmetic for the same
reason. All of it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsentry.schemas import NO_CLOCK

_STRICT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_epoch(text: Column | str) -> Column:
    """Epoch seconds of an event time, or NULL when it is not exactly
    ``yyyy-MM-dd HH:mm:ss`` naming a real date and time (read as UTC).

    Malformed text never raises, whatever the ANSI setting.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(c.rlike(_STRICT_TIME), F.unix_seconds(parsed))


def utc_day_of_epoch(epoch: Column) -> Column:
    """``yyyy-MM-dd`` of the UTC day holding an epoch second."""
    return F.date_from_unix_date(F.floor(epoch / F.lit(86400)).cast("int")).cast("string")


def utc_day(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of the UTC day of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return utc_day_of_epoch(F.unix_seconds(c))


def _clock(seconds_of_day: Column) -> Column:
    return F.format_string(
        "%02d:%02d:%02d",
        (seconds_of_day / 3600).cast("int"),
        ((seconds_of_day % 3600) / 60).cast("int"),
        (seconds_of_day % 60).cast("int"),
    )


def epoch_text(epoch: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch second in UTC."""
    return F.concat_ws(" ", utc_day_of_epoch(epoch), _clock(F.pmod(epoch, F.lit(86400))))


def timestamp_text(ts: Column | str) -> Column:
    """A timestamp as UTC text: ``yyyy-MM-dd HH:mm:ss``, then ``.`` and the
    microsecond digits without trailing zeros when the fraction is not zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    seconds = F.floor(micros / F.lit(1_000_000))
    fraction = F.regexp_replace(
        F.format_string("%06d", (micros - seconds * F.lit(1_000_000)).cast("int")), "0+$", ""
    )
    return F.when(
        c.isNotNull(),
        F.concat(
            epoch_text(seconds),
            F.when(fraction != "", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        ),
    )


def clock_part(text: Column | str) -> Column:
    """The clock part of a detection time's text: from the 12th character on
    when the text is longer than 11 characters, else the whole text;
    ``--:--:--`` when there is none."""
    c = F.col(text) if isinstance(text, str) else text
    part = F.when(F.length(c) > 11, F.substring(c, 12, 1 << 30)).otherwise(c)
    return F.coalesce(part, F.lit(NO_CLOCK))


def window_start(epoch: Column, seconds: int) -> Column:
    """Start of the fixed window of ``seconds`` holding an epoch second."""
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))
