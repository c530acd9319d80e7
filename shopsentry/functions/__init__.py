"""Column functions: time parsing and formatting, payload decoding."""

from shopsentry.functions.decode import counter_key, parse_object, utf8_text
from shopsentry.functions.times import (
    clock_part,
    epoch_text,
    event_epoch,
    timestamp_text,
    utc_day,
    utc_day_of_epoch,
    window_start,
)

__all__ = [
    "clock_part",
    "counter_key",
    "epoch_text",
    "event_epoch",
    "parse_object",
    "timestamp_text",
    "utc_day",
    "utc_day_of_epoch",
    "utf8_text",
    "window_start",
]
