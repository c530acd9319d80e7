"""Fixed schemas and constants of the event-log layers.

Every input column is a nullable string: times, days and identifiers are kept
as the text the collectors delivered, so nothing is lost or reinterpreted on
read. Derived layers take their schemas from here so that every reader and
writer agrees on names, order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six event fields carried by every JSON message, in column order.
EVENT_FIELDS = ("user_id", "event_time", "event_type", "ip_address", "device_id", "item_id")

# Fields the live monitor reads from each stream message.
PAYLOAD_FIELDS = ("user_id", "event_type", "event_time")

# Columns that identify one event within a day when cleaning.
DEDUP_KEYS = ("user_id", "event_time", "item_id")

# Columns that pick the surviving copy of a duplicated event, smallest first.
SURVIVOR_ORDER = ("event_type", "ip_address", "device_id")

# Text layout of event times: whole seconds, no zone; read as UTC.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Text layout of a business day and of the dt partition directories.
DAY_PATTERN = "yyyy-MM-dd"

# Risk labels written to the blacklist: the burst rule ("high-frequency order
# brushing") and the location-change rule.
BURST_LABEL = "高频刷单"
LOCATION_LABEL = "location_change"

# Key prefix of the live counters, followed by the event type.
COUNTER_PREFIX = "realtime:count:"

# Event types shown as live traffic figures, in display order; their sum is
# the total traffic (add_cart and submit_order are not part of it).
TRAFFIC_TYPES = ("view_product", "login", "get_coupon", "pay")

# Clock text shown when there is no detection time at all.
NO_CLOCK = "--:--:--"

# Rows shown by the dashboard's latest-alerts list.
DASHBOARD_LIMIT = 50


def _strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


# Raw JSON lines: the six event fields.
EVENT_SCHEMA = _strings(EVENT_FIELDS)

# Raw and clean log layers: the six fields plus the dt partition.
LOG_SCHEMA = _strings(EVENT_FIELDS + ("dt",))

# Stream payload read by the monitor.
PAYLOAD_SCHEMA = _strings(PAYLOAD_FIELDS)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("dt", T.StringType(), True),
        T.StructField("total_actions", T.LongType(), True),
        T.StructField("unique_ip_count", T.LongType(), True),
        T.StructField("first_active_time", T.StringType(), True),
        T.StructField("last_active_time", T.StringType(), True),
    ]
)

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("risk_type", T.StringType(), True),
        T.StructField("check_time", T.TimestampType(), True),
        T.StructField("dt", T.StringType(), True),
    ]
)

# The served alert table keeps the detection time as text.
SERVED_SCHEMA = _strings(("user_id", "risk_type", "check_time", "dt"))

# Records of the event topic, as a Kafka source delivers them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Landed text lines, one per record, by arrival day.
LANDED_SCHEMA = _strings(("value", "dt"))
