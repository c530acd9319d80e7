from datetime import datetime, timezone

from shopsentry.schemas import LOG_SCHEMA


def norm(rows):
    def value(v):
        if isinstance(v, datetime):
            if v.tzinfo is not None:
                v = v.astimezone(timezone.utc).replace(tzinfo=None)
            return v.isoformat()
        if isinstance(v, float):
            return round(v, 9)
        return v

    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)


def log_df(spark, rows):
    """A raw log from tuples of (user_id, event_time, event_type, ip_address,
    device_id, item_id, dt)."""
    return spark.createDataFrame(rows, LOG_SCHEMA)


def event(user, time, item, dt="2026-01-04", etype="pay", ip="10.0.0.1", device="d1"):
    return (user, time, etype, ip, device, item, dt)
