"""Risk that spreads from flagged accounts over shared devices.

A flagged account has risk 1. Any other has half the mean value of its devices,
and a device's value is the mean risk of its accounts. Starting from 0, each
round of these rules comes closer from below, and what is missing halves. So
the rounds end when 2**-rounds is far below the smallest risk.

The accounts of a ring depend only on each other. Each ring of ordinary size is
settled within one task; the rounds of larger ones are Spark aggregations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.operators.joins import with_groups
from shopsentry.session import stored

#: Largest number of (account, device) pairs of a ring settled in one task.
RING_PAIRS = 200_000
#: Share of its value by which a risk may fall short.
SHORTFALL = 1e-4


def _settled(ring: pd.DataFrame) -> pd.DataFrame:
    """``user_id, risk`` of one ring from ``user_id, device_id, flagged``."""
    users, names = pd.factorize(ring["user_id"])
    devices, _ = pd.factorize(ring["device_id"])
    flagged = np.zeros(len(names), bool)
    flagged[users] = ring["flagged"]
    per_user, per_device = np.bincount(users), np.bincount(devices)
    risk, missing = flagged.astype(float), 1.0
    while missing > SHORTFALL * risk.min():
        value = np.bincount(devices, risk[users]) / per_device
        risk = np.where(flagged, 1.0, np.bincount(users, value[devices]) / per_user / 2)
        missing /= 2
    return pd.DataFrame({"user_id": names[~flagged], "risk": risk[~flagged]})


def _settled_apart(pairs: DataFrame) -> DataFrame:
    """The same for rings of any size, with two aggregations a round."""
    missing, risks = 1.0, stored(pairs.select("user_id", F.col("flagged").cast("double").alias("risk")).distinct(), "risks")
    # A least risk of 0 means that some accounts have not been reached yet.
    while missing > SHORTFALL * risks.agg(F.min("risk")).first()[0]:
        known = pairs.join(risks, "user_id")
        value = known.groupBy("device_id").agg(F.avg("risk").alias("value"), F.count("*").alias("size"))
        spread = with_groups(pairs, stored(value, "values"), ["device_id"], "size")
        risk = F.when(F.max("flagged"), 1.0).otherwise(F.avg("value") / 2)
        risks, missing = stored(spread.groupBy("user_id").agg(risk.alias("risk")), "risks"), missing / 2
    return risks.join(pairs.where(~F.col("flagged")).select("user_id").distinct(), "user_id", "left_semi")


def flagged_contacts(pairs: DataFrame) -> DataFrame:
    """``user_id, flagged_contacts``: for accounts that aren't flagged, how many
    flagged ones share a device with them.

    Accounts with the same shared devices count as one, so a device that
    thousands use doesn't lead to all pairs of them.
    """
    shared = pairs.join(pairs.groupBy("device_id").count().where("count > 1").select("device_id"), "device_id", "left_semi")
    kind = F.struct(F.bit_xor(F.xxhash64("device_id")), F.bit_xor(F.xxhash64(F.lit(1), "device_id")), F.count("*"), F.max("flagged"))
    kinds = stored(shared.groupBy("user_id").agg(kind.cast("string").alias("kind"), F.max("flagged").alias("flagged")), "kinds")
    sizes = kinds.groupBy("kind", "flagged").agg(F.count("*").alias("accounts"), F.min("user_id").alias("user_id"))
    used = stored(sizes.join(shared.select("user_id", "device_id"), "user_id").drop("user_id"), "kinds-used")
    near = used.where("not flagged").select(F.col("kind").alias("own"), "device_id").join(used.where("flagged"), "device_id")
    counted = near.select("own", "kind", "accounts").distinct().groupBy(F.col("own").alias("kind")).agg(F.sum("accounts").alias("flagged_contacts"))
    return kinds.where("not flagged").join(counted, "kind").select("user_id", "flagged_contacts")


def risk_spread(pairs: DataFrame, rings: DataFrame, flagged: DataFrame) -> DataFrame:
    """``user_id, risk, flagged_contacts`` of every account that isn't flagged
    but belongs to a ring with one that is.

    ``pairs`` are distinct ``user_id, device_id``, ``rings`` the accounts of
    each ring with its ``ring_id``, and ``flagged`` holds ``user_id``.
    """
    named = flagged.select("user_id").distinct().withColumn("flagged", F.lit(True))
    members = stored(rings.select("user_id", "ring_id").join(named, "user_id", "left").na.fill(False, ["flagged"]), "members")
    mixed = members.groupBy("ring_id").agg(F.max("flagged").alias("has"), F.min("flagged").alias("only"), F.count("*").alias("size")).where("has and not only")
    linked = stored(with_groups(members, stored(mixed.select("ring_id", "size"), "mixed-rings"), ["ring_id"], "size").drop("size").join(pairs, "user_id"), "linked")
    sizes = stored(linked.groupBy("ring_id").agg(F.count("*").alias("size")), "ring-sizes")
    small = linked.join(sizes.where(F.col("size") <= RING_PAIRS), "ring_id", "left_semi")
    risks = small.groupBy("ring_id").applyInPandas(_settled, "user_id string, risk double")
    large = sizes.where(F.col("size") > RING_PAIRS)
    if not large.isEmpty():
        # A ring of this size is one of few, so their list is small.
        risks = risks.union(_settled_apart(stored(linked.join(F.broadcast(large), "ring_id", "left_semi"), "large-rings")).select("user_id", "risk"))
    return risks.join(flagged_contacts(linked), "user_id", "left").na.fill(0, ["flagged_contacts"])
