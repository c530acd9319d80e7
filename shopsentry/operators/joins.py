"""Joins of rows with the group they belong to, whatever the group's size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of the rows is joined by broadcast. There
#: can be at most ``1 / BUSY_SHARE`` such groups, however large the data.
BUSY_SHARE = 1e-4


def with_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group; rows without one are left out.

    ``groups`` has one row for each value of ``keys``, and in ``size`` about
    how many rows belong to it. Large groups go to every task, so that their
    rows stay where they are instead of meeting in one task. Both inputs are
    read more than once and should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    busy = F.col(size) > BUSY_SHARE * total
    large, small = F.broadcast(groups.where(busy)), groups.where(~busy)
    rest = rows.join(F.broadcast(groups.where(busy).select(*keys)), list(keys), "left_anti")
    return rows.join(large, list(keys)).unionByName(rest.join(small, list(keys)))
