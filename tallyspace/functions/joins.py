"""Joins of a large table with a side that holds one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of groups whose rows are broadcast to every task.
BROADCAST_GROUPS = 100_000


def few_groups(source: DataFrame, group_cols: Sequence[str], rows_each: int = 1) -> bool:
    """Whether a side with up to ``rows_each`` rows for each group of ``source`` can be broadcast.

    Counting the groups reads only their columns.
    """
    most = BROADCAST_GROUPS // rows_each
    return source.select(*group_cols).distinct().limit(most + 1).count() <= most


def broadcast_if(side: DataFrame, is_small: bool) -> DataFrame:
    return F.broadcast(side) if is_small else side


def per_group_side(side: DataFrame, source: DataFrame, group_cols: Sequence[str], rows_each: int = 1) -> DataFrame:
    """``side`` (up to ``rows_each`` rows per group of ``source``), marked for broadcast if there are few groups.

    The planner can't know that an aggregate is small, and would shuffle the large table on
    the group columns, where one group may hold most rows.
    """
    return broadcast_if(side, few_groups(source, group_cols, rows_each))
