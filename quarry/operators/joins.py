"""Joining per-group statistics back to the rows they describe.

Statistics tables have one row per group (a column name, a category, an
experiment), so a shuffle join on that key would send every row of a big
group to one task.  When the statistics table is within a row bound it is
broadcast instead; beyond the bound the join falls back to a shuffle, which
adaptive execution can still split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

MAX_BROADCAST_ROWS = 200_000


def join_stats(rows: DataFrame, stats: DataFrame, on: list[str], how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``rows`` joined to a per-group ``stats`` table, broadcast when its size allows.

    The statistics are written once to the checkpoint folder, so sizing them
    and joining them do not aggregate the rows twice.
    """
    stats = checkpointed(stats)
    if stats.count() <= max_rows:
        stats = F.broadcast(stats)
    return rows.join(stats, on, how)
