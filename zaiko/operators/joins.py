"""Joining a large frame with a small per-key table whose size is checked, not guessed.

Spark estimates sizes from file sizes and carries an aggregate's estimate over
from its input, so a per-upload table computed from the stock lines can look
as large as the lines, and the lines as small as their compressed files; the
planner may then broadcast the wrong side. Here the small side is checkpointed
(it is read at least twice: for its size and in the join), its rows are
counted, and it is broadcast only under a row limit; above it the join is
forced to a sort-merge join, which never broadcasts either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zaiko.session import shared_dir

# Largest number of rows broadcast to every executor (narrow per-key tables).
MAX_BROADCAST_ROWS = 2_000_000


def checked_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The frame, checkpointed, with a hint to broadcast it if it has few rows and to sort and merge otherwise."""
    shared_dir(small.sparkSession)
    small = small.checkpoint()
    return F.broadcast(small) if small.count() <= max_rows else small.hint("merge")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``big.join(small, on, how)`` with ``small`` broadcast only after its row count is checked."""
    return big.join(checked_small(small, max_rows), on, how)
