"""Adding up fixed-size histograms that tasks make of their rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Counts are shuffled in blocks of this many, so that several tasks add them up.
BLOCK = 8192


def blocks(counts: np.ndarray) -> list[tuple[int, bytes]]:
    """A histogram as (block number, bytes of its counts), without empty blocks."""
    parts = counts.astype(np.int64).reshape(-1, BLOCK)
    return [(i, part.tobytes()) for i, part in enumerate(parts) if part.any()]


def total(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' histograms. ``rows``: (block int, counts binary).

    Each task adds up the blocks that it gets, so it holds no more than the
    histogram itself, and so does the driver.
    """

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"block": list(sums), "counts": [part.tobytes() for part in sums.values()]})

    salted = rows.select("block", "counts").repartition("block", (F.rand(7) * 8).cast("int"))
    counts = np.zeros(size, np.int64)
    for block, part in salted.mapInPandas(add, "block int, counts binary").collect():
        counts[block * BLOCK : (block + 1) * BLOCK] += np.frombuffer(part, np.int64)
    return counts
