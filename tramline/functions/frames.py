"""DataFrame helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(parts: list[DataFrame]) -> DataFrame | None:
    """Union by column name as a balanced tree.

    Each ``unionByName`` call analyses the plan built so far, so a left-deep
    chain of n unions costs O(n²) analysis; pairing the parts keeps it at
    O(n log n), which matters for audits that stack dozens of checks.
    """
    if not parts:
        return None
    level = list(parts)
    while len(level) > 1:
        nxt = [level[i].unionByName(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            nxt.append(level[-1])
        level = nxt
    return level[0]
