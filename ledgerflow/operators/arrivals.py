"""How many later heights arrived before a block, for every block.

Comparing every late block with what arrived during its delay takes time by the
square of the traffic.  Here heights and arrival times are cut into parts of
about equal size.  An overtaking block lies in the same part of the heights, or in
a later one and the same part of the times, or in a later one and an earlier
part of the times.  The first two are counted inside one part each, the third
from the number of blocks in each pair of parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 20_000
MOST_PARTS = 1_000  # bounds the table of pairs of parts, whatever the input


def earlier_and_greater(key: np.ndarray, time: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
    """For each item, the weight of the items with a greater key and an earlier time."""
    order = np.lexsort((key, time))
    key, n = key[order], len(order)
    weight = np.ones(n, dtype=np.int64) if weight is None else weight[order]
    place = np.arange(n)
    down = np.lexsort((-place, -key))  # greatest key first; of equal keys the latest first, so they don't count
    counts = np.zeros(n, dtype=np.int64)
    # Any two places fall into the two halves of exactly one block of 2, 4, 8, ... places.
    for bit in range(max(n - 1, 0).bit_length()):
        block = down >> (bit + 1)
        at = down[np.argsort(block, kind="stable")]
        first_half = (at >> bit) & 1 == 0
        seen = np.r_[0, np.cumsum(np.where(first_half, weight[at], 0))]
        start = np.searchsorted(at >> (bit + 1), at >> (bit + 1))
        counts[at] += np.where(first_half, 0, seen[:-1] - seen[start])
    out = np.empty(n, dtype=np.int64)
    out[order] = counts
    return out


def _counted(key: str, time: str, out: str, weight: str | None = None):
    def count(table: pa.Table) -> pa.Table:
        columns = [table[c].to_numpy() for c in (key, time, weight) if c]
        return table.append_column(out, pa.array(earlier_and_greater(*columns)))
    return count


def _part(column: str, bounds: list[float]) -> F.Column:
    @F.pandas_udf("int")
    def part(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values.to_numpy(), side="left").astype(np.int32))
    return part(column)


def overtaken(blocks: DataFrame, height: str, received: str) -> DataFrame:
    """`blocks` (one row for each height) with `overtaken_by`, the number of
    greater heights received strictly earlier.

    Rows without a height or a time overtake nothing and are left out.
    """
    rows = blocks.where(F.col(height).isNotNull() & F.col(received).isNotNull()) \
        .withColumn("_h", F.col(height)).withColumn("_t", F.unix_micros(received))
    parts = min(MOST_PARTS, rows.count() // PART_ROWS + 1)
    cuts = rows.approxQuantile(["_h", "_t"], [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else [[], []]
    rows = rows.withColumn("_hp", _part("_h", cuts[0])).withColumn("_tp", _part("_t", cuts[1]))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    near = rows.groupBy("_hp").applyInArrow(_counted("_h", "_t", "_near"), f"{schema}, _near bigint")
    beside = near.groupBy("_tp").applyInArrow(_counted("_hp", "_t", "_beside"), f"{schema}, _near bigint, _beside bigint")
    pairs = rows.groupBy("_hp", "_tp").agg(F.count(F.lit(1)).alias("_n"))
    far = pairs.groupBy().applyInArrow(_counted("_hp", "_tp", "_far", "_n"), "_hp int, _tp int, _n bigint, _far bigint")
    found = beside.join(F.broadcast(far), ["_hp", "_tp"])
    return found.select(*blocks.columns, (F.col("_near") + F.col("_beside") + F.col("_far")).alias("overtaken_by"))
