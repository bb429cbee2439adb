"""Removal of redelivered records, however late the copy comes.

A record is known by its stream partition and offset.  Offsets are handed out one after
another, so those already seen are kept as merged intervals: once a stretch of offsets has
arrived completely it is two numbers, however long it is, and the state stays small for ever.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets are dealt to this many groups per stream partition, so that one busy partition is
# worked on by several tasks, and each group keeps one state per this many of its offsets.
LANES = 8
STATE_OFFSETS = 1 << 24

SEEN = "starts array<long>, ends array<long>"


def add_to_intervals(starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which numbers come for the first time, and the intervals with them included.

    Intervals are given in order by their first and last numbers.
    """
    first = np.zeros(len(numbers), bool)
    first[np.unique(numbers, return_index=True)[1]] = True
    before = np.searchsorted(starts, numbers, "right") - 1
    if len(starts):
        first &= (before < 0) | (numbers > ends[before])
    starts = np.sort(np.append(starts, numbers[first]))
    ends = np.sort(np.append(ends, numbers[first]))
    gap = starts[1:] > ends[:-1] + 1
    return first, starts[np.append(True, gap)] if len(starts) else starts, ends[np.append(gap, True)] if len(ends) else ends


def drop_redelivered(stream: DataFrame) -> DataFrame:
    """The records of a message stream, each once, with their columns unchanged."""
    columns, offset = stream.columns, F.col("msg_offset")
    keyed = stream.withColumn("_lane", F.pmod(offset, F.lit(LANES)).cast("int")).withColumn(
        "_stretch", F.floor(offset / (LANES * STATE_OFFSETS)).cast("long")
    )

    def keep_new(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
        for batch in batches:
            new, starts, ends = add_to_intervals(starts, ends, batch["msg_offset"].to_numpy(np.int64) // LANES)
            if new.any():
                yield batch.loc[new, columns]
        state.update((starts.tolist(), ends.tolist()))

    return keyed.groupBy("msg_partition", "_lane", "_stretch").applyInPandasWithState(
        keep_new, stream.schema, SEEN, "append", GroupStateTimeout.NoTimeout
    )
