"""Exact record dedupe on a stream with state bounded by offset gaps, not records.

Within a topic partition, offsets increase with arrival and replays resend
whole segments. Remembering seen offsets as a sorted set of closed ranges
therefore takes one range per gap instead of one entry per record, which keeps
the state small however long the stream runs. The state is keyed by topic
partition and offset block, so the rows of a hot partition spread over as
many tasks as their micro-batch spans blocks. Each group's rows arrive in
Arrow chunks that are filtered with numpy against the ranges and then folded
into them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

RANGES_STATE = "lo array<bigint>, hi array<bigint>"

# Offsets per state group: a group holds about one range per block once the
# block is complete, and a micro-batch of one partition spans
# rows / OFFSET_BLOCK groups.
OFFSET_BLOCK = 1 << 20

_BLOCK_COL = "offset_block"


def merge_ranges(lo: np.ndarray, hi: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fold sorted distinct ``offsets`` into the closed ranges ``[lo_i, hi_i]``."""
    if offsets.size == 0:
        return lo, hi
    breaks = np.flatnonzero(np.diff(offsets) != 1) + 1
    run_lo = offsets[np.r_[0, breaks]]
    run_hi = offsets[np.r_[breaks - 1, offsets.size - 1]]
    all_lo = np.concatenate([lo, run_lo])
    all_hi = np.concatenate([hi, run_hi])
    order = np.argsort(all_lo, kind="stable")
    all_lo, all_hi = all_lo[order], all_hi[order]
    reach = np.maximum.accumulate(all_hi)
    starts = np.flatnonzero(np.r_[True, all_lo[1:] > reach[:-1] + 1])
    return all_lo[starts], np.maximum.reduceat(all_hi, starts)


def unseen_mask(lo: np.ndarray, hi: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True for offsets outside every range and not repeated earlier in ``offsets``."""
    first = np.zeros(offsets.size, dtype=bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    if lo.size == 0:
        return first
    pos = np.searchsorted(lo, offsets, side="right") - 1
    inside = (pos >= 0) & (offsets <= hi[np.clip(pos, 0, None)])
    return first & ~inside


def _drop_seen(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        lo = np.asarray(state.get[0], dtype=np.int64)
        hi = np.asarray(state.get[1], dtype=np.int64)
    else:
        lo = np.empty(0, dtype=np.int64)
        hi = np.empty(0, dtype=np.int64)
    for chunk in chunks:
        offsets = chunk["offset"].to_numpy(dtype=np.int64)
        keep = unseen_mask(lo, hi, offsets)
        lo, hi = merge_ranges(lo, hi, np.sort(offsets[keep]))
        if keep.any():
            yield chunk[keep].drop(columns=[_BLOCK_COL])
    state.update((lo.tolist(), hi.tolist()))


def drop_seen_offsets(
    df: DataFrame, keys: tuple[str, ...] = ("topic", "partition"), block_size: int = OFFSET_BLOCK
) -> DataFrame:
    """Rows of records not seen before, per ``keys`` (a topic partition), on a stream.

    ``df`` needs an ``offset`` column; every record of a partition passes
    once, whatever the batching, replays or restarts. Rows must not carry a
    null offset. Project to the needed columns first: every column crosses
    into Python and back.
    """
    blocked = df.withColumn(_BLOCK_COL, F.expr(f"`offset` div {int(block_size)}"))
    return blocked.groupBy(*keys, _BLOCK_COL).applyInPandasWithState(
        _drop_seen,
        outputStructType=df.schema,
        stateStructType=RANGES_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
