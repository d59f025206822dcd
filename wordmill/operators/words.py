"""Word operators: splitting, counting, promotion at a threshold, model merge.

``threshold_emit`` is the one operator whose form depends on the input: in
batch the all-time counts are known, so a value is promoted when its count
reaches the threshold; on a stream each key keeps a running count in the state
store and is emitted in the micro-batch where the count first reaches the
threshold, however records fall into batches and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordmill.functions.text import split_tokens
from wordmill.schemas import PROMOTION_THRESHOLD


def split_words(df: DataFrame, col: str = "value", alias: str = "message") -> DataFrame:
    """One row per space-separated token of each non-null value (k spaces, k+1 rows)."""
    return df.where(F.col(col).isNotNull()).select(F.explode(split_tokens(col)).alias(alias))


def running_count(df: DataFrame, col: str = "value") -> DataFrame:
    """All-time count of each whole non-null value: (word, n).

    The aggregation is partial before the shuffle, so a value holding a large
    share of the rows is combined on the map side and cannot skew a task.
    """
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def promoted_values(counts: DataFrame, threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Words of a (word, n) table whose count reached the threshold."""
    return counts.where(F.col("n") >= F.lit(int(threshold)))


# --- streaming promotion ---------------------------------------------------

PROMOTION_OUTPUT = "key string, value string"
PROMOTION_STATE = "n long"


def combine_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map-side combine for the stateful counter: (value) rows to (value, n) rows.

    Runs per Arrow batch inside each partition, so memory stays bounded by the
    batch size, and a hot value crosses the shuffle once per batch instead of
    once per record.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        vc = pc.value_counts(batch.column(0))
        yield pa.RecordBatch.from_arrays(
            [vc.field("values"), pc.cast(vc.field("counts"), pa.int64())], names=["value", "n"]
        )


def _emit_on_crossing(threshold: int):
    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = int(state.get[0]) if state.exists else 0
        after = before
        for chunk in chunks:
            after += int(chunk["n"].sum())
        state.update((after,))
        if before < threshold <= after:
            yield pd.DataFrame({"key": pd.Series([None], dtype=object), "value": [key[0]]})

    return update


def threshold_emit_stream(values: DataFrame, col: str = "value", threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Streaming promotion: emit ``(key null, value)`` once when a count reaches the threshold.

    State is one long per distinct value and never expires, so counts survive
    restarts through the checkpoint. Emission tests ``before < threshold <=
    after`` per micro-batch, so a count that jumps past the threshold still
    fires once, and keeping the state after firing stops a second emission.
    """
    pairs = values.select(F.col(col).alias("value")).where(F.col("value").isNotNull())
    combined = pairs.mapInArrow(combine_in_partition, "value string, n long")
    return combined.groupBy("value").applyInPandasWithState(
        _emit_on_crossing(int(threshold)),
        outputStructType=PROMOTION_OUTPUT,
        stateStructType=PROMOTION_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def threshold_emit(df: DataFrame, col: str = "value", threshold: int = PROMOTION_THRESHOLD) -> DataFrame:
    """Values seen at least ``threshold`` times, once each, as ``(key, value)`` records."""
    if df.isStreaming:
        return threshold_emit_stream(df, col, threshold)
    promoted = promoted_values(running_count(df, col), threshold)
    return promoted.select(F.lit(None).cast("string").alias("key"), F.col("word").alias("value"))


def model_merge(*frames: DataFrame, col: str = "word") -> DataFrame:
    """Multiset union of model entries; duplicates survive within and across inputs."""
    out = frames[0].select(F.col(frames[0].columns[0]).alias(col))
    for f in frames[1:]:
        out = out.unionByName(f.select(F.col(f.columns[0]).alias(col)))
    return out
