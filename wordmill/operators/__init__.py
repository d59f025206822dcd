"""``DataFrame -> DataFrame`` operators shared by the batch and streaming jobs."""

from wordmill.operators.offsets import drop_seen_offsets
from wordmill.operators.ordered import late_records, offset_gaps
from wordmill.operators.records import (
    branch_of,
    decode_records,
    distinct_records,
    rebalance,
    record_encode,
    stream_union,
    topic_route,
    topic_values,
    value_projection,
    with_branch,
)
from wordmill.operators.sizing import broadcast_if_small
from wordmill.operators.words import (
    model_merge,
    promoted_values,
    running_count,
    split_words,
    threshold_emit,
    threshold_emit_stream,
)

__all__ = [
    "branch_of",
    "broadcast_if_small",
    "decode_records",
    "distinct_records",
    "drop_seen_offsets",
    "late_records",
    "model_merge",
    "offset_gaps",
    "promoted_values",
    "rebalance",
    "record_encode",
    "running_count",
    "split_words",
    "stream_union",
    "threshold_emit",
    "threshold_emit_stream",
    "topic_route",
    "topic_values",
    "value_projection",
    "with_branch",
]
