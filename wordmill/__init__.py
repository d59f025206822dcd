"""wordmill: a Spark-native word-model engine over message-bus topics.

Sentences from the offline topic are split into tokens, whole values from the
online topic are counted and promoted once when they reach a threshold, and
both are published to the model topic, which a collector appends to a model
log. The same DataFrame operators run in batch over topic dumps and in
Structured Streaming over Kafka topics or Parquet folders.

Layout:

- ``wordmill.schemas``: record, commit and vocabulary schemas, topic names.
- ``wordmill.functions``: column expressions (UTF-8 repair, splitting, hashing).
- ``wordmill.sources``: readers and writers for topic dumps, Kafka, tables.
- ``wordmill.operators``: ``DataFrame -> DataFrame`` building blocks.
- ``wordmill.plans``: batch jobs and reports over the topic dumps.
- ``wordmill.streaming``: the streaming publishers, counter and collector.
"""

__all__ = ["schemas", "functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python code (pandas/Arrow UDFs, stateful functions) to
# executors inside the pickled tasks, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
