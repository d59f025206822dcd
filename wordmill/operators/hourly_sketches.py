"""Stored summaries of the distinct values of each hour, to be merged for any range of hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.text import HOUR_MICROS, utc_floor

#: Precision of a summary: 2^14 registers estimate within about 1%, in at most 16 KB an hour.
LOG_REGISTERS = 14


def hourly_sketches(records: DataFrame) -> DataFrame:
    """``hour`` and ``sketch`` (HyperLogLog) of the values of all records in that UTC hour.

    ``records`` has ``timestamp`` and ``value``. Repeated records don't matter.
    Summaries are merged on the map side, so a frequent hour is spread over tasks.
    """
    # Hashed first, since the sketch leaves out empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), LOG_REGISTERS)
    return records.groupBy(utc_floor("timestamp", HOUR_MICROS).alias("hour")).agg(sketch.alias("sketch"))


def trailing_ranges(sketches: DataFrame, hours: int) -> DataFrame:
    """For every stored hour, the range of ``hours`` hours that ends with it."""
    micros = F.unix_micros("hour") + HOUR_MICROS
    return sketches.select(F.timestamp_micros(micros - hours * HOUR_MICROS).alias("range_start"), F.timestamp_micros(micros).alias("range_end"))


def distinct_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``distinct_estimate`` of each range of whole hours, from the stored summaries alone.

    A value of several hours counts once. A range without any record has no row.
    """
    first, last = F.unix_micros("range_start"), F.unix_micros("range_end") - HOUR_MICROS
    hours = ranges.distinct().select("*", F.explode(F.sequence(first, last, F.lit(HOUR_MICROS))).alias("micros"))
    joined = hours.select("range_start", "range_end", F.timestamp_micros("micros").alias("hour")).join(sketches, "hour")
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return joined.groupBy("range_start", "range_end").agg(merged.cast("double").alias("distinct_estimate"))
