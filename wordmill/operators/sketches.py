"""A count-min sketch: bounded-memory counts of values.

It is built per hash cell and merged by Spark aggregates, so no partition, task or
the driver ever holds more than its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_min_cells(df: DataFrame, col: str, depth: int = 4, width: int = 1 << 20) -> DataFrame:
    """Count-min sketch of ``df[col]`` as a table of (row, cell, n): depth x width cells at most."""
    hashed = df.select(F.posexplode(F.array(*[F.xxhash64(F.lit(i), F.col(col)) for i in range(depth)])).alias("row", "h"))
    return hashed.groupBy("row", F.pmod("h", F.lit(int(width))).alias("cell")).agg(F.count(F.lit(1)).alias("n"))


def count_min_estimates(
    df: DataFrame, col: str, cells: DataFrame, depth: int = 4, width: int = 1 << 20
) -> DataFrame:
    """Estimated count of each distinct value of ``df[col]``: the minimum over its cells.

    The estimate never undercounts; it overcounts by at most e * N / width with
    probability 1 - exp(-depth).
    """
    distinct = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
    probes = distinct.select(
        "value",
        F.posexplode(F.array(*[F.xxhash64(F.lit(i), F.col("value")) for i in range(depth)])).alias("row", "h"),
    ).select("value", "row", F.pmod("h", F.lit(int(width))).alias("cell"))
    # A cell that nothing has been counted in is absent and stands for 0.
    joined = probes.join(cells, ["row", "cell"], "left")
    return joined.groupBy("value").agg(F.min(F.coalesce("n", F.lit(0))).alias("n_estimate"))
