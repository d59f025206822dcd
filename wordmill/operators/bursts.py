"""Bursts of values over time, by a two-state automaton for each value.

A value is usual or bursting in each hour. Its share of records is ``p`` when usual
and ``q = s p / (1 + (s - 1) p)``, about ``s`` times as much, in a burst. Going into a
burst costs ln T for T hours. An hour with ``d`` records, ``r`` of them the value's,
is then likelier in a burst by ``r ln s - d ln(1 + (s - 1) p)``. Hours without the
value only speak against a burst, so a burst begins and ends in hours that have it,
and the automaton steps from one such hour to the next. The work grows with the
pairs of value and hour that occur, not with values times hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.functions.text import HOUR_MICROS, utc_floor

_PATH = "struct<gain double, usual long, runs array<struct<first_hour timestamp, last_hour timestamp, n long>>>"
_STATE = f"struct<calm {_PATH}, burst {_PATH}, hour_no long, reached long>"


def _path(gain: Column, usual: Column, runs: Column) -> Column:
    return F.struct(gain.alias("gain"), usual.alias("usual"), runs.alias("runs")).cast(_PATH)


def _run(first_hour: Column, last_hour: Column, n: Column) -> Column:
    return F.array(F.struct(first_hour.alias("first_hour"), last_hour.alias("last_hour"), n.alias("n")))


def bursts(records: DataFrame, strength: float = 10.0) -> DataFrame:
    """Longest runs of burst hours of each value: ``word``, ``first_hour``, ``last_hour`` and ``n``, its records there.

    ``records`` has ``timestamp`` and ``value``, one row per record, neither null.
    Of equally likely paths, one with the fewest burst hours holds. Hours without
    any record don't count; a run goes on over them. A value's hours are gathered
    in one row, whose size is bounded by the number of hours, however frequent the
    value.
    """
    per = records.groupBy(F.col("value").alias("word"), utc_floor("timestamp", HOUR_MICROS).alias("hour")).agg(F.count(F.lit(1)).alias("r"))
    in_order = Window.orderBy("hour")
    hours = per.groupBy("hour").agg(F.sum("r").alias("d"))
    # One row per hour of the records' time span: small enough for one window, and for every executor.
    hours = hours.select(
        "hour",
        "d",
        F.row_number().over(in_order).cast("long").alias("hour_no"),
        F.sum("d").over(in_order).alias("upto"),
        F.sum("d").over(Window.partitionBy()).alias("total"),
        F.count("d").over(Window.partitionBy()).alias("n_hours"),
    )
    own = F.struct("hour_no", "hour", "d", "upto", "r")
    series = per.join(F.broadcast(hours), "hour").groupBy("word").agg(
        F.sum("r").alias("n"), F.max("total").alias("total"), F.max("n_hours").alias("n_hours"), F.array_sort(F.collect_list(own)).alias("hours")
    )
    series = series.withColumn("entry", F.log(F.col("n_hours").cast("double"))).withColumn(
        "against", F.log1p((strength - 1) * F.col("n") / F.col("total"))
    )

    def step(state: Column, hour: Column) -> Column:
        gain = hour["r"] * F.log(F.lit(strength)) - hour["d"] * F.col("against")
        calm = F.greatest(state["calm"], state["burst"])
        begun = _path(calm["gain"] - F.col("entry") + gain, calm["usual"] - 1, F.concat(calm["runs"], _run(hour["hour"], hour["hour"], hour["r"])))
        runs, between = state["burst"]["runs"], hour["upto"] - hour["d"] - state["reached"]
        last = F.get(runs, F.size(runs) - 1)
        longer = F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), _run(last["first_hour"], hour["hour"], last["n"] + hour["r"]))
        gone_on = _path(
            state["burst"]["gain"] - between * F.col("against") + gain, state["burst"]["usual"] - (hour["hour_no"] - state["hour_no"]), longer
        )
        # Structs compare by gain, then by burst hours saved.
        return F.struct(
            calm.alias("calm"), F.greatest(begun, gone_on).alias("burst"), hour["hour_no"].alias("hour_no"), hour["upto"].alias("reached")
        ).cast(_STATE)

    none = F.array().cast("array<struct<first_hour timestamp, last_hour timestamp, n long>>")
    start = F.struct(
        _path(F.lit(0.0), F.lit(0), none).alias("calm"),
        _path(F.lit(float("-inf")), F.lit(0), none).alias("burst"),
        F.lit(0).alias("hour_no"),
        F.lit(0).alias("reached"),
    ).cast(_STATE)
    # Too few records can't pay for going into a burst.
    able = series.where(F.col("n") * F.log(F.lit(strength)) > F.col("entry"))
    found = F.aggregate("hours", start, step, lambda state: F.greatest(state["calm"], state["burst"])["runs"])
    return able.select("word", F.inline(found))
