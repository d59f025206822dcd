"""Tool calls in conversations: linked to their results, ordered, checked and serialised.

Everything here is DataFrame expressions. Calls and results meet in a hash join
by conversation and call id. A call may name the call it follows; its place in
the conversation is its distance from the first call of that chain, found by
doubling the distance looked at in every round, so a chain of a million calls
takes twenty rounds and no conversation is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.llm.fitting import stored

#: Types of JSON values by what Spark calls them; decimals without a fraction are integers.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "BIGINT": "integer", "DOUBLE": "number", "FLOAT": "number"}


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth``: 0 for a call that follows none, else one more than the call it follows.

    ``depth`` is null for calls on a circle and for those behind it. A call that
    names an unknown call, or none, comes first. Of several rows with one call
    id, the least ``after_id`` counts.
    """
    named = calls.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.min("after_id").alias("up"))
    ids = named.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("known"))
    state = named.join(ids, ["conv_id", "up"], "left")
    state = state.select("conv_id", "call_id", F.when(F.col("known"), F.col("up")).alias("up"), F.when(F.col("known"), 1).otherwise(0).cast("long").alias("depth"))
    state = stored(state, "tool_calls")
    total, open_calls = state.agg(F.count("*"), F.count("up")).first()
    reach = 1
    # Once the distance covered exceeds the number of calls, what is left runs in circles.
    while open_calls and reach <= total:
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moving = state.where("up IS NOT NULL").join(above, ["conv_id", "up"])
        moved = moving.select("conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        state = stored(state.where("up IS NULL").union(moved), "tool_calls")
        open_calls = state.agg(F.count("up")).first()[0]
        reach *= 2
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _json_type(value: Column) -> Column:
    """The JSON type of a variant value."""
    name = F.schema_of_variant(value)
    kind = F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").when(name.rlike(r"^DECIMAL\(\d+,0\)$"), "integer")
    for spark_name, json_name in _JSON_TYPES.items():
        kind = kind.when(name == spark_name, json_name)
    return kind.otherwise("number")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call and result of it: ``conv_id``, ``depth``, ``call_id``, ``errors`` and ``message``.

    ``calls`` has ``conv_id``, ``call_id``, ``after_id``, ``tool`` and
    ``arguments`` (JSON text); ``results`` has ``conv_id``, ``call_id`` and
    ``content``; ``schemas`` has a row for each parameter of a tool: ``tool``,
    ``parameter``, ``type`` (a JSON type name) and ``required``.

    Ordering by ``conv_id``, ``depth``, ``call_id`` puts every call after the one
    it follows. ``message`` is canonical JSON: sorted keys, no spaces, null where
    a value is missing. ``errors`` is empty for a sound call, and else lists
    what is wrong: no result, an unknown tool, a circle, arguments that are no
    JSON object, and each missing, unknown or mistyped parameter. A call without
    results has one row, a call with several different results one row for each.
    A result whose call is missing has a row of its own with the error "no call".
    """
    # Equal results of one call are one result delivered again; without a call id nothing says so.
    answers = results.where("call_id IS NOT NULL").select("conv_id", "call_id", "content").distinct()
    answers = answers.union(results.where("call_id IS NULL").select("conv_id", "call_id", "content"))
    answers = answers.select("conv_id", "call_id", F.struct("content").alias("answer"))
    described = schemas.where("tool IS NOT NULL AND parameter IS NOT NULL").groupBy("tool", "parameter").agg(
        F.min("type").alias("type"), F.max(F.coalesce("required", F.lit(False))).alias("required")
    )
    # A tool's parameters are a handful of rows.
    tools = described.groupBy("tool").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", "type"))).alias("types"),
        F.sort_array(F.collect_list(F.when(F.col("required"), F.col("parameter")))).alias("needed"),
    )
    rows = (
        calls.select("conv_id", "call_id", "tool", F.try_parse_json("arguments").alias("parsed"), F.lit(True).alias("called"))
        .join(answers.hint("shuffle_hash"), ["conv_id", "call_id"], "full")
        .join(call_depths(calls), ["conv_id", "call_id"], "left")
        .join(tools, "tool", "left")
        .withColumn("given", F.when(F.schema_of_variant("parsed").startswith("OBJECT"), F.try_variant_get("parsed", "$", "map<string,variant>")))
        .withColumn("kinds", F.transform_values("given", lambda _, value: _json_type(value)))
    )
    names = F.array_sort(F.map_keys("kinds"))
    fits = lambda name: (F.col("kinds")[name] == F.col("types")[name]) | ((F.col("types")[name] == "number") & (F.col("kinds")[name] == "integer"))
    say = lambda wrong, text: F.when(wrong, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    checked = F.when(
        F.col("kinds").isNotNull() & F.col("types").isNotNull(),
        F.concat(
            F.transform(F.filter("needed", lambda name: ~F.array_contains(F.map_keys("kinds"), name)), lambda name: F.concat(F.lit("missing parameter "), name)),
            F.transform(F.filter(names, lambda name: ~F.map_contains_key("types", name)), lambda name: F.concat(F.lit("unknown parameter "), name)),
            F.transform(F.filter(names, lambda name: F.map_contains_key("types", name) & ~fits(name)), lambda name: F.concat(F.lit("wrong type of "), name)),
        ),
    ).otherwise(F.array().cast("array<string>"))
    errors = F.when(F.col("called").isNull(), F.array(F.lit("no call"))).otherwise(F.concat(
        say(F.col("call_id").isNull(), "no call id"),
        say(F.col("answer").isNull(), "no result"),
        say(F.col("types").isNull(), "unknown tool"),
        say(F.col("call_id").isNotNull() & F.col("depth").isNull(), "follows itself"),
        say(F.col("kinds").isNull(), "arguments are no JSON object"),
        checked,
    ))
    message = F.struct(
        F.col("parsed").alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        F.col("answer.content").alias("result"),
    )
    return rows.select("conv_id", "depth", "call_id", errors.alias("errors"), F.to_json(message, {"ignoreNullFields": "false"}).alias("message"))
