"""Chat transcripts with tool calls, as canonical JSON lines.

Calls and their results are stored apart and in any order.  A hash join on the
conversation and the call's identifier links them.  Each result is then placed
right after the message that made its call, so every line comes after what it
depends on.  A call may wait for the result of another one; such chains are
followed to their ends, whatever their length.  Arguments are checked against the tool's schema, and each line is
written as canonical JSON: sorted keys, no spare white space, plain UTF-8.

The output is one row per line of a transcript, sorted by ``conv_id``, ``turn``,
``depth``, ``call_id`` and ``step``, so each result follows its own call, and each
call the results that it waits for.  No conversation is ever gathered in one
place, however long it is.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow.session import ship_package, stage

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def _has_type(value: object, kind: str | list[str]) -> bool:
    if isinstance(kind, list):
        return any(_has_type(value, k) for k in kind)
    if kind in ("number", "integer"):
        number = isinstance(value, (int, float)) and not isinstance(value, bool)
        return number and (kind == "number" or value == int(value))
    return isinstance(value, _TYPES.get(kind, ()))


def schema_problem(value: object, schema: Mapping, at: str = "arguments") -> str | None:
    """The first place where ``value`` breaks a schema of ``type, enum, required, properties, additionalProperties, items``."""
    if "type" in schema and not _has_type(value, schema["type"]):
        kinds = schema["type"]
        return f"{at}: not of type {kinds if isinstance(kinds, str) else ' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name in known:
                if problem := schema_problem(value[name], known[name], f"{at}.{name}"):
                    return problem
            elif schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            if problem := schema_problem(item, schema["items"], f"{at}[{i}]"):
                return problem
    return None


def _refuse(name: str) -> float:
    raise ValueError(f"{name} is not JSON")


def canonical_json(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _line(row: dict, tools: Mapping[str, Mapping]) -> tuple[str, str | None]:
    """One line and the problem with its call, if any.

    Arguments stay text if they can't be parsed or written again, as numbers
    beyond the range of a double and half surrogate pairs.
    """
    line, problem = {"role": row["role"], "content": row["text"] or ""}, None
    if row["role"] == "tool":
        line["tool_call_id"] = row["call_id"]
        problem = None if row["linked"] else "result without a call"
    elif row["call_id"] is not None:
        arguments = row["arguments"]
        try:
            parsed = json.loads(arguments or "", parse_constant=_refuse)
            canonical_json(parsed).encode()
            problem = schema_problem(parsed, tools[row["tool"]]) if row["tool"] in tools else "unknown tool"
            arguments = parsed
        except (ValueError, RecursionError):
            problem = "arguments: not JSON"
        line["tool_call"] = {"id": row["call_id"], "name": row["tool"], "arguments": arguments}
        problem = problem or ("calls wait for each other" if row["stuck"] else None)
        problem = problem or (None if row["linked"] else "call without a result")
    return canonical_json(line), problem


def _places(calls: DataFrame) -> DataFrame:
    """Where each call goes, after all that it waits for: ``conv_id, call_id, at, depth, stuck``.

    ``calls`` has one row per call: ``conv_id, call_id, turn, waits_for``.  ``at``
    is the latest turn along the chain and ``depth`` its length.  Each pass
    doubles the part of every chain that is known, so a chain of n calls takes
    about log2(n) passes.  A pass that completes no chain leaves only circles, and
    calls that wait for one; these are stuck and keep their own turn.
    """
    places = stage(calls.withColumns({"at": F.col("turn"), "depth": F.col("waits_for").isNotNull().cast("int")}), "calls")
    before, waiting = None, places.where("waits_for IS NOT NULL").count()
    while waiting and waiting != before:
        # An identifier that no call has ends a chain and adds nothing to its length.
        further = places.select("conv_id", F.col("call_id").alias("waits_for"), F.col("waits_for").alias("_next"),
                                F.col("at").alias("_at"), F.col("depth").alias("_depth"))
        moved = places.join(further, ["conv_id", "waits_for"], "left")
        more = F.when(F.col("waits_for").isNull(), 0).otherwise(F.coalesce("_depth", F.lit(-1)))
        places = stage(moved.select("conv_id", "call_id", "turn", F.col("_next").alias("waits_for"),
                                    F.greatest("at", "_at").alias("at"), (F.col("depth") + more).alias("depth")), "calls")
        before, waiting = waiting, places.where("waits_for IS NOT NULL").count()
    stuck = F.col("waits_for").isNotNull()
    return places.select("conv_id", "call_id", F.when(stuck, F.col("turn")).otherwise(F.col("at")).alias("at"),
                         F.when(stuck, 0).otherwise(F.col("depth")).alias("depth"), stuck.alias("stuck"))


def chat_lines(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link, order, check and serialise messages.

    ``messages`` has ``conv_id, turn, role, text, call_id, tool, arguments``.  A
    message with role ``tool`` is the result of ``call_id``; any other message
    with a ``call_id`` makes that call.  ``tools`` maps each tool's name to the
    schema of its arguments.  An optional column ``waits_for`` names another call
    of the conversation whose result this call needs.

    Returns ``conv_id, turn, depth, step, role, call_id, problem, line``.  A call
    takes the latest turn of all that it waits for, if that is later than its own, and
    ``depth`` counts them.  Calls that wait for each other in a circle keep their
    turns and have that problem.  A result takes the place of its call and a step
    above 0; one without a call keeps its own turn.  If a call is repeated, its
    results follow the first one; repeated results all follow their call.
    """
    ship_package(messages.sparkSession)
    key = ["conv_id", "call_id"]
    is_result, has_call = F.col("role").eqNullSafe("tool"), F.col("call_id").isNotNull()
    chained = "waits_for" in messages.columns
    waits_for = F.col("waits_for") if chained else F.lit(None).cast("string").alias("waits_for")
    base = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", waits_for)
    results, calls = base.where(is_result & has_call).drop("waits_for"), base.where(~is_result & has_call)
    # One row per identifier, combined before the shuffle, so a repeated one can't gather its rows in one task.
    first = calls.groupBy(*key).agg(F.min(F.struct("turn", "waits_for")).alias("_first")).select(*key, "_first.*")
    unchained = first.select(*key, F.col("turn").alias("at"), F.lit(0).alias("depth"), F.lit(False).alias("stuck"))
    places = _places(first) if chained else unchained
    answered = results.groupBy(*key).agg(F.lit(True).alias("linked"))
    placed = (results.join(places.withColumn("linked", F.lit(True)), key, "left")
              .withColumns({"step": F.when(F.col("linked"), 1).otherwise(2), "turn": F.coalesce("at", "turn")}))
    asked = calls.drop("waits_for").join(answered, key, "left").withColumn("step", F.lit(0))
    if chained:
        asked = asked.join(places, key, "left").withColumn("turn", F.greatest("turn", "at"))
    rest = base.where(~has_call).drop("waits_for").withColumns({"linked": F.lit(False), "step": F.lit(0)})
    # The texts only settle the order of repeated calls, of repeated results and of messages in one turn.
    rows = (rest.unionByName(asked, True).unionByName(placed, True).drop("at")
            .withColumns({"depth": F.coalesce("depth", F.lit(0)), "stuck": F.coalesce("stuck", F.lit(False))})
            .orderBy("conv_id", "turn", "depth", "call_id", "step", "role", "text", "tool", "arguments"))

    def run(batch: pa.Array) -> pa.Array:
        lines = [_line(row.as_py(), tools) for row in batch]
        return pa.array([{"line": a, "problem": b} for a, b in lines],
                        pa.struct([("line", pa.string()), ("problem", pa.string())]))

    fields = F.struct("role", "text", "call_id", "tool", "arguments", "linked", "stuck")
    return rows.withColumn("_out", F.arrow_udf(run, "struct<line: string, problem: string>")(fields)).select(
        "conv_id", "turn", "depth", "step", "role", "call_id", F.col("_out.problem").alias("problem"),
        F.col("_out.line").alias("line"))
