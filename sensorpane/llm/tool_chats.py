"""Conversations with tool calls as ordered lines of canonical JSON.

Calls meet their results by identifier.  A call may use the results of other
calls; it is placed after those results, and every result after its call.  Arguments
are validated against the tool's JSON schema.  Each message stays a row of its
own, so a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorpane.storage import run_folder

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": int,
}


#: Schema keywords that ``violations`` checks, and those that need no check.
_CHECKED = {"type", "enum", "required", "properties", "additionalProperties", "items"}
_REMARKS = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly"}


def unchecked_keywords(schema: dict, path: str = "$") -> list[str]:
    """Where a schema uses keywords that ``violations`` would pass over."""
    if not isinstance(schema, dict):
        return [path]
    found = [f"{path}: {name}" for name in schema if name not in _CHECKED | _REMARKS]
    if not isinstance(schema.get("additionalProperties", True), bool):
        found.append(f"{path}: additionalProperties")
    parts = {f"{path}.{name}": part for name, part in schema.get("properties", {}).items()}
    parts |= {f"{path}[]": schema["items"]} if "items" in schema else {}
    return found + [text for place, part in parts.items() for text in unchecked_keywords(part, place)]


def _is_a(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def violations(value: object, schema: dict, path: str = "$") -> list[str]:
    """Where a JSON value breaks a schema of type (one or a list), enum,
    required, properties, additionalProperties (true or false) and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_a(value, kind) for kind in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    found = [] if "enum" not in schema or value in schema["enum"] else [f"{path}: not an allowed value"]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name, item in value.items():
            if name in known:
                found += violations(item, known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [text for k, item in enumerate(value) for text in violations(item, schema["items"], f"{path}[{k}]")]
    return found


def canonical(value: object) -> str:
    """JSON with sorted names and no optional white space."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parsed_arguments(text: str | None, schema: dict | None) -> tuple[object, list[str]]:
    """The arguments and what is wrong with them; null where they can't be read."""
    if schema is None:
        return None, ["unknown tool"]
    try:
        value = json.loads(text or "")
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None, ["arguments are not JSON"]
    return value, violations(value, schema)


def _ordered(calls: DataFrame) -> DataFrame:
    """Add place (the latest turn among a call and the results that it uses) and
    depth (length of the longest chain of calls that it uses).  ``answered`` is the
    turn of a call's result.  Calls that use themselves or an unknown call, directly
    or not, have null in both."""
    spark, folder = calls.sparkSession, run_folder(calls.sparkSession, "call_order")
    key = ["conv_id", "call_id"]
    calls = calls.select(*key, "turn", "answered", F.array_distinct(F.coalesce("uses", F.array().cast("array<string>"))).alias("uses"))
    calls.where(F.size("uses") == 0).select(
        *key, F.col("turn").alias("place"), F.greatest("turn", "answered").alias("done"), F.lit(0).alias("depth")
    ).write.parquet(f"{folder}/placed/round=0")
    calls.where(F.size("uses") > 0).write.parquet(f"{folder}/waiting")
    waiting, number = spark.read.parquet(f"{folder}/waiting"), 0
    schema = f"conv_id {dict(calls.dtypes)['conv_id']}, call_id string, place long, done long, depth int, round int"
    while True:
        placed = spark.read.schema(schema).parquet(f"{folder}/placed")
        if waiting.isEmpty() or (number and placed.where(F.col("round") == number).isEmpty()):
            return placed.drop("round", "done")
        number += 1
        open_calls = waiting.join(placed, key, "left_anti")
        used = open_calls.select(*key, "turn", "answered", F.size("uses").alias("wanted"), F.explode("uses").alias("used_id"))
        known = placed.select("conv_id", F.col("call_id").alias("used_id"), "done", "depth")
        ready = used.join(known, ["conv_id", "used_id"]).groupBy(*key, "turn", "answered", "wanted").agg(
            F.count("*").alias("met"), F.max("done").alias("last"), F.max("depth").alias("deepest")
        )
        ready.where("met = wanted").select(
            *key,
            F.greatest("turn", "last").alias("place"),
            F.greatest("turn", "last", "answered").alias("done"),
            (F.col("deepest") + 1).alias("depth"),
        ).write.parquet(f"{folder}/placed/round={number}")


def format_tool_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link, order and serialise ``messages``.

    ``messages`` has conv_id, turn (long), role, text, call_id, name, arguments
    (JSON text) and uses (array of call identifiers).  A row with a name is a
    tool call, another row with a call_id is a result, the rest are plain
    messages.  Returns one row per message with conv_id, place, depth, call_id
    and part, whose order is the order of the conversation, status and line.

    status is ``ok``, ``invalid arguments``, ``no result`` (a call that nobody
    answered), ``no call`` (a result that nobody asked for), ``no order`` (a
    call in a circle or using an unknown call), ``no identifier`` (a call without
    call_id, which nothing can answer or use), or ``repeated`` (a later call or
    result with the same identifier, or the same row again).  Rows with a null turn
    or conversation stay, and sort first.

    Arguments are checked by the keywords type, enum, required, properties,
    additionalProperties (true or false) and items; a schema with others is refused.
    """
    if unchecked := [f"{name} {text}" for name, schema in schemas.items() for text in unchecked_keywords(schema)]:
        raise ValueError(f"schema keywords that are not checked: {', '.join(unchecked)}")
    kind = F.when(F.col("name").isNotNull(), "call").when(F.col("call_id").isNotNull(), "result").otherwise("message")
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", "call_id", "name", "arguments", "uses", kind.alias("kind"))
    key = ["conv_id", "call_id"]
    same = rows.where("call_id IS NOT NULL").groupBy(*rows.columns).count()
    linked = same.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count").cast("int")))).withColumn("mark", F.struct("turn", F.xxhash64("text", "name", "arguments").alias("hash")))
    first = linked.groupBy(*key).agg(
        F.min(F.when(F.col("kind") == "call", F.col("mark"))).alias("call"), F.min(F.when(F.col("kind") == "result", F.col("mark"))).alias("result")
    )
    linked = linked.join(first, key, "left").withColumn("repeated", F.coalesce(F.col("mark") != F.when(F.col("kind") == "call", F.col("call")).otherwise(F.col("result")), F.lit(False)) | (F.col("copy") > 1))
    calls = linked.where("kind = 'call' AND NOT repeated").withColumn("answered", F.col("result.turn")).dropDuplicates(key)
    linked = linked.join(_ordered(calls), key, "left")
    status = (
        F.when(F.col("repeated"), "repeated")
        .when(F.col("call").isNull(), "no call")
        .when(F.col("place").isNull(), "no order")
        .when(F.col("result").isNull(), "no result")
        .otherwise("ok")
    )
    place = F.greatest("place", F.when(F.col("kind") == "result", F.col("turn")).otherwise(F.col("place")))
    columns = ["conv_id", "kind", "role", "text", "call_id", "name", "arguments"]
    linked = linked.select(*columns, F.coalesce(F.when(F.col("kind") == "call", F.col("place")).otherwise(place), "turn").alias("place"), F.coalesce("depth", F.lit(0)).alias("depth"), status.alias("status"))
    alone = F.when(F.col("kind") == "call", "no identifier").otherwise("ok").alias("status")
    plain = rows.where("call_id IS NULL").select(*columns, F.col("turn").alias("place"), F.lit(0).alias("depth"), alone)

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status, text = [], []
            for row in batch.select(["kind", "role", "text", "call_id", "name", "arguments", "status"]).to_pylist():
                state, line = row["status"], {"role": row["role"]}
                if row["kind"] == "call":
                    value, wrong = parsed_arguments(row["arguments"], schemas.get(row["name"]))
                    line |= {"call": row["call_id"], "name": row["name"], "arguments": value}
                    if wrong:
                        line["errors"] = wrong
                        state = "invalid arguments" if state == "ok" else state
                else:
                    line |= {"content": row["text"]} | ({"call": row["call_id"]} if row["kind"] == "result" else {})
                status.append(state)
                text.append(canonical(line))
            part = pa.array([int(k == "result") for k in batch.column("kind").to_pylist()], pa.int32())
            columns = [batch.column(k) for k in ("conv_id", "place", "depth", "call_id")] + [part, pa.array(status, pa.string()), pa.array(text, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "depth", "call_id", "part", "status", "line"])

    conv = dict(rows.dtypes)["conv_id"]
    return linked.unionByName(plain).mapInArrow(lines, f"conv_id {conv}, place long, depth int, call_id string, part int, status string, line string")
