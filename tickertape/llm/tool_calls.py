"""Tool calls of conversations linked with their results, ordered, checked and serialised."""

from __future__ import annotations

import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import record, stored

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}


def faults(value: Any, schema: dict, at: str = "$") -> list[str]:
    """Where a value breaks a JSON schema: type, enum, minimum, maximum, properties, required, additionalProperties, items."""
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at}: not of type {kind}"]
    found = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if not schema.get("minimum", value) <= value <= schema.get("maximum", value):
            found.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            found += [f"{at}.{k}: unknown" for k in sorted(value) if k not in known]
        found += [f for k in sorted(value) if k in known for f in faults(value[k], known[k], f"{at}.{k}")]
    if isinstance(value, list) and "items" in schema:
        found += [f for i, item in enumerate(value) for f in faults(item, schema["items"], f"{at}[{i}]")]
    return found


def canonical_json(value: Any) -> str:
    """JSON with sorted keys, no white space, and whole numbers without a fraction."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def parse(text: str | None) -> Any:
    def number(digits: str) -> int | float:
        value = float(digits)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    def reject(name: str) -> None:
        raise ValueError(f"{name} is no JSON number")

    return json.loads(text or "", parse_float=number, parse_constant=reject)


def checker(schemas: dict[str, dict]):
    kind = record(arguments=T.StringType(), errors=T.ArrayType(T.StringType()))

    def check(name: str | None, arguments: str | None) -> tuple[str | None, list[str]]:
        try:
            value = parse(arguments)
            text = canonical_json(value)
        except (ValueError, RecursionError):
            return None, ["$: not JSON"]
        return text, faults(value, schemas[name]) if name in schemas else ["unknown tool"]

    return F.pandas_udf(lambda names, arguments: pd.DataFrame([check(*row) for row in zip(names, arguments)], columns=kind.names), kind)


def depths(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, depth: calls to be made before each one; NULL in a circle.

    Each call waits for at most one other, so the links are followed with steps that double.
    A chain of n calls takes about log2(n) rounds, wherever its rows are.
    """
    known = calls.select(F.col("conv_id").alias("c"), F.col("call_id").alias("up"))
    links = calls.select("conv_id", "call_id", "after").join(known, (F.col("conv_id") == F.col("c")) & (F.col("after") == F.col("up")), "left")
    links = stored(links.select("conv_id", "call_id", "up", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("depth")), "call-links")
    for _ in range(max(1, links.count()).bit_length() + 1):
        if links.filter("up IS NOT NULL").isEmpty():
            break
        above = links.select(F.col("conv_id").alias("c"), F.col("call_id").alias("u"), F.col("up").alias("next"), F.col("depth").alias("more"))
        links = stored(links.join(above, (F.col("conv_id") == F.col("c")) & (F.col("up") == F.col("u")), "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-links")
    return links.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: conv_id, depth, turn, call_id, name, linked, errors, message.

    calls    conv_id, turn, call_id, name, arguments (JSON), after (a call it waits for, or NULL)
    results  conv_id, turn, call_id, content
    schemas  a JSON schema of the arguments for each tool's name

    Sorted by depth, turn and call_id, a conversation's calls come after those they wait for. An
    unknown ``after`` is ignored. Calls in a circle have no depth and an error. message is the
    call with its result as canonical JSON; arguments that are not JSON are null in it.

    A call_id that a conversation repeats is its first call, and the first result answers it;
    ties go to the smaller content. Results without a call, and rows without a conv_id or
    call_id, link with nothing and are left out. Other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    first = lambda df, *columns: df.dropna(subset=key).groupBy(*key).agg(F.min(F.struct(*columns)).alias("r")).select(*key, "r.*")
    calls = stored(first(calls, "turn", "name", "arguments", "after"), "calls")
    results = first(results, "turn", "content").select(*key, "content", F.lit(True).alias("answered"))
    linked = calls.join(results, key, "left").join(depths(calls), key).withColumn("checked", checker(schemas)("name", "arguments"))
    errors = F.concat("checked.errors", F.when(F.col("depth").isNull(), F.array(F.lit("circular"))).otherwise(F.array().cast("array<string>")))
    message = F.pandas_udf(lambda call_id, name, arguments, content: pd.Series(
        [canonical_json({"arguments": None if a is None else json.loads(a), "id": i, "name": n, "result": c}) for i, n, a, c in zip(call_id, name, arguments, content)]), T.StringType())
    return linked.select("conv_id", "depth", "turn", "call_id", "name", F.coalesce("answered", F.lit(False)).alias("linked"), errors.alias("errors"),
                         message("call_id", "name", "checked.arguments", "content").alias("message"))
