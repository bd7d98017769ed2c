"""Tool calls in conversations: linked to results, ordered, validated, written as canonical JSON.

Only DataFrame functions are used.  Arguments are parsed as variants, whose fields are kept in
the order of their names, so equal arguments always give equal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epizone.llm.runtime import stored, with_running_total

KEY = ["conv_id", "call_id"]
SCHEMA_TYPE = "struct<properties: map<string, struct<type: string>>, required: array<string>>"


def ordered_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: one more than the highest level among the calls it needs.

    ``calls`` has one row for each call, with ``needs``, the ids of calls in the same
    conversation whose results it uses.  Ids that no call has don't count.  Calls on a circle,
    or behind one, have no level.  Each pass settles one level and stores what is left.
    """
    ids = calls.select(*KEY)
    needs = calls.select(*KEY, F.explode("needs").alias("need")).distinct()
    waiting = stored(needs.join(
        ids.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_semi"),
        "waiting")
    level = 0
    ready = stored(ids.join(waiting, KEY, "left_anti").withColumn("level", F.lit(level)), "level")
    found = ready
    while not ready.isEmpty() and not waiting.isEmpty():
        level += 1
        left = stored(waiting.join(ready.select("conv_id", F.col("call_id").alias("need")),
                                   ["conv_id", "need"], "left_anti"), "waiting")
        ready = stored(waiting.select(*KEY).distinct().join(left, KEY, "left_anti")
                       .withColumn("level", F.lit(level)), "level")
        found, waiting = found.union(ready), left
    return found


def _json_type(value: Column) -> Column:
    """JSON Schema's name for a variant's type."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "BIGINT", "integer").when(kind == "VOID", "null")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
            .otherwise("number"))


def argument_errors(arguments: Column, schema: Column) -> Column:
    """What is wrong with arguments, a map of variants, under a tool's schema; sorted."""
    properties = F.coalesce(schema["properties"], F.expr("map()").cast(
        "map<string, struct<type: string>>"))
    missing = F.transform(
        F.array_except(F.coalesce(schema["required"], F.array().cast("array<string>")),
                       F.map_keys(arguments)), lambda k: F.concat(F.lit("missing: "), k))
    unknown = F.transform(F.array_except(F.map_keys(arguments), F.map_keys(properties)),
                          lambda k: F.concat(F.lit("unknown: "), k))

    def fits(entry: Column) -> Column:
        wanted, given = F.try_element_at(properties, entry["key"])["type"], _json_type(
            entry["value"])
        return wanted.isNull() | (wanted == given) | ((wanted == "number") & (given == "integer"))

    wrong = F.transform(F.filter(F.map_entries(arguments), lambda e: ~fits(e)),
                        lambda e: F.concat(F.lit("type: "), e["key"]))
    return F.when(schema.isNull(), F.array(F.lit("unknown tool"))).when(
        arguments.isNull(), F.array(F.lit("not an object"))).otherwise(
        F.array_sort(F.concat(missing, unknown, wrong)))


def linked_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call: ``conv_id, position, call_id, level, has_result, errors, record``.

    ``calls`` has ``conv_id, call_id, turn, name, arguments, needs``; ``results`` has ``conv_id,
    call_id, turn, content``; ``schemas`` has ``name, schema`` with JSON Schema text.  A repeated
    call, result or tool counts once, as its earliest turn or smallest text has it; rows
    without an id are left out, as nothing can refer to them.  ``position`` orders a
    conversation's calls so that each follows those it needs, from 0; calls on a circle come
    last and have no ``level``.  ``record`` is the call with its result in canonical JSON: names
    in order, no spaces; arguments that can't be read become null.
    """
    def once(rows: DataFrame, columns: list[str]) -> DataFrame:
        return rows.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()).groupBy(
            *KEY).agg(F.min(F.struct("turn", *columns)).alias("_row")).select(*KEY, "_row.*")

    own = stored(once(calls, ["name", "arguments", "needs"]), "calls")
    answers = once(results, ["content"]).drop("turn").withColumn("has_result", F.lit(True))
    tools = schemas.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.from_json(F.min("schema"), SCHEMA_TYPE).alias("_schema"))
    linked = (own.join(ordered_levels(own), KEY, "left").join(answers, KEY, "left")
              .join(tools, "name", "left")
              .withColumn("_parsed", F.try_parse_json("arguments")))
    fields = F.try_variant_get("_parsed", "$", "map<string, variant>")
    linked = linked.select(
        *KEY, "turn", "level", F.coalesce("has_result", F.lit(False)).alias("has_result"),
        argument_errors(fields, F.col("_schema")).alias("errors"),
        F.to_json(F.struct(F.col("_parsed").alias("arguments"), "call_id", "name",
                           F.col("content").alias("result")),
                  {"ignoreNullFields": "false"}).alias("record"))
    ordered = linked.withColumn("_last", F.coalesce("level", F.lit(2 ** 31 - 1))).withColumn(
        "_turn", F.coalesce("turn", F.lit(-1))).withColumn("_one", F.lit(1))
    return with_running_total(ordered, "_one", "position", ["_last", "_turn", "call_id"],
                              by="conv_id").select(
        "conv_id", "position", "call_id", "level", "has_result", "errors", "record")
