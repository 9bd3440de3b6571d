"""Decode chat request bodies with Spark's VARIANT type, keeping JSON types visible.

A body is usable when it is a JSON object whose ``history`` (if present) is an array and
whose ``message`` (if present) is a string. History elements keep ``role`` and ``content``
only when they are strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HISTORY_TYPE = "array<struct<role:string,content:string>>"


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Let JSON objects repeat a key (the last one counts) in expressions that are put into a
    DataFrame meanwhile. The session's own setting is restored afterwards."""
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def decode_body(body: Column) -> Column:
    """Struct ``(parse_status, message, history)`` for a request body text.

    ``parse_status`` is ``malformed`` (not a JSON object, or a history that is not an array),
    ``bad_message`` (a message that is not a string, null included) or ``ok``. Text after the
    object makes a body malformed.
    """
    # The parser stops after one value, and a body may close whatever stands around it. So the
    # body is parsed as the first of two elements, and the second is a number it cannot know.
    mark = F.xxhash64(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = lambda pair: F.when(
        F.try_variant_get(pair, "$[1]", "bigint") == mark, F.variant_get(pair, "$[0]", "variant"))
    return _once(pair, lambda pair: _once(whole(pair), _fields))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once instead of at each place that uses it."""
    return F.transform(F.array(value), use)[0]


def _fields(request: Column) -> Column:
    """What :func:`decode_body` returns for a parsed body, null if it could not be parsed."""
    is_object = F.coalesce(F.schema_of_variant(request).startswith("OBJECT"), F.lit(False))
    fields = F.struct(F.variant_get(request, "$.message", "variant").alias("message"),
                      F.variant_get(request, "$.history", "variant").alias("history"))
    kind = lambda value: F.schema_of_variant(value)

    def text_field(entry: Column, name: str) -> Column:
        value = F.variant_get(entry, f"$.{name}", "variant")
        return F.when(kind(value) == "STRING", F.variant_get(value, "$", "string"))

    def decoded(found: Column) -> Column:
        message, history = found["message"], found["history"]
        status = (F.when(~is_object | ~(history.isNull() | kind(history).startswith("ARRAY")),
                         "malformed")
                  .when(message.isNotNull() & (kind(message) != "STRING"), "bad_message")
                  .otherwise("ok"))
        entries = F.transform(F.variant_get(history, "$", "array<variant>"), lambda entry: F.struct(
            text_field(entry, "role").alias("role"), text_field(entry, "content").alias("content")))
        return _once(status, lambda status: F.struct(
            status.alias("parse_status"),
            F.when(status == "ok", F.coalesce(F.variant_get(message, "$", "string"), F.lit("")))
            .alias("message"),
            F.when(status == "ok", F.coalesce(entries, F.array().cast(HISTORY_TYPE)))
            .alias("history")))

    return _once(F.when(is_object, fields).otherwise(F.lit(None)), decoded)
