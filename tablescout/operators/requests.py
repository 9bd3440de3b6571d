"""Requests to the question-answering service: decode, validate, and build model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.requests import decode_body
from tablescout.functions.text import collapse_spaces, strip
from tablescout.operators.conversations import DIALOG_ROLES

EMPTY_MESSAGE = "Empty message"
MALFORMED_BODY = "Malformed request body"
BAD_MESSAGE = "Message must be a string"


def first_deliveries(requests: DataFrame, key: str = "request_id",
                     time_col: str = "received_at") -> DataFrame:
    """One row per request: its earliest delivery (retries are dropped)."""
    cols = [c for c in requests.columns if c != key]
    first = requests.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(time_col)).alias("row"))
    return first.select(key, *[F.col("row")[c].alias(c) for c in cols])


def parse_requests(requests: DataFrame) -> DataFrame:
    """``request_id, received_at, parse_status, message, history`` from raw bodies."""
    decoded = first_deliveries(requests).select(
        "request_id", "received_at", decode_body(F.col("body")).alias("d"))
    return decoded.select("request_id", "received_at", "d.parse_status", "d.message",
                          "d.history")


def validation(parse_status, message) -> list:
    """Columns ``message`` (stripped), ``valid`` and ``error`` for a decoded request."""
    ok = parse_status == "ok"
    stripped = F.when(ok, strip(message))
    return [
        stripped.alias("message"),
        (ok & (stripped != "")).alias("valid"),
        F.when(ok & (stripped == ""), F.lit(EMPTY_MESSAGE))
        .when(parse_status == "malformed", F.lit(MALFORMED_BODY))
        .when(parse_status == "bad_message", F.lit(BAD_MESSAGE))
        .alias("error"),
    ]


def validate_questions(parsed: DataFrame) -> DataFrame:
    """Strip each message and mark it valid, or give the reason it is rejected."""
    return parsed.select("request_id", *validation(F.col("parse_status"), F.col("message")))


def model_messages(valid: DataFrame, parsed: DataFrame) -> DataFrame:
    """The message list for the model: history entries with an allowed role, in order, then
    the current question unless the last kept entry already has its exact content."""
    joined = (valid.where("valid").select("request_id", "message")
              .join(parsed.select("request_id", "history"), "request_id"))
    kept = F.filter(F.coalesce(F.col("history"), F.array().cast(
        "array<struct<role:string,content:string>>")),
        lambda m: m["role"].isin(list(DIALOG_ROLES)))
    current = F.struct(F.lit("user").alias("role"), F.col("message").alias("content"))
    last = F.try_element_at(kept, F.lit(-1))
    messages = F.when((F.size(kept) == 0) | ~last["content"].eqNullSafe(F.col("message")),
                      F.array_append(kept, current)).otherwise(kept)
    return joined.select("request_id", messages.alias("messages"))


def normalized_question(message) -> F.Column:
    """Lower-case text with every whitespace run collapsed to one space."""
    return F.lower(collapse_spaces(message))


def frequent_questions(valid: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most asked questions after normalising case and spacing; a top-k report."""
    counts = (valid.where("valid")
              .select(normalized_question(F.col("message")).alias("question"))
              .groupBy("question").agg(F.count(F.lit(1)).alias("requests")))
    top = counts.orderBy(F.desc("requests"), "question").limit(n)
    w = Window.orderBy(F.desc("requests"), "question")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "question", "requests")
