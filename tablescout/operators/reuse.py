"""Serve requests from answers that were already given to the same question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.text import UNICODE_SPACE, collapse_spaces, strip


def question_key(messages: Column) -> Column:
    """A hash that is equal for message lists that differ in case and spacing only."""
    plain = F.transform(messages, lambda m: F.struct(
        m["role"].alias("role"),
        strip(collapse_spaces(F.lower(m["content"])), UNICODE_SPACE).alias("content")))
    return F.sha2(F.to_json(plain), 256)  # the JSON text leaves out null contents, but not empty ones


def reuse_answers(messages: DataFrame, received: DataFrame, answers: DataFrame) -> DataFrame:
    """``request_id, source_id, response``: for each request, the first answer that another request got
    to the same messages, if it existed before this request came in; else nulls.

    ``messages`` has ``request_id, messages``, ``received`` has ``request_id, received_at``, and
    ``answers`` has ``request_id, response, replied_at`` for successful requests only. Of each question
    only the two first answers are kept, as a request may not be its own source.
    """
    asked = (messages.select("request_id", question_key(F.col("messages")).alias("question"))
             .join(received.select("request_id", "received_at"), "request_id"))
    place = F.row_number().over(Window.partitionBy("question").orderBy("replied_at", "request_id"))
    first = (asked.select("request_id", "question").join(answers, "request_id")
             .withColumn("place", place).where("place <= 2")
             .groupBy("question").agg(F.array_sort(F.collect_list(F.struct(
                 "place", "replied_at", F.col("request_id").alias("source_id"), "response")))
                 .alias("first")))
    other = F.try_element_at(F.filter("first", lambda a: a["source_id"] != F.col("request_id")),
                             F.lit(1))
    return (asked.join(first, "question", "left")
            .select("request_id", F.when(other["replied_at"] < F.col("received_at"), other).alias("a"))
            .select("request_id", "a.source_id", "a.response"))
