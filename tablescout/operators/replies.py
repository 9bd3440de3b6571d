"""Model replies as the chat page shows them: rendered HTML, code blocks, escaped input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.functions.text import (clean_code, code_blocks, escape_angle_brackets,
                                       render_markdown)


def rendered_replies(replies: DataFrame) -> DataFrame:
    """HTML of every non-NULL reply (fences, inline code, bold, line breaks; not escaped)."""
    return (replies.where(F.col("reply").isNotNull())
            .select("request_id", "attempt", render_markdown(F.col("reply")).alias("html")))


def reply_code_blocks(replies: DataFrame) -> DataFrame:
    """One row per fenced block of every reply, with its trimmed code."""
    return (replies.where(F.col("reply").isNotNull())
            .select("request_id", "attempt",
                    F.posexplode(code_blocks(F.col("reply"))).alias("pos", "block"))
            .select("request_id", "attempt", (F.col("pos") + 1).cast("int").alias("block_no"),
                    clean_code(F.col("block")).alias("code")))


def escaped_user_messages(messages: DataFrame) -> DataFrame:
    """User messages with angle brackets escaped for display."""
    return (messages.where(F.col("role") == "user")
            .select("conv_id", "turn", escape_angle_brackets(F.col("content")).alias("html")))
