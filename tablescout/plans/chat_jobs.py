"""Jobs over the chat service's traffic: requests, transcripts and model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.functions.hashing import hashing_vector
from tablescout.operators import conversations, replies, requests, responses
from tablescout.plans import settings as S
from tablescout.sources.tables import read_table


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's first delivery decoded into message and history, with a status."""
    return requests.parse_requests(read_table(spark, data_dir, "chat_requests"))


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's stripped question, whether it is valid, and why not."""
    return requests.validate_questions(parse_requests(spark, data_dir))


def model_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message list each valid request sends to the model."""
    parsed = parse_requests(spark, data_dir)
    return requests.model_messages(requests.validate_questions(parsed), parsed)


def frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most asked questions after normalising case and spacing."""
    return requests.frequent_questions(validate_questions(spark, data_dir), S.TOP_REPORT_ROWS)


def embed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashing embedding of every valid question."""
    return (validate_questions(spark, data_dir).where("valid")
            .select("request_id", hashing_vector(F.col("message")).alias("embedding")))


def _distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversations.distinct_messages(read_table(spark, data_dir, "chat_messages"))


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transcript log with repeated deliveries collapsed."""
    return _distinct_messages(spark, data_dir)


def dialog_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcript messages whose role the model accepts."""
    return conversations.dialog_messages(_distinct_messages(spark, data_dir))


def conversation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's segment number: chat clears at or before it."""
    return (conversations.conversation_segments(_distinct_messages(spark, data_dir))
            .select("conv_id", "turn", "segment"))


def history_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user message, the recent messages the chat page sent with it."""
    segmented = conversations.conversation_segments(_distinct_messages(spark, data_dir))
    return conversations.history_windows(segmented, S.HISTORY_MESSAGES)


def long_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations longer than the history window."""
    return conversations.long_conversations(_distinct_messages(spark, data_dir),
                                            S.HISTORY_MESSAGES)


def escaped_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' messages with angle brackets escaped for display."""
    return replies.escaped_user_messages(_distinct_messages(spark, data_dir))


def rendered_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model reply rendered to the chat page's HTML."""
    return replies.rendered_replies(read_table(spark, data_dir, "model_replies"))


def reply_code_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every fenced block of every model reply."""
    return replies.reply_code_blocks(read_table(spark, data_dir, "model_replies"))


def reply_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request sent to the model: attempts and final outcome."""
    return responses.reply_attempt_summary(read_table(spark, data_dir, "model_replies"))
