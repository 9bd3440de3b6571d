"""Turn catalog rows into one searchable text document per table, and profile the documents.

A document lists a table's schema, name, optional description and one line per column; its
metadata (owner, table, description, column count) are top-level columns so that they can
be pruned and filtered. Building documents is one aggregation keyed by (owner, table_name):
each column contributes a small struct, sorted inside the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.functions.hashing import hashing_vector
from tablescout.functions.text import (
    column_line,
    document_head,
    document_id,
    document_text,
    word_count,
)

LINE_FIELDS = ["column_name", "data_type", "data_length", "nullable", "column_comment"]


def as_text(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Cast ``fields`` to text and replace missing values by ``''``."""
    return df.select(*[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c in fields else F.col(c)
        for c in df.columns])


def column_lines(extract: DataFrame) -> DataFrame:
    """One rendered document line per extract row."""
    text = as_text(extract, LINE_FIELDS + ["owner", "table_name"])
    return text.select(
        "owner", "table_name", "column_name", "column_id",
        column_line(*[F.col(c) for c in LINE_FIELDS]).alias("line"))


def _grouped_lines(rows: DataFrame, order: Sequence[Column], description_col: str) -> DataFrame:
    """Each table's lines and descriptions as ``items`` in document order, and their number."""
    lined = rows.select(
        "owner", "table_name",
        F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)],
                 column_line(*[F.col(c) for c in LINE_FIELDS]).alias("line"),
                 F.col(description_col).alias("description")).alias("item"))
    return lined.groupBy("owner", "table_name").agg(
        F.array_sort(F.collect_list("item")).alias("items"),
        F.count(F.lit(1)).alias("column_count"))


def build_documents(rows: DataFrame, order: Sequence[Column],
                    description_col: str = "table_comment") -> DataFrame:
    """One document per (owner, table_name) from rows with text fields (no NULLs).

    ``order`` gives the line order inside a table; the description is the first row's
    ``description_col`` in that order, and ``column_count`` counts rows, repeats included.
    """
    grouped = _grouped_lines(rows, order, description_col)
    first = F.element_at(F.col("items"), 1)
    return grouped.select(
        document_id(F.col("owner"), F.col("table_name")).alias("id"),
        document_text(F.col("owner"), F.col("table_name"), first["description"],
                      F.transform("items", lambda x: x["line"])).alias("document"),
        "owner", "table_name",
        first["description"].alias("description"),
        "column_count")


def _extract_text(extract: DataFrame) -> tuple[DataFrame, list[Column]]:
    """A catalog extract as text, and the order of its lines: by position (NULL last), then name."""
    text = as_text(extract, LINE_FIELDS + ["owner", "table_name", "table_comment"])
    return text, [F.col("column_id").isNull(), F.col("column_id"), F.col("column_name")]


def table_documents(extract: DataFrame) -> DataFrame:
    """Documents of a catalog extract: lines by column position (NULL last), then name."""
    return build_documents(*_extract_text(extract))


def document_parts(extract: DataFrame, max_words: int) -> DataFrame:
    """The documents of a catalog extract in parts of at most ``max_words`` words: ``id, part, text``.

    Every part begins with the document's head (schema and table name), whose words are not counted.
    The first goes on with the description; lines are never cut, so one that is longer than
    ``max_words`` makes a part of its own. Parts are numbered from 1.
    """
    grouped = _grouped_lines(*_extract_text(extract), "table_comment")
    head, introduction = document_head(F.col("owner"), F.col("table_name"),
                                       F.element_at("items", 1)["description"])
    pieces = grouped.select(
        document_id(F.col("owner"), F.col("table_name")).alias("id"), head.alias("head"),
        F.concat(F.array(introduction), F.transform("items", lambda x: x["line"])).alias("pieces"))
    counted = pieces.withColumn("words", F.transform("pieces", word_count))

    def place(done: Column, words: Column) -> Column:
        """Put a piece into the current part, or into the next one if this one would be too long."""
        opens = (done["filled"] > 0) & (done["filled"] + words > max_words)
        part = done["part"] + F.when(opens, 1).otherwise(0)
        return F.struct(part.alias("part"),
                        (F.when(opens, 0).otherwise(done["filled"]) + words).alias("filled"),
                        F.array_append(done["parts"], part).alias("parts"))

    start = F.struct(F.lit(1).alias("part"), F.lit(0).alias("filled"),
                     F.array().cast("array<int>").alias("parts"))
    placed = counted.withColumn("parts", F.aggregate("words", start, place)["parts"])
    return (placed.withColumn("part", F.explode(F.array_distinct("parts")))
            .select("id", "part", F.concat_ws("\n", "head", F.array_join(F.slice(
                "pieces", F.array_position("parts", F.col("part")).cast("int"),
                F.size(F.filter("parts", lambda p: p == F.col("part")))), "\n")).alias("text")))


def embed_documents(documents: DataFrame, key: str = "id", text_col: str = "document") -> DataFrame:
    """``key, embedding`` with the hashing embedder over each document's text."""
    return documents.select(key, hashing_vector(F.col(text_col)).alias("embedding"))


def with_embedding(documents: DataFrame, text_col: str = "document") -> DataFrame:
    """The documents with an added hashing ``embedding`` column."""
    return documents.withColumn("embedding", hashing_vector(F.col(text_col)))


def long_documents(documents: DataFrame, max_tokens: int = 256) -> DataFrame:
    """Documents with more words than a model's input window, whose tails cannot count."""
    return (documents.select("id", word_count(F.col("document")).cast("bigint").alias("tokens"),
                             "column_count")
            .where(F.col("tokens") > max_tokens))


def identical_table_definitions(documents: DataFrame) -> DataFrame:
    """Documents whose column lists render identically, grouped, with the group's first id."""
    marker = "\nColumns:\n"
    start = F.instr(F.col("document"), marker) + F.lit(len(marker))
    body = F.col("document").substr(start, F.length("document"))
    keyed = documents.select("id", body.alias("body"))
    groups = (keyed.groupBy("body")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("first_id"))
              .where(F.col("group_size") >= 2))
    return keyed.join(groups, "body").select("id", "group_size", "first_id")
