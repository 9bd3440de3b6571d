"""Small document tables that the operators' tests share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple], source: str = "web") -> DataFrame:
    """A documents table from (doc_id, text) or (doc_id, text, source) rows."""
    full = [(row[0], row[1], "en", row[2] if len(row) > 2 else source, len(row[1] or ""))
            for row in rows]
    return spark.createDataFrame(full, SCHEMA)


#: Null and empty texts, only white space, non-ASCII text, a repeated row, a repeated id, a null id.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "été déjà vu 日本語 🙂 ok"), (4, "été déjà vu 日本語 🙂 ok"),
       (5, "one two three four five six"), (5, "another text under the same id"),
       (None, "a text without an id"), (7, "one")]
