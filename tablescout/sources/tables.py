"""Read the Parquet tables a job works on.

Every table lives in a folder as ``<name>.parquet``. Readers return lazy DataFrames, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DICTIONARY_TABLES = ("cat_tables", "cat_columns", "cat_table_comments", "cat_column_comments")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Dictionary:
    """The four dictionary relations: tables, columns, table comments, column comments.

    Columns of tables and views are keyed by (owner, table_name[, column_name]). Any source
    Spark can read works: pass DataFrames from Parquet, a catalog table or a JDBC reader.
    """

    def __init__(self, tables: DataFrame, columns: DataFrame, table_comments: DataFrame,
                 column_comments: DataFrame):
        self.tables = tables
        self.columns = columns
        self.table_comments = table_comments
        self.column_comments = column_comments

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Dictionary":
        """Read ``cat_tables``, ``cat_columns``, ``cat_table_comments`` and
        ``cat_column_comments`` from a folder of Parquet tables."""
        return cls(*(read_table(spark, data_dir, name) for name in DICTIONARY_TABLES))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream. The table may be one file or a folder of
    part files, to which new ones may be added. The schema is taken from the table as it is now.
    """
    table = read_table(spark, data_dir, name)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    file = table.select("_metadata.file_name").first()
    folder = data_dir.rstrip("/")
    if file and file[0] == f"{name}.parquet":  # a stream reads folders, so filter this one's
        return reader.option("pathGlobFilter", file[0]).parquet(folder)
    return reader.parquet(f"{folder}/{name}.parquet")
