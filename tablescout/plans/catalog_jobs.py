"""Jobs over the data dictionary: inventories, name rules, the extract and its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescout.operators import catalog, documents
from tablescout.plans import settings as S
from tablescout.sources.tables import Dictionary, read_table


def scoped_extract(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """The catalog extract with this installation's owners and scratch-table rule; unsorted
    unless ``ordered``, since most consumers regroup it anyway."""
    return catalog.catalog_extract(Dictionary.from_folder(spark, data_dir), S.EXTRACT_OWNERS,
                                   S.TEMP_OWNER, S.TEMP_PATTERN, ordered=ordered)


def owner_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed owner: distinct tables and column rows of objects that are tables."""
    return catalog.owner_inventory(read_table(spark, data_dir, "cat_columns"),
                                   read_table(spark, data_dir, "cat_tables"), S.INVENTORY_OWNERS)


def list_owner_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fields of the report owner's tables, scratch tables excluded by name."""
    return catalog.list_tables(read_table(spark, data_dir, "cat_tables"), S.REPORT_OWNER,
                               S.TEMP_PATTERN)


def classify_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table with the label of the first name rule it matches."""
    return catalog.classify_tables(read_table(spark, data_dir, "cat_tables"),
                                   S.CATEGORY_RULES, S.DEFAULT_CATEGORY)


def table_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report owner's tables per name category, largest first."""
    return catalog.table_category_counts(read_table(spark, data_dir, "cat_tables"),
                                         S.REPORT_OWNER, S.CATEGORY_RULES, S.DEFAULT_CATEGORY)


def catalog_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted row per column of a populated, in-scope table, with both comments."""
    return scoped_extract(spark, data_dir, ordered=True)


def populated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables whose row-count statistic is positive."""
    return catalog.populated_tables(read_table(spark, data_dir, "cat_tables"))


def excluded_temp_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, scratch-named tables and their columns, and whether the extract drops them."""
    return catalog.excluded_temp_tables(read_table(spark, data_dir, "cat_tables"),
                                        read_table(spark, data_dir, "cat_columns"),
                                        S.TEMP_PATTERN, S.TEMP_OWNER)


def columns_without_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects with columns but no table row, which the extract's inner join drops."""
    return catalog.columns_without_table(read_table(spark, data_dir, "cat_columns"),
                                         read_table(spark, data_dir, "cat_tables"),
                                         read_table(spark, data_dir, "cat_table_comments"))


def suggest_column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A comment for each uncommented column of the extract, from columns of the same name."""
    return catalog.suggest_column_comments(scoped_extract(spark, data_dir),
                                           read_table(spark, data_dir, "cat_column_comments"))


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: tables and columns, and how many of each carry a comment."""
    return catalog.comment_coverage(Dictionary.from_folder(spark, data_dir))


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and data type: columns and tables, among objects that are tables."""
    return catalog.column_type_profile(read_table(spark, data_dir, "cat_columns"),
                                       read_table(spark, data_dir, "cat_tables"))


def widest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-scope tables with the most columns."""
    return catalog.widest_tables(scoped_extract(spark, data_dir), S.TOP_REPORT_ROWS)


def shared_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table names that exist under more than one owner."""
    return catalog.shared_table_names(read_table(spark, data_dir, "cat_tables"))


def colliding_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables whose document id is also another table's id."""
    return catalog.colliding_document_ids(read_table(spark, data_dir, "cat_tables"))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader's counts for the extract: rows, owners, table names, documents."""
    return catalog.catalog_summary(scoped_extract(spark, data_dir))


def column_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted column rendered as its document line."""
    return documents.column_lines(scoped_extract(spark, data_dir))


def table_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document with metadata per extracted table."""
    return documents.table_documents(scoped_extract(spark, data_dir))


def long_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents longer than the embedding model's input window."""
    return documents.long_documents(table_documents(spark, data_dir), S.MODEL_MAX_TOKENS)


def identical_table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of extracted tables whose column lists render identically."""
    return documents.identical_table_definitions(table_documents(spark, data_dir))


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashing embedding of every table document."""
    return documents.embed_documents(table_documents(spark, data_dir))
