"""Profile and extract the data dictionary.

Inputs are the four dictionary relations (see ``tablescout.sources.tables.Dictionary``). Owner
lists, name patterns and labels are arguments. Name patterns follow SQL LIKE: case-sensitive,
``%`` matches any run and ``_`` any one character, with no escape character.

All joins are equi-joins on the dictionary keys, so Spark chooses broadcast or sort-merge from
table sizes; aggregations combine map-side before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.text import UNICODE_SPACE, document_id, first_matching_label, strip
from tablescout.sources.tables import Dictionary

TABLE_KEY = ["owner", "table_name"]
COLUMN_KEY = ["owner", "table_name", "column_name"]

EXTRACT_FIELDS = ["owner", "table_name", "column_name", "data_type", "data_length",
                  "data_precision", "nullable", "column_id", "table_comment", "column_comment"]

# What a column's definition consists of, besides its name.
DEFINITION_FIELDS = ["data_type", "data_length", "data_precision", "nullable"]


def filter_owners(df: DataFrame, owners: Sequence[str]) -> DataFrame:
    """Keep rows whose owner is one of ``owners`` (exact match)."""
    return df.where(F.col("owner").isin(list(owners)))


def list_tables(tables: DataFrame, owner: str, exclude_like: str) -> DataFrame:
    """All fields of one owner's tables whose names are NOT LIKE ``exclude_like``."""
    return tables.where((F.col("owner") == owner) & ~F.col("table_name").like(exclude_like))


def populated_tables(tables: DataFrame) -> DataFrame:
    """Tables whose row-count statistic is positive; NULL (never analysed) and 0 are dropped."""
    return tables.where(F.col("num_rows") > 0)


def exclude_temp_tables(df: DataFrame, owner: str, pattern: str) -> DataFrame:
    """Drop rows of ``owner`` whose table name is LIKE ``pattern``; other owners keep theirs."""
    return df.where(~((F.col("owner") == owner) & F.col("table_name").like(pattern)))


def classify_tables(tables: DataFrame, rules: Sequence[tuple[str, str]], default: str) -> DataFrame:
    """Label each table by the first ``(pattern, label)`` rule its name is LIKE."""
    return tables.select(
        "owner", "table_name",
        first_matching_label(F.col("table_name"), rules, default).alias("table_category"))


def table_category_counts(tables: DataFrame, owner: str, rules: Sequence[tuple[str, str]],
                          default: str) -> DataFrame:
    """Number of one owner's tables per category, largest first, ties by category."""
    return (classify_tables(tables.where(F.col("owner") == owner), rules, default)
            .groupBy("table_category").agg(F.count(F.lit(1)).alias("table_count"))
            .orderBy(F.desc("table_count"), "table_category"))


def join_columns_tables(columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Columns of objects that are tables (inner join on owner and name), with ``num_rows``."""
    return columns.join(tables.select(*TABLE_KEY, "num_rows"), TABLE_KEY, "inner")


def join_table_comments(df: DataFrame, table_comments: DataFrame) -> DataFrame:
    """Add ``table_comment`` from a left join on owner and table name."""
    return df.join(table_comments.select(*TABLE_KEY, F.col("comments").alias("table_comment")),
                   TABLE_KEY, "left")


def join_column_comments(df: DataFrame, column_comments: DataFrame) -> DataFrame:
    """Add ``column_comment`` from a left join on owner, table and column name."""
    return df.join(
        column_comments.select(*COLUMN_KEY, F.col("comments").alias("column_comment")),
        COLUMN_KEY, "left")


def catalog_extract(dictionary: Dictionary, owners: Sequence[str], temp_owner: str,
                    temp_pattern: str, ordered: bool = True) -> DataFrame:
    """One row per column of a populated, in-scope table, with its table and column comments.

    Filters on owner and name are applied to both sides before the joins, so they reach the
    Parquet scans. The result is sorted by owner, table and column position (NULL last) unless
    ``ordered`` is false, which saves the range shuffle when the consumer regroups anyway.
    """
    def scope(df: DataFrame) -> DataFrame:
        return exclude_temp_tables(filter_owners(df, owners), temp_owner, temp_pattern)

    tables = scope(populated_tables(dictionary.tables))
    columns = scope(dictionary.columns)
    out = join_columns_tables(columns, tables)
    out = join_table_comments(out, scope(dictionary.table_comments))
    out = join_column_comments(out, scope(dictionary.column_comments))
    out = out.select(*EXTRACT_FIELDS)
    if ordered:
        out = out.orderBy("owner", "table_name", F.asc_nulls_last("column_id"))
    return out


def owner_inventory(columns: DataFrame, tables: DataFrame, owners: Sequence[str]) -> DataFrame:
    """Per listed owner: distinct tables and column rows of objects that are tables."""
    kept = join_columns_tables(filter_owners(columns, owners), filter_owners(tables, owners))
    return kept.groupBy("owner").agg(
        F.count_distinct("table_name").alias("table_count"),
        F.count(F.lit(1)).alias("total_columns"))


def column_type_profile(columns: DataFrame, tables: DataFrame) -> DataFrame:
    """Per owner and exact data type: column rows and distinct tables, among tables only."""
    kept = columns.join(tables.select(*TABLE_KEY), TABLE_KEY, "left_semi")
    return kept.groupBy("owner", "data_type").agg(
        F.count(F.lit(1)).alias("columns"),
        F.count_distinct("table_name").alias("tables"))


def excluded_temp_tables(tables: DataFrame, columns: DataFrame, pattern: str,
                         excluded_owner: str) -> DataFrame:
    """Per owner with tables named LIKE ``pattern``: how many, their column rows, and whether
    the extract drops them (only for ``excluded_owner``)."""
    temp = tables.where(F.col("table_name").like(pattern)).select(*TABLE_KEY)
    col_counts = (columns.where(F.col("table_name").like(pattern))
                  .groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("n")))
    return (temp.join(col_counts, TABLE_KEY, "left")
            .groupBy("owner")
            .agg(F.count(F.lit(1)).alias("temp_tables"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("temp_columns"))
            .withColumn("excluded", F.col("owner") == excluded_owner))


def columns_without_table(columns: DataFrame, tables: DataFrame,
                          table_comments: DataFrame) -> DataFrame:
    """Objects with columns but no table row (views, dropped tables), with their type."""
    orphans = (columns.join(tables.select(*TABLE_KEY), TABLE_KEY, "left_anti")
               .groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("column_count")))
    return orphans.join(
        table_comments.select(*TABLE_KEY, F.col("table_type").alias("object_type")),
        TABLE_KEY, "left")


def _has_text(col):
    return col.isNotNull() & (F.trim(col) != "")


def comment_coverage(dictionary: Dictionary) -> DataFrame:
    """Per owner of ``cat_tables``: tables, commented tables, their columns, commented columns.

    A comment counts when it is not NULL and not only spaces.
    """
    commented_tables = (dictionary.table_comments.where(_has_text(F.col("comments")))
                        .select(*TABLE_KEY).withColumn("t_flag", F.lit(1)))
    commented_columns = (dictionary.column_comments.where(_has_text(F.col("comments")))
                         .select(*COLUMN_KEY).withColumn("c_flag", F.lit(1)))
    per_table_columns = (
        dictionary.columns.select(*COLUMN_KEY)
        .join(commented_columns, COLUMN_KEY, "left")
        .groupBy(*TABLE_KEY)
        .agg(F.count(F.lit(1)).alias("n_cols"),
             F.count("c_flag").alias("n_commented")))
    per_table = (dictionary.tables.select(*TABLE_KEY)
                 .join(commented_tables, TABLE_KEY, "left")
                 .join(per_table_columns, TABLE_KEY, "left"))
    return per_table.groupBy("owner").agg(
        F.count(F.lit(1)).alias("tables"),
        F.count("t_flag").alias("commented_tables"),
        F.coalesce(F.sum("n_cols"), F.lit(0)).cast("bigint").alias("columns"),
        F.coalesce(F.sum("n_commented"), F.lit(0)).cast("bigint").alias("commented_columns"))


def shared_table_names(tables: DataFrame) -> DataFrame:
    """Table names found under two or more owners, with the sorted owner list."""
    return (tables.groupBy("table_name")
            .agg(F.array_sort(F.collect_set("owner")).alias("owners"))
            .withColumn("owner_count", F.size("owners").cast("bigint"))
            .where(F.col("owner_count") >= 2)
            .select("table_name", "owner_count", "owners"))


def colliding_document_ids(tables: DataFrame) -> DataFrame:
    """Tables whose ``OWNER.TABLE_NAME`` id is also the id of another (owner, table) pair.

    Names containing dots make such collisions; they would make a collection load fail.
    """
    pairs = tables.select(*TABLE_KEY).distinct().withColumn(
        "id", document_id(F.col("owner"), F.col("table_name")))
    w = Window.partitionBy("id")
    return (pairs.withColumn("id_members", F.count(F.lit(1)).over(w))
            .where(F.col("id_members") > 1)
            .select("id", "owner", "table_name", "id_members"))


def catalog_summary(extract: DataFrame) -> DataFrame:
    """Rows, distinct owners, distinct table names (regardless of owner) and documents."""
    return extract.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("owner").alias("owners"),
        F.count_distinct("table_name").alias("table_names"),
        F.count_distinct("owner", "table_name").alias("documents"))


def widest_tables(extract: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tables with the most extract rows, ties by id; a top-k report."""
    counts = (extract.groupBy("owner", "table_name").agg(F.count(F.lit(1)).alias("column_count"))
              .select(document_id(F.col("owner"), F.col("table_name")).alias("id"),
                      "column_count"))
    top = counts.orderBy(F.desc("column_count"), "id").limit(n)
    w = Window.orderBy(F.desc("column_count"), "id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "column_count")


def suggest_column_comments(extract: DataFrame, column_comments: DataFrame) -> DataFrame:
    """For each extracted column without a usable comment, the comment that most columns of the
    same name carry; ties go to the smallest text.

    Votes are counted for each name and text first, so a name that nearly every table has reaches
    the second count as its different texts only.
    """
    def usable(comment: Column) -> Column:
        text = strip(comment, UNICODE_SPACE)
        return F.when(~text.isin("", "N/A", "NULL"), text)

    votes = (column_comments.select("column_name", usable(F.col("comments")).alias("text"))
             .where("text is not null").groupBy("column_name", "text")
             .agg(F.count(F.lit(1)).alias("votes")))
    best = votes.groupBy("column_name").agg(
        F.min(F.struct((-F.col("votes")).alias("against"), "text")).alias("best"),
        F.count(F.lit(1)).alias("candidates"))
    return (extract.where(usable(F.col("column_comment")).isNull())
            .select("owner", "table_name", "column_name").join(best, "column_name")
            .select("owner", "table_name", "column_name", F.col("best.text").alias("suggestion"),
                    (-F.col("best.against")).alias("votes"), "candidates"))


def join_conditions(hits: DataFrame, extract: DataFrame, suffix: str = "_ID") -> DataFrame:
    """For each request and pair of its retrieved tables, the key columns that both have.

    A key column's name ends with ``suffix``; two tables share it if name and data type agree.
    ``hits`` has ``request_id, id``. Each table's keys are gathered once and joined to its hits, and
    pairs are formed inside a request's few hits only. Pairs that share no key give no row.
    """
    keys = (extract.where(F.col("column_name").endswith(suffix))
            .groupBy(document_id(F.col("owner"), F.col("table_name")).alias("id"))
            .agg(F.collect_set(F.struct("column_name", "data_type")).alias("keys")))
    tables = (hits.select("request_id", "id").distinct().join(keys, "id").groupBy("request_id")
              .agg(F.array_sort(F.collect_list(F.struct("id", "keys"))).alias("tables")))
    pairs = F.flatten(F.transform("tables", lambda left, i: F.transform(
        F.slice("tables", i + 2, F.size("tables")), lambda right: F.struct(
            left["id"].alias("left_id"), right["id"].alias("right_id"),
            F.array_sort(F.array_distinct(F.array_intersect(left["keys"], right["keys"])
                                          ["column_name"])).alias("join_columns")))))
    return (tables.select("request_id", F.explode(pairs).alias("pair"))
            .select("request_id", "pair.*").where(F.size("join_columns") > 0))


def dictionary_changes(rows: DataFrame, headers: DataFrame,
                       fields: Sequence[str] = DEFINITION_FIELDS) -> DataFrame:
    """What each export file changes in tables that an earlier file defined: ``file_name, owner,
    table_name, column_name, change, fields``.

    ``rows`` are parsed export records; a file that has records of a table defines it completely.
    ``headers`` has each file's ``header`` names; a field that either file lacks is not compared. Each
    definition is put beside the one before it by sending its columns to its own file and to the next
    file of the table, so tables are grouped once and not joined with themselves.
    """
    present = F.filter(F.array(*map(F.lit, fields)),
                       lambda name: F.array_contains("header", F.upper(name)))
    columns = (rows.groupBy("file_name", *COLUMN_KEY)
               .agg(F.min_by(F.struct(*fields), "line_no").alias("values")))
    order = Window.partitionBy(*TABLE_KEY).orderBy("file_name")
    versions = (rows.select("file_name", *TABLE_KEY).distinct()
                .join(headers.select("file_name", present.alias("present")), "file_name")
                .withColumns({"before": F.lag("present").over(order),
                              "next_file": F.lead("file_name").over(order),
                              "after": F.lead("present").over(order)}))
    sides = F.array(
        F.struct(F.col("file_name").alias("file"), F.lit(True).alias("newer"),
                 F.array_intersect("present", "before").alias("shared")),
        F.struct(F.col("next_file").alias("file"), F.lit(False).alias("newer"),
                 F.array_intersect("present", "after").alias("shared")))
    compared = (columns.join(versions, ["file_name", *TABLE_KEY])
                .select(*COLUMN_KEY, "values", F.explode(sides).alias("side"))
                .where("side.shared is not null")
                .groupBy(F.col("side.file").alias("file_name"), *COLUMN_KEY)
                .agg(F.max(F.when(F.col("side.newer"), F.col("values"))).alias("new"),
                     F.max(F.when(~F.col("side.newer"), F.col("values"))).alias("old"),
                     F.first("side.shared").alias("shared")))
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    differing = F.array_compact(F.array(*(
        F.when(both & F.array_contains("shared", F.lit(name))
               & (F.col("new")[name] != F.col("old")[name]), F.lit(name)) for name in fields)))
    return (compared.withColumn("fields", differing)
            .withColumn("change", F.when(F.col("old").isNull(), "added")
                        .when(F.col("new").isNull(), "dropped")
                        .when(F.size("fields") > 0, "changed"))
            .where("change is not null").select("file_name", *COLUMN_KEY, "change", "fields"))
