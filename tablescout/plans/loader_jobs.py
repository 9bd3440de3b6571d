"""Jobs of the knowledge-base loader: read dictionary exports, build and publish the index."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.functions.hashing import HASHING_DIM, HASHING_EMBEDDER, hashing_vector
from tablescout.functions.vectors import is_zero_vector
from tablescout.operators import catalog, documents, retrieval
from tablescout.plans import catalog_jobs
from tablescout.plans import settings as S
from tablescout.sources import collection as store
from tablescout.sources import csv_files
from tablescout.sources.tables import read_table
from tablescout.workspace import new_run_dir, shared_dir, written_once

log = logging.getLogger("tablescout.loader")

CATALOG_COLLECTION = "catalog_tables"
EXPORT_COLLECTION = "export_tables"


# ---------------------------------------------------------------- dictionary exports

def _export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.lines_from_table(read_table(spark, data_dir, "export_lines"))


def export_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: UTF-8, or ISO-8859-1 when any byte is invalid UTF-8."""
    return csv_files.file_encodings(read_table(spark, data_dir, "export_lines"))


def parse_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export files parsed into catalog records, as the loader reads them."""
    return csv_files.parse_lines(_export_lines(spark, data_dir))[0]


def export_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records dropped for having more fields than their header."""
    return csv_files.parse_lines(_export_lines(spark, data_dir))[1]


def export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loader's counts over the parsed export."""
    return catalog.catalog_summary(parse_catalog_export(spark, data_dir))


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per exported table, lines in file order."""
    return loaded_documents(parse_catalog_export(spark, data_dir))


def loaded_documents(rows: DataFrame) -> DataFrame:
    """Documents of parsed export rows: lines and description follow file order."""
    return documents.build_documents(rows, [F.col("file_name"), F.col("line_no")])


def export_comment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported tables whose rows disagree on the table comment."""
    rows = parse_catalog_export(spark, data_dir)
    return (rows.groupBy("owner", "table_name")
            .agg(F.min_by("table_comment", F.struct("file_name", "line_no")).alias("kept"),
                 F.count_distinct("table_comment").alias("variants"))
            .where(F.col("variants") >= 2))


def export_repeated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns exported more than once."""
    rows = parse_catalog_export(spark, data_dir)
    return (rows.groupBy("owner", "table_name", "column_name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("file_name").alias("files"))
            .where(F.col("records") >= 2))


def dictionary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that each export file adds to, drops from or changes in tables exported before."""
    records = written_once(csv_files.assemble_records(_export_lines(spark, data_dir)),
                           "export-records")
    rows, _ = csv_files.parse_records(records)
    return catalog.dictionary_changes(rows, csv_files.split_records(records)[0])


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract as a headed CSV folder and return the rows read back as text."""
    path = new_run_dir(spark, "catalog-csv")
    csv_files.write_catalog_csv(catalog_jobs.catalog_extract(spark, data_dir), path)
    rows, _ = csv_files.read_catalog_csv(spark, path, na_tokens=[""], crlf=False)
    return rows.select(*[c.lower() for c in csv_files.CATALOG_FIELDS])


# ---------------------------------------------------------------- index, verify, load

def probe_vector(spark: SparkSession, text: str) -> list[float]:
    """The hashing embedding of one probe text, computed by the same Spark expression."""
    row = spark.range(1).select(hashing_vector(F.lit(text)).alias("v")).first()
    return list(row["v"])


def verify_collection_rows(corpus: DataFrame, probe: list[float], k: int) -> DataFrame:
    """Top ``k`` documents for a probe vector, with column counts as text (``?`` if NULL)."""
    searchable = corpus.where(~is_zero_vector(F.col("embedding")))
    top = retrieval.search_top_k(searchable, probe, k, corpus_key="id", dim=HASHING_DIM)
    return (top.join(corpus.select("id", "column_count"), "id", "left")
            .select("rank", "id", "distance",
                    F.coalesce(F.col("column_count").cast("string"), F.lit("?"))
                    .alias("column_count"))
            .orderBy("rank"))


def verify_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe the indexed catalog with the verification question; top five tables."""
    corpus = documents.with_embedding(catalog_jobs.table_documents(spark, data_dir))
    return verify_collection_rows(corpus, probe_vector(spark, S.VERIFY_PROBE), S.VERIFY_HITS)


def publish_documents(docs: DataFrame, root: str, name: str) -> DataFrame:
    """Embed documents, publish them as a new collection version, verify and report.

    Fails when two documents share an id. The report's counts come from the published rows
    (rows are the sum of column counts), so the input is not computed a second time.
    Returns the published rows.
    """
    spark = docs.sparkSession
    manifest = store.publish(documents.with_embedding(docs), root, name, key="id",
                             embedder=HASHING_EMBEDDER, dimension=HASHING_DIM)
    published, _ = store.open_collection(spark, root, name, HASHING_EMBEDDER)
    counts = published.agg(
        F.sum("column_count").alias("rows"), F.count_distinct("owner").alias("owners"),
        F.count_distinct("table_name").alias("table_names"),
        F.count(F.lit(1)).alias("documents")).first()
    log.info("published %s version %s: %s rows, %s owners, %s table names, %s documents",
             name, manifest["version"], counts["rows"], counts["owners"],
             counts["table_names"], counts["documents"])
    for hit in verify_collection_rows(published, probe_vector(spark, S.VERIFY_PROBE),
                                      S.VERIFY_HITS).collect():
        log.info("probe hit %s: %s (%s columns)", hit["rank"], hit["id"], hit["column_count"])
    return published


def index_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dictionary, build and embed table documents, publish a new version."""
    extract = catalog_jobs.scoped_extract(spark, data_dir)
    return publish_documents(documents.table_documents(extract),
                             f"{shared_dir(spark)}/collections", CATALOG_COLLECTION)


def build_knowledge_base(spark: SparkSession, csv_path: str, root: str,
                         name: str = EXPORT_COLLECTION) -> DataFrame:
    """The loader end to end over a folder of headed CSV exports.

    Stops when the path is missing, decodes each file as UTF-8 or Latin-1, skips records
    with too many fields, fails on a missing required column or a repeated document id,
    publishes a new collection version, runs the verification probe and reports counts.
    """
    rows, _ = csv_files.read_catalog_csv(spark, csv_path)
    return publish_documents(loaded_documents(rows), root, name)
