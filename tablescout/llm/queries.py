"""The corpus operators applied to the tables of a folder, each ``query(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.llm import (
    byte_bpe,
    fingerprints,
    lexical_search,
    licenses,
    mixing,
    personal_data,
    quality,
    repeated_passages,
    secret_scan,
    simhash,
    url_filters,
)
from tablescout.llm.common import let
from tablescout.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of every document, and whether the quality rules keep it."""
    rows = quality.judged(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "labels"), carried=("doc_id",))
    return rows.select("doc.doc_id", "counts.*", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts of each pattern and all spans as kind:start:end."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", kinds[span["kind"]], span["start"], span["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda span: span["kind"] < len(secret_scan.PATTERNS))
    return found.select("doc_id", *(count(k).alias(f"n_{secret_scan.KINDS[k]}") for k in range(3)),
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, in the order of first use."""
    rows = mixing.positions(mixing.mix_plan(read_table(spark, data_dir, "documents")))
    # the mix leaves some documents out; their ids spread them over the sort's tasks
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("times") * F.col("size")).alias("taken"), "positions") \
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    ``ranks`` is a rank file; by default the multilingual one in the folder TOKENIZER_DIR.
    """
    with byte_bpe.ByteBpe(spark, ranks or os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as bpe:
        encoded = bpe.encoded(read_table(spark, data_dir, "documents").select("doc_id", "text"))
        digests = let(F.col("ids"), lambda ids: F.struct(
            F.size(ids).cast("long").alias("n_tokens"),
            F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
            F.sha2(bpe.decoded(ids), 256).alias("decoded_sha256")))
        return encoded.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to that of an edited text and of the next
    document."""
    return fingerprints.edit_resistance(read_table(spark, data_dir, "documents"))


#: Hosts to block and to allow, with all subdomains, as (host, path prefix, verdict).
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Words typical of adult, gambling, pharmacy, advertising and spam hosts.
UNWANTED_WORDS = ["adult", "ads", "bet", "bets", "betting", "casino", "escort", "pills", "poker",
                  "porn", "sex", "slots", "spam", "torrent", "track", "tracker", "viagra", "xxx"]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL. The pages' own texts teach the
    words that host names are made of."""
    pages = read_table(spark, data_dir, "pages")
    return url_filters.judge_urls(pages, URL_RULES, UNWANTED_WORDS,
                                  pages.select(F.col("html").alias("text")))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document, with the word at which each starts."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages that earlier ones have."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to find leaked passages."""
    return lexical_search.search(read_table(spark, data_dir, "documents"),
                                 read_table(spark, data_dir, "benchmark"), 50)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts of each pattern and all spans as
    kind:start:end."""
    found = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(kinds, span["kind"]), span["start"], span["stop"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda span: span["kind"] < 4)
    return found.withColumnRenamed("personal_data", "spans").select(
        "doc_id", *[count(k).alias(f"n_{personal_data.KINDS[k]}") for k in range(4)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
