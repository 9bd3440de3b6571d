"""A training-data pipeline: from raw documents to token ids in training order.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. ``run`` writes what a
stage hands to the next one as Parquet to the session's shared folder and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablescout.llm import byte_bpe, mixing, quality, secret_scan, simhash
from tablescout.llm.common import stored
from tablescout.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; ``labels`` sets the rules' cutoffs."""
    return quality.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of documents, repeated as needed, in training order. The column
    ``position`` keeps that order."""
    return mixing.mixed_documents(docs, position="position")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids and sort by ``position``. The rank file lies in the folder
    TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with byte_bpe.ByteBpe(spark, ranks) as bpe:
        return bpe.encoded(docs.orderBy("position", "doc_id"))


STAGES = [("quality rules", keep_good_documents), ("near-duplicates", drop_near_duplicates),
          ("secrets", mask_secrets), ("source mix", mix_sources), ("token ids", encode_tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. The last result is not stored, as it would lose its
    order when read back."""
    docs = read_table(spark, data_dir, "documents")
    *stages, (_, last) = STAGES
    for name, stage in stages:
        docs = stored(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return last(spark, docs, data_dir)
