"""Token ids against the tiktoken library, and the round trip back to the text's bytes."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tablescout.llm.byte_bpe import ByteBpe
from tests.llm.rows import ODD, SCHEMA, documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def texts() -> list[tuple]:
    rng = random.Random(1)
    parts = ["the", "they're", " don't", "  ", "\n\n", " \t", " ", " ", "12345", "été", "ß",
             "日本語", "🙂🙂", "!!!", "<|endoftext|>", "antidisestablishment", "zxqv", "'", "aaaaaaa", " I'LL"]
    return list(ODD) + [(9, "a" * 3000), (10, " " * 500 + "x")] + [
        (100 + i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(200)]


@pytest.mark.parametrize("dictionary_words", [1, 10_000])
def test_ids_equal_tiktoken_and_decode_to_the_text(spark, rank_file, dictionary_words):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, texts()).selectExpr("*", "1 AS word", "2 AS count")
    with ByteBpe(spark, rank_file, dictionary_words) as bpe:
        encoded = bpe.encoded(docs).select("text", "ids", bpe.decoded(F.col("ids")).alias("bytes"))
    rows = encoded.collect()  # after the block, which drops the vocabulary's variables
    assert len(rows) == len(texts())
    for row in rows:
        assert row.ids == reference.encode_ordinary(row.text or ""), row.text
        assert bytes(row.bytes) == (row.text or "").encode()


def test_empty_table(spark, rank_file):
    with ByteBpe(spark, rank_file) as bpe:
        assert bpe.encoded(spark.createDataFrame([], SCHEMA)).count() == 0
