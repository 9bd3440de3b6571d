"""Text embeddings from a small sentence model that is a table of word pieces.

The model has one row for each piece: its text and its vector. Words are cut into pieces from the
left, the longest known piece first; pieces that continue a word start with ``##``. A text's
embedding is the sum of its pieces' vectors, scaled to unit length. Texts are read whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.workspace import ship_package

UNKNOWN = "[UNK]"
MAX_PIECES = 200_000


def read_pieces(model: DataFrame) -> dict[str, np.ndarray]:
    """The model's pieces on the driver. A model of over ``MAX_PIECES`` pieces is refused."""
    rows = (model.where("piece IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["piece"])
            .select("piece", "vector").limit(MAX_PIECES + 1).collect())
    if len(rows) > MAX_PIECES:
        raise ValueError(f"the sentence model has more than {MAX_PIECES} pieces")
    return {row["piece"]: np.array(row["vector"], dtype=np.float64) for row in rows}


def word_pieces(word: str, known: dict[str, np.ndarray]) -> list[str]:
    """The pieces of one lower-case word, or the unknown piece if it can't be cut."""
    pieces, start = [], 0
    while start < len(word):
        mark = "##" if start else ""
        end = next((end for end in range(len(word), start, -1) if mark + word[start:end] in known), 0)
        if not end:
            return [UNKNOWN]
        pieces.append(mark + word[start:end])
        start = end
    return pieces


def embed_with_model(df: DataFrame, text_col: str, model: DataFrame) -> DataFrame:
    """Add ``embedding`` to every row; it is null for texts without words or known pieces."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(read_pieces(model))

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        known, vectors, found = shared.value, {}, []
        for text in texts:
            total = None
            for word in re.findall(r"[^\W_]+", (text.as_py() or "").lower()):
                if word not in vectors:
                    parts = [known[piece] for piece in word_pieces(word, known) if piece in known]
                    vectors[word] = np.sum(parts, axis=0) if parts else None
                if vectors[word] is not None:
                    total = vectors[word] if total is None else total + vectors[word]
            size = 0.0 if total is None else float(np.linalg.norm(total))
            found.append((total / size).astype(np.float32) if size else None)
        return pa.array(found, pa.list_(pa.float32()))

    return df.withColumn("embedding", embed(text_col))
