"""Search by words and by parts of documents against plain loops over small catalogs."""

from __future__ import annotations

import hashlib
import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tablescout.operators import documents

EXTRACT = ("owner string, table_name string, column_name string, data_type string, data_length int, "
           "nullable string, column_id int, table_comment string, column_comment string")


def tokens(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def rounded(value: float) -> float:
    return float(Decimal(repr(value)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def catalog_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [("GL", f"T{table:02}", f"COL_{column}_{rng.choice('ABC')}", "NUMBER", rng.choice([None, 22]),
             rng.choice(["N", "Y"]), column, comment, rng.choice([None, "a note", "two\nlines of text"]))
            for table in range(25)
            for comment in [rng.choice([None, "short", "long words " * 12])]
            for column in range(rng.randrange(1, 15))]


def plain_parts(rows: list[tuple], most: int) -> dict[tuple[str, int], str]:
    tables: dict[str, list[tuple]] = {}
    for row in rows:
        tables.setdefault(row[1], []).append(row)
    parts = {}
    for name, columns in tables.items():
        pieces = [f"Description: {columns[0][7]}\nColumns:" if columns[0][7] else "\nColumns:"]
        for _, _, column, kind, length, nullable, _, _, comment in columns:
            pieces.append(f"  - {column} ({kind}{f'({length})' if length else ''})"
                          f"{' NOT NULL' if nullable == 'N' else ''}{f' -- {comment}' if comment else ''}")
        part, filled, texts = 1, 0, {}
        for piece in pieces:
            if filled and filled + len(tokens(piece)) > most:
                part, filled = part + 1, 0
            filled += len(tokens(piece))
            texts.setdefault(part, [f"Schema: GL\nTable: {name}"]).append(piece)
        parts |= {(f"GL.{name}", part): "\n".join(text) for part, text in texts.items()}
    return parts


def vector(text: str) -> list[float]:
    out = [0.0] * 384
    for word in tokens(text):
        code = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
        out[code % 384] += -1 if code >= 2 ** 31 else 1
    return out


def distance(a: list[float], b: list[float]) -> float:
    dot = sum(x * y for x, y in zip(a, b))
    return rounded(max(0.0, 1 - dot / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))))


def test_parts_are_whole_lines_of_limited_length(spark):
    rows = catalog_rows(5)
    found = documents.document_parts(spark.createDataFrame(rows, EXTRACT), 20).collect()
    assert {(r.id, r.part): r.text for r in found} == plain_parts(rows, 20)
    whole = documents.table_documents(spark.createDataFrame(rows, EXTRACT)).collect()
    one = documents.document_parts(spark.createDataFrame(rows, EXTRACT), 10_000).collect()
    assert {r.id: r.document for r in whole} == {r.id: r.text + "\n" for r in one}
