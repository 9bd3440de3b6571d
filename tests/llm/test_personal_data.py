"""Personal data against plain regular expressions, and words that reveal an address. All
addresses, numbers and names here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tablescout.llm import personal_data
from tests.llm.rows import ODD, documents

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def valid(kind: int, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return [True, all(int(part) <= 255 for part in found.split(".")) if kind == 1 else None,
            14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15][kind]


def slow_spans(text: str) -> list[tuple]:
    return sorted((match.start(), kind, match.end()) for kind, pattern in enumerate(PATTERNS)
                  for match in re.finditer(pattern, text) if valid(kind, match[0]))


def test_patterns_equal_plain_search():
    rng = random.Random(3)
    pieces = ["a", "Z.", "_", "@", "@b", ".c", ".", "-", " ", "1", "25", "300", "0", "+", "+4", "é",
              "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "(0)", "\n", "+44 20 7946 0958"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        spans = personal_data.pattern_spans(text)
        assert spans == slow_spans(text), text
        found += len(spans)
    assert found > 5_000


def test_long_texts_take_linear_time():
    for piece in ("a", "1", "1.", "1 ", "a@", "+1", "+ "):
        assert len(personal_data.pattern_spans(piece * 300_000)) >= 0


def introductions() -> list[tuple]:
    """Texts in which one name always goes with one address, and one that only has the name."""
    rng = random.Random(1)
    filler = lambda n: " ".join(f"w{rng.randrange(60)}" for _ in range(n))
    rows = [(i, f"{filler(9)} write to Quillfeather at ada.q@mail.example or {filler(9)}")
            for i in range(8)]
    rows += [(i, f"{filler(12)} write to us at any time or {filler(9)}") for i in range(20, 90)]
    return rows + [(100, f"{filler(5)}, (quillfeather) said {filler(5)}"), (101, rows[0][1])]


def test_words_that_reveal_an_address_are_found(spark):
    rows = introductions() + ODD
    found = personal_data.find_personal_data(documents(spark, rows).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        terms = [row.text[s.start:s.stop].lower() for s in row.personal_data if s.kind == 4]
        assert terms == re.findall("quillfeather", (row.text or "").lower())
        assert [tuple(s) for s in row.personal_data if s.kind < 4] == slow_spans(row.text or "")


def test_sanitize_replaces_spans_and_keeps_other_rows(spark):
    rows = introductions() + ODD
    docs = documents(spark, rows).withColumns({"digest": F.lit(1), "terms": F.lit(2)})
    new = personal_data.sanitize(docs)
    assert new.columns == docs.columns
    expected = [re.sub("(?i)quillfeather", "", text.replace("ada.q@mail.example", "[email]"))
                if text else text for _, text, *_ in rows]
    assert sorted(r.text or "" for r in new.collect()) == sorted(t or "" for t in expected)
    assert new.where("n_chars <> length(coalesce(text, ''))").count() == 0


def test_empty_table(spark):
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0
