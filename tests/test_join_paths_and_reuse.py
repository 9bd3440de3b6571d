"""Chains of joins, reused answers, changes between exports and between loads, against plain loops.

All messages, answers and definitions are made up for the tests.
"""

from __future__ import annotations

import random

from tablescout.operators import catalog
from tablescout.operators.reuse import reuse_answers


def plain_path(links: dict[str, set[str]], left: str, right: str) -> list[str] | None:
    """The first shortest path: levels of whole paths, extended in order of ids."""
    level, seen = [[left]], {left}
    while level:
        ends = [path + [right] for path in level if right in links[path[-1]]]
        if ends:
            return min(ends)
        best: dict[str, list[str]] = {}
        for path in level:
            for table in links[path[-1]] - seen:
                best[table] = min(best.get(table, path + [table]), path + [table])
        seen |= set(best)
        level = list(best.values())
    return None


def test_answers_are_reused_once_they_exist(spark):
    rng = random.Random(9)
    texts = ["Which table?", " which TABLE? ", "which table", None, "", "Other\n one", "other one"]
    messages = [(i, [("user", rng.choice(texts))] if i % 5 else
                 [("assistant", None), ("user", rng.choice(texts))]) for i in range(120)]
    received = [(i, float(rng.randrange(60))) for i in range(120)]
    answers = [(i, f"answer {i}", float(rng.randrange(60))) for i in range(120) if rng.random() < .4]

    def plain(rows):
        return [(role, text if text is None else " ".join(text.lower().split())) for role, text in rows]

    asked, came = dict(messages), dict(received)
    expected = []
    for i in asked:
        others = sorted((at, j, text) for j, text, at in answers
                        if j != i and plain(asked[j]) == plain(asked[i]))
        old = others and others[0][0] < came[i]
        expected.append((i, *(others[0][1:] if old else (None, None))))
    found = reuse_answers(
        spark.createDataFrame(messages, "request_id long, messages array<struct<role:string,content:string>>"),
        spark.createDataFrame(received, "request_id long, received_at double"),
        spark.createDataFrame(answers, "request_id long, response string, replied_at double")).collect()
    assert sum(source is not None for _, source, _ in expected) > 20
    assert sorted(map(tuple, found)) == expected


def test_dictionary_changes_equal_a_plain_comparison(spark):
    rng = random.Random(10)
    fields = catalog.DEFINITION_FIELDS
    headers = {f"f{n}.csv": ["OWNER", "TABLE_NAME", "COLUMN_NAME", "DATA_TYPE",
                             *(f.upper() for f in fields[1:] if rng.random() < .8)] for n in range(6)}
    rows = [(name, line, "GL", f"T{rng.randrange(4)}", rng.choice("ABCD"), rng.choice(["NUMBER", "DATE"]),
             *(rng.choice(["", "1"]) if f.upper() in header else "" for f in fields[1:]))
            for name, header in headers.items() for line in range(2, 2 + rng.randrange(3, 12))]
    tables: dict[str, dict[str, dict]] = {}
    for name, _, _, table, column, *values in sorted(rows):
        tables.setdefault(table, {}).setdefault(name, {}).setdefault(column, values)
    expected = []
    for table, files in tables.items():
        for older, newer in zip(sorted(files), sorted(files)[1:]):
            for column in sorted(files[older].keys() | files[newer].keys()):
                old, new = files[older].get(column), files[newer].get(column)
                differ = [f for f, a, b in zip(fields, old or [], new or []) if a != b
                          and f.upper() in headers[older] and f.upper() in headers[newer]]
                change = "added" if not old else "dropped" if not new else "changed" if differ else None
                if change:
                    expected.append((newer, "GL", table, column, change, differ))
    found = catalog.dictionary_changes(
        spark.createDataFrame(rows, "file_name string, line_no long, owner string, table_name string, "
                                    "column_name string, " + ", ".join(f"{f} string" for f in fields)),
        spark.createDataFrame(list(headers.items()), "file_name string, header array<string>")).collect()
    assert {row[4] for row in expected} == {"added", "dropped", "changed"}
    assert sorted(map(tuple, found)) == sorted(expected)
