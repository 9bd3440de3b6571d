"""Comment suggestions and join conditions against plain loops over small dictionaries."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from tablescout.operators import catalog

EXTRACT = ("owner string, table_name string, column_name string, data_type string, "
           "column_comment string")
SPACES = " \t\n\u00a0\u2003"


def dictionary(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    comments = [None, "", " ", "N/A", " NULL ", "n/a", "Key", "key", " Key\u00a0", "Date of entry", "é"]
    names = ["ORDER_ID", "LINE_ID", "GRID", "order_ID", "X_ID ", "NAME", "ONLY_ID"]
    return [(owner, f"T{table}", name, rng.choice(["NUMBER", "NUMBER", "DATE"]), rng.choice(comments))
            for owner in ("GL", "AP") for table in range(12)
            for name in rng.sample(names, rng.randrange(1, 6))]


def usable(comment: str | None) -> str | None:
    text = (comment or "").strip(SPACES)
    return None if text in ("", "N/A", "NULL") else text


def test_suggestions_equal_plain_votes(spark):
    rows = dictionary(1)
    expected = set()
    for owner, table, name, _, comment in rows:
        votes = Counter(usable(r[4]) for r in rows if r[2] == name and usable(r[4]))
        if usable(comment) is None and votes:
            text = min(votes, key=lambda t: (-votes[t], t.encode()))
            expected.add((owner, table, name, text, votes[text], len(votes)))
    table = spark.createDataFrame(rows, EXTRACT)
    comments = table.withColumnRenamed("column_comment", "comments")
    found = catalog.suggest_column_comments(table, comments).collect()
    assert expected and sorted(map(tuple, found)) == sorted(expected)


def test_join_conditions_equal_plain_intersections(spark):
    rows = dictionary(2)
    rng = random.Random(2)
    keys: dict[str, set] = {}
    for owner, table, name, kind, _ in rows:
        keys.setdefault(f"{owner}.{table}", set())
        if name.endswith("_ID"):
            keys[f"{owner}.{table}"].add((name, kind))
    hits = [(request, table) for request in range(30)
            for table in rng.sample(sorted(keys), rng.randrange(1, 9))]
    expected = []
    for request in range(30):
        for left, right in combinations(sorted(t for r, t in hits if r == request), 2):
            shared = sorted({name for name, _ in keys[left] & keys[right]})
            if shared:
                expected.append((request, left, right, shared))
    found = catalog.join_conditions(
        spark.createDataFrame(hits + hits[:5], "request_id long, id string"),
        spark.createDataFrame(rows, EXTRACT)).collect()
    assert expected and sorted(map(tuple, found)) == sorted(expected)
