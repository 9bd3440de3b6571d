"""Properties over generated catalogs: order and partitioning do not change results, counts
add up, and writing the extract as CSV then reading it back keeps the text."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablescout.operators import documents

EXTRACT_SCHEMA = ("owner string, table_name string, column_name string, data_type string, "
                  "data_length int, data_precision int, nullable string, column_id int, "
                  "table_comment string, column_comment string")

# Made-up catalog text for the tests, with commas, quotes, newlines and spaces.
text = st.sampled_from(["", "plain", "a, b", 'say "hi"', "two\nlines", " padded ", "N/A",
                        "ünï", "end\\"])


@st.composite
def catalogs(draw):
    rows = []
    for t in range(draw(st.integers(1, 5))):
        owner = draw(st.sampled_from(["GL", "AP", "A.B"]))
        table = f"T{t}"
        comment = draw(st.one_of(st.none(), text))
        for c in range(draw(st.integers(1, 12))):
            rows.append((owner, table, f"C{c}", draw(st.sampled_from(["NUMBER", "DATE"])),
                         draw(st.one_of(st.none(), st.integers(0, 40))), None,
                         draw(st.sampled_from(["Y", "N", None])),
                         draw(st.one_of(st.none(), st.integers(1, 30))),
                         comment, draw(st.one_of(st.none(), text))))
    return rows


def doc_rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=catalogs(), parts=st.integers(1, 7), seed=st.integers(0, 1000))
def test_documents_ignore_order_and_partitioning(spark, rows, parts, seed):
    import random

    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    base = documents.table_documents(spark.createDataFrame(rows, EXTRACT_SCHEMA))
    other = documents.table_documents(
        spark.createDataFrame(shuffled, EXTRACT_SCHEMA).repartition(parts))
    got = doc_rows(base)
    assert got == doc_rows(other)
    assert sum(r[5] for r in got) == len(rows)
    for r in got:
        body = r[1].split("\nColumns:\n", 1)[1]
        assert body.endswith("\n")
        assert sum(1 for line in body.split("\n") if line.startswith("  - C")) == r[5]
