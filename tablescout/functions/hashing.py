"""Signed feature hashing of text into a fixed-size vector, as Spark expressions.

The text is lower-cased and split into words (maximal runs of Unicode letters or digits). Each
word's hash ``h`` is the first 8 hex digits of the MD5 of its UTF-8 bytes. The word adds +1 to
element ``h mod dim``, or -1 when ``h >= 2**31``. The vector is not normalised. This is lexical
similarity (Weinberger et al., 2009), not semantic, but it needs no model and runs in the JVM.

The whole computation stays in one row: words are turned into signed bucket codes, sorted,
and run-length counted, so the cost is linear in the number of words and nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescout.functions.text import WORD_PATTERN

HASHING_DIM = 384
HASHING_EMBEDDER = "signed-md5-hashing-384"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Lambdas re-evaluate outer expressions on every call; binding the array first keeps the
    whole computation linear in the number of words.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def hashing_vector(text: Column, dim: int = HASHING_DIM) -> Column:
    """``array<float>`` of length ``dim`` for the text column; all zeros when it has no word."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    hashes = F.transform(words, lambda w: F.conv(F.substring(F.md5(w), 1, 8), 16, 10)
                         .cast("bigint"))
    # code = 2 * bucket + 1 when the sign is negative, so one sorted array holds both signs
    codes = F.sort_array(F.transform(hashes, lambda h: _signed_code(h, dim)))
    return _let(codes, lambda c: _let(_run_ends(c), lambda e: _dense(c, e, dim)))


def _signed_code(h: Column, dim: int) -> Column:
    return (F.pmod(h, F.lit(dim)) * 2 + F.when(h >= F.lit(2 ** 31), 1).otherwise(0)).cast("int")


def _run_ends(codes: Column) -> Column:
    """1-based positions where a run of equal codes ends (empty for an empty array)."""
    n = F.size(codes)
    return F.filter(F.sequence(F.lit(1), n),
                    lambda i: (n > 0) & ((i == n) | (F.element_at(codes, i)
                                                     != F.element_at(codes, i + 1))))


def _dense(codes: Column, ends: Column, dim: int) -> Column:
    """The dense signed-count vector from sorted codes and their run ends."""
    runs = F.map_from_arrays(
        F.transform(ends, lambda e: F.element_at(codes, e)),
        F.transform(ends, lambda e, j: F.when(j == 0, e).otherwise(e - F.element_at(ends, j))),
    )
    return _let(runs, lambda m: F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda b: (F.coalesce(F.try_element_at(m, b * 2), F.lit(0))
                   - F.coalesce(F.try_element_at(m, b * 2 + 1), F.lit(0))).cast("float")))
