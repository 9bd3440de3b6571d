"""Find personal data in texts, and the words that give it away; replace both.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. Each
distinct one is an entity to protect. Words can reveal an entity too, such as the name that stands
beside an address wherever it is given. How much a word tells about an entity is estimated from
the texts that hold either or both: pointwise mutual information, held against all the information
that identifies the entity. They are equal when the word never occurs without the entity. Words
that leave too little open count as personal data in every text, also where the entity itself is
missing. Copies of a text count once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.llm.common import (
    TERM,
    TERM_BYTES,
    lower_ascii,
    prepare_workers,
    stored,
    text_or_empty,
)

KINDS = ("email", "ip", "card", "phone", "term")
#: Words that may reveal an entity stand among this many before or after it, in this many texts.
NEAR_WORDS = 6
LEAST_TEXTS = 3
#: A word reveals an entity if it tells at least half of the information that identifies it and
#: leaves at most this many bits open: one text in five may have the word without the entity.
LEFT_OPEN = 0.33

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# digits stand before no match of these two, which keeps the search linear in long numbers
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM_IN_TEXT = re.compile(TERM)
SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())])
SPANS = "array<struct<start:int,kind:int,stop:int>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``personal_data``: the spans (start, kind, stop) of each text,
    sorted. ``kind`` is an index into KINDS; positions count characters, ``stop`` excluded.

    A null text has no spans. Spans of one kind don't overlap; those of a word lie outside of all
    others. A column of that name in ``docs`` is replaced.
    """
    prepare_workers(docs)
    found = F.arrow_udf(_find, SPANS)(text_or_empty("doc.text"), F.col("terms"))
    spans = _with_revealing_terms(docs).select("doc", found.alias("spans"))
    names = [name for name in docs.columns if name != "personal_data"]
    return spans.select(*[F.col(f"doc.`{name}`") for name in names],
                        F.col("spans").alias("personal_data"))


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets; a word that
    reveals an entity is removed. Spans that overlap are replaced as one, by the first kind. A
    column ``n_chars`` is set to the new length. Other rows stay as they are."""
    prepare_workers(docs)
    text = F.arrow_udf(_replace, "string")(text_or_empty("doc.text"), F.col("terms"))
    rows = _with_revealing_terms(docs).select("doc", text.alias("new"))
    changed = {"text": F.coalesce("new", "doc.text"), "n_chars": F.when(
        F.col("new").isNotNull(), F.length("new")).otherwise(F.col("doc.n_chars"))
        if "n_chars" in docs.columns else None}
    return rows.select(*[changed.get(name, F.col(f"doc.`{name}`")).alias(name)
                         for name in docs.columns])


def _with_revealing_terms(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc``, with the revealing words of its text as ``terms``."""
    terms = revealing_terms(docs).select(F.col("digest").alias("of"), "terms")
    return docs.select(F.struct("*").alias("doc"), _digest().alias("digest")).join(
        terms, F.col("digest") == F.col("of"), "left")


def _digest() -> Column:
    return F.md5(text_or_empty().cast("binary"))


def revealing_terms(docs: DataFrame) -> DataFrame:
    """The texts that hold revealing words: ``digest`` (MD5 of the text) and ``terms``."""
    texts = docs.select(_digest().alias("digest"), text_or_empty().alias("text"))
    near = stored(texts.mapInArrow(_neighbours, "digest string, entity string, term string")
                  .distinct(), "personal-data-neighbours")
    entities = near.groupBy("entity").agg(F.count_distinct("digest").alias("with_entity"))
    # a word that stands near other entities as well tells too little, wherever else it occurs
    terms = near.groupBy("term").agg(F.count_distinct("digest").alias("near_any"))
    pairs = near.groupBy("entity", "term").agg(F.count("*").alias("with_both")).where(
        F.col("with_both") >= LEAST_TEXTS).join(entities, "entity").join(terms, "term").where(
        F.col("with_both") >= F.col("near_any") * 2 ** -LEFT_OPEN)
    pairs = stored(pairs, "personal-data-pairs")

    words = texts.select("digest", F.explode(F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(TERM), F.lit(0))).alias("term"))
    holding = stored(words.join(pairs.select("term").distinct(), "term", "left_semi").distinct(),
                     "personal-data-terms")
    n_texts = float(texts.select("digest").distinct().count())
    common = holding.groupBy("term").agg(F.count("*").alias("with_term"))
    told = F.log2(F.col("with_both") * n_texts / (F.col("with_term") * F.col("with_entity")))
    identity = F.log2(n_texts / F.col("with_entity"))
    revealing = pairs.join(common, "term").where(
        (identity > 0) & (told >= F.greatest(identity / 2, identity - LEFT_OPEN))
    ).select("term").distinct()
    return stored(holding.join(revealing, "term").groupBy("digest").agg(
        F.collect_list("term").alias("terms")), "personal-data-revealing")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """The spans (start, kind, stop) of all data that is found by its form, sorted."""
    spans = []
    done, at = 0, text.find("@")
    while at >= 0:  # from each @ outwards: a search from the left would retry every character
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            spans.append((start, 0, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = [int(c) for c in match[0] if c not in " -"]
        doubled = sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
        if 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled) % 10 == 0:
            spans.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 10 <= sum(c in "0123456789" for c in match[0]) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def all_spans(text: str, terms: list[str] | None) -> list[tuple[int, int, int]]:
    """The text's spans of every kind, with those of the given words, sorted."""
    spans = pattern_spans(text)
    if terms:
        wanted = set(terms)
        spans += [(match.start(), 4, match.end()) for match in TERM_IN_TEXT.finditer(
            _blanked(text, spans)) if _folded(match[0]) in wanted]
    return sorted(spans)


def _blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span overwritten by spaces, so that positions stay."""
    parts, at = [], 0
    for start, _, stop in spans:
        parts += [text[at:start], " " * (stop - max(start, at))]
        at = max(at, stop)
    return "".join([*parts, text[at:]])


def _folded(term: str) -> str:
    return term.encode().translate(TERM_BYTES).decode()


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each entity of a text and each different word near it."""
    for batch in batches:
        rows = []
        for digest, value in zip(batch.column("digest"), batch.column("text")):
            text = value.as_py()
            spans = pattern_spans(text)
            if not spans:
                continue
            words = list(TERM_IN_TEXT.finditer(_blanked(text, spans)))
            following = 0
            for start, kind, stop in spans:
                while following < len(words) and words[following].start() < start:
                    following += 1
                name = text[start:stop].lower() if kind < 2 else re.sub("[^0-9]", "", text[
                    start:stop])
                near = words[max(0, following - NEAR_WORDS):following + NEAR_WORDS]
                rows += [(digest.as_py(), f"{KINDS[kind]}:{name}", term)
                         for term in {_folded(word[0]) for word in near}]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns],
                                         names=["digest", "entity", "term"])


def _find(texts: pa.Array, terms: pa.Array) -> pa.Array:
    return pa.array([[dict(zip(("start", "kind", "stop"), span)) for span in all_spans(
        text.as_py(), known.as_py())] for text, known in zip(texts, terms)], pa.list_(SPAN))


def _replace(texts: pa.Array, terms: pa.Array) -> pa.Array:
    """The texts that change, with their spans replaced; null for all others."""
    new = []
    for value, known in zip(texts, terms):
        text, parts, at = value.as_py(), [], 0
        for start, kind, stop in all_spans(text, known.as_py()):
            if start >= at:
                parts += [text[at:start], f"[{KINDS[kind]}]" if kind < 4 else ""]
            at = max(at, stop)
        new.append("".join([*parts, text[at:]]) if parts else None)
    return pa.array(new, pa.string())
