"""URL filters: host rules, and a classifier for the hosts that no rule names.

Host names run words together. A unigram model splits them: of all ways to cut a name, the Viterbi
algorithm finds the one whose words are most probable. Multinomial naive Bayes then scores the
words of host and path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.llm.common import lower_ascii, prepare_workers, stored

LONGEST_WORD = 20
#: An unknown word of n letters is taken to be this many times rarer than one of n - 1 letters.
UNKNOWN_LETTER = 20.0


def host_and_path(url: Column) -> Column:
    """The struct (host, path) of a URL; both are empty if it is null or has no ``://``."""
    place = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.substring(url, place + 3, F.length(url))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    empty = F.lit("")
    return F.struct(F.when(place > 0, lower_ascii(host)).otherwise(empty).alias("host"),
                    F.when(place > 0, path).otherwise(empty).alias("path"))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    ``rules`` are (host, path, verdict). A rule fits its host and all subdomains, if the path
    starts with the rule's path. Rules are tried from the longest to the shortest.
    """
    ordered = sorted(rules, key=lambda rule: (-len(rule[0] + rule[1]), rule))
    found = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(start), F.struct(
        F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for name, start, verdict in ordered]
    return F.coalesce(F.lit(None).cast("struct<rule:string,verdict:string>"), *found)


def segmented(name: str, words: dict[str, float], unknown: float) -> list[str]:
    """The most probable way to cut ``name`` into words.

    ``words`` has the logarithm of each word's probability, ``unknown`` that of an unknown word
    before its letters count. Of equally probable ways the one with the longer last word wins.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + words.get(
            name[start:end], unknown - (end - start) * math.log(UNKNOWN_LETTER)), -start)
            for start in range(max(0, end - LONGEST_WORD), end)))
    parts, end = [], len(name)
    while end:
        start = -best[end][1]
        parts.append(name[start:end])
        end = start
    return parts[::-1]


def word_counts(texts: DataFrame, most: int = 200_000) -> DataFrame:
    """``word`` and ``count`` over the column ``text``: all words of two or more letters, lower
    case, tags left out. The ``most`` frequent ones are kept, which bounds the dictionary that
    segmentation sends to the workers."""
    plain = F.regexp_replace(F.col("text"), r"<script.*?</script>|<style.*?</style>|<[^>]*>", " ")
    return (texts.select(F.explode(F.regexp_extract_all(
        F.lower(plain), F.lit(r"\p{L}{2,20}"), F.lit(0))).alias("word"))
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(most))


def url_tokens(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``tokens`` to distinct (host, path) rows: the words of the host's labels, each marked
    as such, and of the path. Digits and punctuation separate words and are left out."""
    prepare_workers(urls)
    rows = counts.collect()  # bounded by word_counts
    total = sum(row["count"] for row in rows)
    words = {row["word"]: math.log(row["count"] / total) for row in rows}
    unknown = -math.log(total) if total else 0.0
    shared = urls.sparkSession.sparkContext.broadcast(words)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[str]] = {}
        for batch in batches:
            if len(known) > 100_000:
                known.clear()
            found = []
            for host, path in zip(batch["host"], batch["path"]):
                tokens = []
                for mark, text in (("host:", host), ("path:", path.lower())):
                    for name in re.findall(r"[^\W\d_]+", text):
                        if name not in known:
                            known[name] = segmented(name, shared.value, unknown)
                        tokens += [mark + part for part in known[name]]
                found.append(tokens)
            yield batch.assign(tokens=found)

    return urls.select("host", "path").mapInPandas(cut, "host string, path string, tokens array<string>")


def block_scores(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Multinomial naive Bayes over tokens: ``host``, ``path`` and ``log_odds`` of being blocked.

    ``urls`` has distinct ``host``, ``path`` and ``tokens``; ``labelled`` has ``tokens``,
    ``blocked`` and ``n``, how often the row counts. Tokens that no labelled row has add
    nothing; without labelled rows of both kinds all log odds are 0.
    """
    counts = labelled.select("blocked", "n", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.sum(F.when(F.col("blocked"), F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("blocked"), 0).otherwise(F.col("n"))).alias("good"))
    counts = stored(counts, "url-filters")
    size = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"),
                      F.count("*").alias("kinds")).first()
    prior = labelled.agg(F.sum(F.when(F.col("blocked"), F.col("n"))).alias("bad"),
                         F.sum(F.when(~F.col("blocked"), F.col("n"))).alias("good")).first()
    if not prior["bad"] or not prior["good"]:
        return urls.select("host", "path", F.lit(0.0).alias("log_odds"))
    odds = counts.select("token", (
        F.log((F.col("bad") + 1) / (size["bad"] + size["kinds"]))
        - F.log((F.col("good") + 1) / (size["good"] + size["kinds"]))).alias("odds"))
    sums = (urls.select("host", "path", F.explode_outer("tokens").alias("token"))
            .join(odds, "token", "left").groupBy("host", "path")
            .agg(F.coalesce(F.sum("odds"), F.lit(0.0)).alias("odds")))
    return sums.select("host", "path", (F.col("odds") + math.log(
        prior["bad"] / prior["good"])).alias("log_odds"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], unwanted: list[str],
               texts: DataFrame | None = None) -> DataFrame:
    """Judge every URL by the rules, and where none fits by the classifier.

    ``pages`` needs ``page_id`` and ``url``. ``unwanted`` are words typical of hosts to block;
    hosts that have one are the classifier's bad examples, all others its good ones, and the
    words that bad hosts share count against the rest. ``texts`` (column ``text``) teaches the
    words of host names. The result has one row for each page: ``page_id``, ``host``, ``path``,
    ``rule``, ``verdict`` and ``log_odds`` (above 0: block). Null URLs and those without ``://``
    have an empty host and are judged like any other.
    """
    spark = pages.sparkSession
    parts = pages.select("page_id", host_and_path(F.col("url")).alias("part")).select(
        "page_id", "part.*")
    counted = stored(parts.groupBy("host", "path").agg(F.count("*").alias("n")), "url-filters")
    learned = stored(word_counts(texts if texts is not None else pages.select(
        F.lit("").alias("text"))), "url-filters")
    # unwanted words are rare in ordinary text, so each counts as often as the most common word
    most = learned.agg(F.coalesce(F.max("count"), F.lit(1))).first()[0]
    seeds = spark.createDataFrame([(word, most) for word in unwanted], learned.schema)
    known = learned.union(seeds).groupBy("word").agg(F.max("count").alias("count"))
    tokens = stored(url_tokens(counted, known), "url-filters")
    bad = F.arrays_overlap("tokens", F.array(*(F.lit("host:" + word) for word in unwanted)))
    labelled = tokens.join(counted, ["host", "path"]).select("tokens", bad.alias("blocked"), "n")
    match = matching_rule(F.col("host"), F.col("path"), rules)
    return (parts.join(block_scores(tokens, labelled), ["host", "path"]).withColumn("match", match)
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce(
                "match.verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow"))
            .alias("verdict"), "log_odds"))
