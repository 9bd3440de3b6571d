"""License scans: find known license notices in texts.

Texts are cut into overlapping windows of shingles (five words in a row). Each window has several
MinHash values, and so have the windows of the templates; a template is a candidate for a text if
any value agrees. Templates too short to fill a window are looked up by their shingles. Candidates are then checked exactly: enough of the template's shingles must
occur close together.

Everything here is DataFrame expressions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.llm.common import constant, let, text_or_empty

SHINGLE_WORDS = 5
#: Shingles in a window, and from one window's start to the next.
WINDOW = 4
STRIDE = 2
#: Wherever so many shingles of a template stand in a row, they fill one of the text's windows,
#: whose values then agree. Shorter templates, and those of just this length, which one edit at
#: their end makes shorter, are looked up by single shingles.
FILLING = WINDOW + STRIDE - 1
SEEDS = (1, 2, 3, 4)  # each gives a window two values, the least and the greatest hash

#: License notices as they stand in documents and source files.
NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the \"Software\"), to deal in the "
           "Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "MIT short": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                  "use this file except in compliance with the License. You may obtain a copy of "
                  "the License at",
    "Apache-2.0 short": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the "
               "terms of the GNU General Public License as published by the Free Software "
               "Foundation, either version 3 of the License, or (at your option) any later "
               "version.",
    "GPL-3.0 short": "licensed under the GNU General Public License, version 3.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "CC-BY-4.0 short": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0 short": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0 short": "Licensed under CC BY-SA 4.0.",
}


def shingles(text: Column) -> Column:
    """The hashes of all runs of five words, lower case and without punctuation."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return let(tokens, lambda words: F.when(F.size(words) < SHINGLE_WORDS, F.array().cast(
        "array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
            lambda i: F.xxhash64(*(words[i + k] for k in range(SHINGLE_WORDS))))))


def window_values(hashes: Column, stride: int) -> Column:
    """The MinHash values of all windows over a text's shingles."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(stride))
    values = []
    for seed in SEEDS:
        mixed = F.transform(hashes, lambda x: F.xxhash64(x, F.lit(seed)))
        for least in (F.array_min, F.array_max):
            # the last bits tell the values apart, so that each only meets its own kind
            values.append(let(mixed, lambda row: F.transform(starts, lambda start: F.shiftleft(
                least(F.slice(row, start, WINDOW)), 4) + len(values))))
    return F.when(F.size(hashes) > 0, F.concat(*values)).otherwise(hashes)


def template_table(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """All templates in one row, as an array of (name, shingles, values). The caller's notices are
    few, so the array is small."""
    rows = spark.createDataFrame(list(notices.items()), "name string, text string")
    # windows at every shingle: some start where a text's windows do
    values = F.when(F.size("shingles") > FILLING, window_values(F.col("shingles"), 1)) \
        .otherwise(F.col("shingles"))
    return (rows.select("name", shingles(F.col("text")).alias("shingles"))
             .select("name", F.array_distinct("shingles").alias("shingles"), values.alias("values"))
             .agg(F.array_sort(F.collect_list(F.struct("name", "shingles", "values")))))


def best_match(hashes: Column, template: Column, least: float) -> Column:
    """The struct (start, share) of the stretch of text that holds the largest share of the
    template's shingles; null if it is below ``least``. ``start`` counts words from 0."""
    known = template["shingles"]
    length = F.ceil(F.size(known) / F.lit(least)).cast("int")
    places = F.filter(F.transform(hashes, lambda x, i: F.when(F.array_contains(known, x), i)),
                      lambda i: i.isNotNull())
    shares = F.transform(places, lambda start: F.struct(
        (F.size(F.array_intersect(F.slice(hashes, start + 1, length), known)) / F.size(known))
        .alias("share"), (-start).alias("start")))
    return let(F.array_max(shares), lambda best: F.when(best["share"] >= least, F.struct(
        (-best["start"]).alias("start"), best["share"].alias("share"))))


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None,
                  least: float = 0.8) -> DataFrame:
    """``doc_id``, ``license``, ``start_word`` and ``share`` for every notice found in a text.

    A text has a notice if at least the share ``least`` of the notice's shingles occurs in a
    stretch of its length. ``start_word`` is where the best such stretch starts. Texts without
    notices, null texts and texts of fewer than five words give no row; repeated rows give
    repeated rows.
    """
    with constant(template_table(docs.sparkSession, notices or NOTICES)) as templates:
        known = F.array_distinct(F.flatten(F.transform(templates, lambda t: t["values"])))
        hashed = docs.select("doc_id", shingles(text_or_empty()).alias("hashes"))
        candidates = hashed.select("doc_id", let(F.col("hashes"), lambda hashes: let(
            F.array_intersect(F.concat(hashes, window_values(hashes, STRIDE)), known), lambda values: F.when(
                F.size(values) > 0, F.struct(hashes.alias("hashes"), F.filter(
                    templates, lambda t: F.arrays_overlap(t["values"], values)).alias("templates")))))
            .alias("found")).where("found IS NOT NULL")
        matches = candidates.select("doc_id", F.explode(F.transform(
            "found.templates", lambda t: F.struct(t["name"].alias("license"), best_match(
                F.col("found.hashes"), t, least).alias("match")))).alias("row"))
        return matches.where("row.match IS NOT NULL").select(
            "doc_id", "row.license", F.col("row.match.start").alias("start_word"),
            F.col("row.match.share").alias("share"))
