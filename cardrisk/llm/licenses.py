"""Finds licence notices in texts: standard texts as exact or changed copies, short ones by wording.

A text's five-word shingles are cut into overlapping windows. Each window gets MinHash
values in which only shingles of some template have weight, so a window around a notice
shares most of its set with that template, and one of sixteen single-value bands meets
practically always (for half of the set shared, it fails once in 65,000 times). The
templates that a window meets are then verified by the share of their shingles it contains.
Windows are as long as the templates need, so short and long ones don't share them.

One changed word can take all shingles of a short notice, and licences of one family differ
in a word or number only. So short notices and file headers are also found by the name and
version of a licence soon after a word such as "licensed" or "under".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources.tables import read_table

#: Notices as authors write them and passages that only the licence's full text has, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
        "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
        "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
    ],
    "BSD-3-Clause": [
        "Licensed under the 3-Clause BSD License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND "
        "ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
        "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for "
        "most software and other practical works are designed to take away your freedom to share and change the works.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "All distribution of Covered Software in Source Code Form, including any Modifications that You create or to which You "
        "contribute, must be under the terms of this License. You must inform recipients that the Source Code Form of the "
        "Covered Software is governed by the terms of this License, and how they can obtain a copy of this License.",
    ],
}
#: Names of licences in lower-case words with single spaces: in full, and short ones that need "license" or the like directly before.
NAMES = {
    "Apache-2.0": (r"apache (?:software )?licen[cs]e (?:version |v )?v?2(?: 0)?|apache (?:version |v )?v?2(?: 0)? licen[cs]e", r"apache v?2(?: 0)?"),
    "BSD-3-Clause": (r"(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd licen[cs]e", None),
    "CC-BY-4.0": (r"cc by 4 0|creative commons attribution (?:licen[cs]e )?(?:version |v )?4 0", None),
    "CC-BY-NC-4.0": (r"cc by nc 4 0|creative commons attribution non ?commercial (?:licen[cs]e )?(?:version |v )?4 0", None),
    "CC-BY-SA-4.0": (r"cc by sa 4 0|creative commons attribution share ?alike (?:licen[cs]e )?(?:version |v )?4 0", None),
    "GPL-3.0": (r"gnu general public licen[cs]e (?:(?!version |v?\d )\S+ ){0,10}?(?:version |v )?v?3(?: 0)?|gpl ?(?:version |v )?v?3(?: 0)?", None),
    "MIT": (r"(?:mit|expat) licen[cs]e", "mit"),
    "MPL-2.0": (r"mozilla public licen[cs]e (?:version |v )?v?2(?: 0)?|mpl (?:version |v )?v?2(?: 0)?", None),
}
GRANTS = r"(?:licen[cs]ed|released|distributed|published|available|provided|under|subject|governed|covered|terms|conditions)"
DIRECTLY = r"(?:licen[cs]e|identifier|(?:licen[cs]ed|released|distributed|published|available|provided) under)(?: the)?"
#: What every name has a part of; texts without it are not searched for names. "mit" alone is a common German word.
NAMED = (
    r"(?i)\b(?:apache|bsd|cc|commons|public|gpl\w*|mpl|expat)(?![\p{L}\p{N}])"
    r"|\bmit[\W_]+licen[cs]|(?:under|licen[cs]e|identifier)(?:[\W_]+the)?[\W_]+mit\b"
)
SHINGLE_WORDS = 5
BANDS = 16
LEAST_CONTAINED = 0.8


def _shingles(text: Column) -> Column:
    """Array of (position in words, hash) of all five-word shingles; words are letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")

    def of(words: Column) -> Column:
        starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS))
        value = lambda k: F.xxhash64(*(F.get(words, k + n) for n in range(SHINGLE_WORDS)))
        return F.transform(starts, lambda k: F.struct(k.alias("position"), value(k).alias("shingle")))

    # As an argument, the words are split once and not anew for every position.
    return F.get(F.transform(F.array(words), of), F.lit(0))


def _bands(shingles: Column) -> Column:
    """The least hash of the set for each of the bands' hash functions."""
    def least(seed: int) -> Column:
        return F.array_min(F.transform(shingles, lambda shingle: F.xxhash64(F.lit(seed), shingle)))

    return F.array(*map(least, range(BANDS)))


def license_templates(spark: SparkSession, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """A row for each notice: ``license``, its ``template``, the set of the notice's shingles, and their ``reach``.

    Notices need five words. The reach is the power of two that holds all shingles.
    """
    rows = [
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("text"))
        for name, texts in (notices or NOTICES).items() for text in texts
    ]
    templates = spark.range(1).select(F.inline(F.array(*rows))).select(
        "license", F.array_distinct(_shingles(F.col("text")).getField("shingle")).alias("template")
    )
    return templates.withColumn("reach", F.pow(F.lit(2), F.ceil(F.log2(F.size("template")))).cast("int"))


def find_licenses(documents: DataFrame, templates: DataFrame, least: float = LEAST_CONTAINED) -> DataFrame:
    """Licences of which a document contains some notice to ``least`` or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are left out, null and short texts
    give no row, and rows with one id count as one document. Returns ``doc_id``, ``license``,
    ``position`` (words before the first such window's first match) and ``contained``.
    """
    known = templates.collect()  # a handful of notices, whatever the corpus
    weighty = sorted({shingle for row in known for shingle in row["template"]})
    found = documents.select("doc_id", F.explode(_shingles(F.col("text"))).alias("found")).select("doc_id", "found.*")
    reaches = templates.select("reach", F.explode("template").alias("shingle")).distinct()
    hits = found.where(F.col("shingle").isin(weighty)).join(F.broadcast(reaches), "shingle")
    window = F.floor(F.col("position") / F.col("reach"))  # each notice fits into half a window
    windows = (
        hits.withColumn("window", F.explode(F.array(window - 1, window))).groupBy("doc_id", "reach", "window")
        .agg(F.collect_set("shingle").alias("shingles"), F.min("position").alias("position"))
    )
    met = windows.select("*", F.posexplode(_bands(F.col("shingles"))).alias("band", "value")).join(
        F.broadcast(templates.select("*", F.posexplode(_bands(F.col("template"))).alias("band", "value"))), ["reach", "band", "value"]
    )
    contained = F.size(F.array_intersect("shingles", "template")) / F.size("template")
    return _by_document(met.withColumn("contained", contained).where(F.col("contained") >= least))


def _by_document(found: DataFrame) -> DataFrame:
    return found.groupBy("doc_id", "license").agg(F.min("position").alias("position"), F.max("contained").alias("contained"))


def find_named_licenses(documents: DataFrame) -> DataFrame:
    """Licences that a document names as its own; columns as of ``find_licenses``, with 1 as ``contained``."""
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    named = documents.where(F.col("text").rlike(NAMED)).select("doc_id", words.alias("words"))
    places = []
    for name, (full, short) in NAMES.items():
        notice = rf" {GRANTS} (?:\S+ ){{0,10}}?(?:{full}) "
        if short:
            notice += rf"| {DIRECTLY} (?:{short}) | {short} licen[cs]ed "
        places.append(F.struct(F.lit(name).alias("license"), F.regexp_instr("words", F.lit(notice)).alias("place")))
    before = F.substring("words", F.lit(1), F.col("place"))  # ends with the blank before the notice
    position = F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit(""))) - 1
    found = named.select("doc_id", "words", F.inline(F.array(*places))).where("place > 0")
    return _by_document(found.select("doc_id", "license", position.alias("position"), F.lit(1.0).alias("contained")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    documents = read_table(spark, data_dir, "documents")
    return _by_document(find_licenses(documents, license_templates(spark)).unionByName(find_named_licenses(documents)))
