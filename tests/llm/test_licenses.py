"""Licence notices against a plain search for their shingles."""

import re

import pytest
from pyspark.sql import functions as F

from cardrisk.llm.licenses import NOTICES, document_licenses, find_licenses, license_templates

#: The notices that authors of the test tables use.
SHORT = {name: texts[0] for name, texts in NOTICES.items()}


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_documents(spark, sf001, odd, table):
    folder = {"sf0.01": sf001, "odd": odd}[table]
    templates = {name: set(shingles(text)) for name, text in SHORT.items()}
    expected = set()
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        found = shingles(row.text)
        for name, template in templates.items():
            width = len(template)
            if any(len(template & set(found[k : k + width])) >= 0.8 * width for k in range(len(found))):
                expected.add((row.doc_id, name))
    assert expected
    assert {(r.doc_id, r.license) for r in document_licenses(spark, folder).collect()} == expected


def test_changed_notices_and_odd_rows(spark):
    notice = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    texts = [
        f"before {notice.upper()} after", notice.replace(" ", "\n-- "), notice.replace("One", "Uno"), notice.replace("seven", "7"),
        None, "", "one two", f"{'filler words ' * 20000}{notice}", f"{notice} {notice}",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("license", F.lit("own"))
    found = find_licenses(documents, license_templates(spark, {"X": [notice]})).collect()
    assert {(r.doc_id, r.license, r.position) for r in found} == {(0, "X", 1), (1, "X", 0), (2, "X", 1), (7, "X", 40000), (8, "X", 0)}
    assert find_licenses(documents.limit(0), license_templates(spark)).count() == 0


#: Parts of other wording than the templates, and the licence each belongs to.
WORDINGS = [
    ("This project is licensed under the MIT License - see the LICENSE file.", {"MIT"}),
    ("License: MIT", {"MIT"}),
    ("SPDX-License-Identifier: Apache-2.0", {"Apache-2.0"}),
    ("Licensed under the Apache License 2.0", {"Apache-2.0"}),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", {"Apache-2.0", "MIT"}),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", {"GPL-3.0"}),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", set()),
    ("under the terms of the GNU Affero General Public License, version 3", set()),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
    ("Licensed under CC BY-NC-SA 4.0", set()),
    ("Redistribution and use in source and binary forms are permitted. Neither the name of the University nor the names of its "
     "contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
     "THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS\'\' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT "
     "NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.", {"BSD-3-Clause"}),
    ("Ein Haus mit Garten. The limits of public transport.", set()),
]


def test_usual_wordings_and_changed_copies(spark, tmp_path):
    cases = list(WORDINGS)
    for name, (short, *passages) in NOTICES.items():
        words = short.split()
        for k in range(next(k for k, word in enumerate(words) if word in ("under", "subject")) + 1):
            cases.append((" ".join(words[:k] + ["changed"] + words[k + 1 :]), {name}))
        for passage in passages:
            words = passage.split()
            cases.append((" ".join(["Copyright holder\n"] + words[:20] + ["changed"] + words[21:] + ["and so on"]), {name}))
    cases.append((" ".join(text for texts in NOTICES.values() for text in texts), set(NOTICES)))
    spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {(r.doc_id, r.license) for r in document_licenses(spark, str(tmp_path)).collect()}
    for k, (text, licenses) in enumerate(cases):
        assert {name for doc, name in found if doc == k} == licenses, text
