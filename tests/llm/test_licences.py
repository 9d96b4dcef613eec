"""Licence notices put into made-up texts are found, and other texts left alone."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from trendlens.llm import licences

NOTICES = {"MIT": "© 2021 Erika Mustermann. Released under the MIT License.",
           "GPL": "This work is licensed under the GNU General Public License, version 2.",
           "CC": "licensed under CC BY-NC 3.0.", "Apache": "Licensed under the Apache License, Version 2.0.",
           "reserved": "© 2021 Erika Mustermann. All rights reserved.", "ISC": "Released under the ISC License.",
           "AGPL": "This work is licensed under the GNU Affero General Public License, version 3.",
           "EPL": "Licensed under the Eclipse Public License, version 1.0."}
PLAIN = ["The MIT student has a driving license.", "This work is licensed by nobody under the sun.", "", "under the",
         "Apache helicopters fly.", "All tables are reserved tonight."]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    parts = ["the", "of", "and", "thing", "is", "released", "under", "work", "this", "nder", "ation", "free", "license"]
    filler = [" ".join(rng.choices(parts, k=12)) for _ in range(400)]
    rows = [(i, "\n".join([filler[i], notice, filler[i + 1]]), "x") for i, notice in enumerate(NOTICES.values())]
    rows += [(10 + i, text, "x") for i, text in enumerate([*PLAIN, None, *filler])]
    return spark.createDataFrame(rows, "doc_id long, text string, family string")


def test_notices_are_found_and_confirmed(docs):
    rows = licences.licence_notices(docs).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in rows if r["confirmed"]} == {
        (i, 1, family) for i, family in enumerate(NOTICES)}
    assert all(0.5 < r["probability"] <= 1 and 0 <= r["similarity"] <= 1 for r in rows)
    assert len(rows) < 20


WRAPPED = """Copyright (c) 2020 Erika Mustermann

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""


def test_wrapped_short_and_double_notices_without_ids(spark, docs):
    texts = [(None, WRAPPED), (7, "# SPDX-License-Identifier: MIT"), (7, "Distributed under the Apache license."), (None, None),
             (8, "Dual-licensed under MIT and Apache 2.0"), (9, "Nothing to see here.\n" * 9)]
    rows = licences.licence_notices(spark.createDataFrame(texts, "doc_id long, text string"), licences.learn_licences(docs)).collect()
    found = [(r["doc_id"], r["family"]) for r in rows if r["confirmed"]]
    assert sorted(found, key=str) == sorted([(None, "MIT"), (7, "MIT"), (7, "Apache"), (8, "MIT"), (8, "Apache")], key=str)
    assert next(r["lines"] for r in rows if r["doc_id"] is None) >= 5


def test_word_runs(spark):
    frame = spark.createDataFrame([("A b, c 12.5",), ("one",), ("",)], "line string")
    frame = licences._features(frame.select("line", licences.words(F.col("line")).alias("words")))
    rows = {r["line"]: r for r in frame.select("*", licences._long_runs(F.col("words")).alias("long")).collect()}
    assert rows["A b, c 12.5"]["words"] == ["a", "b", "c", "0", "0"] and len(rows["A b, c 12.5"]["runs"]) == 7
    assert rows["A b, c 12.5"]["long"] == ["a b c 0 0"]
    assert rows["one"]["runs"] == rows[""]["runs"] == []


def test_documents_table_and_empty_table(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r["doc_id"] for r in licences.document_licences(spark, folder).where("confirmed").collect()}
    text = F.lower("text")
    marked = text.rlike(r"released under the mit|licensed under (cc by|the apache|the gnu)|all rights reserved")
    want = {r["doc_id"] for r in spark.read.parquet(folder + "/documents.parquet").where(marked).collect()}
    assert found == want and want
    assert licences.licence_notices(docs.limit(0)).count() == 0
