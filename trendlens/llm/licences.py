"""Licence notices in texts: a trained classifier of paragraphs, confirmed by comparison with templates.

A line of text is described by its runs of two and three words.
A sparse multinomial logistic regression, trained on variants of the templates
below and on paragraphs of the corpus, weighs them for each licence family
against the class ``unknown``. A second, one-variable regression on held-out
lines turns the lead over ``unknown`` into a calibrated probability.

Lines that are more likely than not to belong to a notice are joined with their
neighbours of that kind, as licence files wrap their text. The whole is compared by
runs of five words with the templates of the families that its lines resemble or that
it names. A family is confirmed if the two share at least 0.8 of the runs of the
shorter one. A template of fewer than five words must occur as a whole. A notice
counts for the family it resembles most, and for all others that it names.

Everything runs as DataFrame expressions: weights are a small table, and scoring is
a join with it and a sum. Null and empty texts have no notices. Every row is treated
by itself, also if its id is missing or repeated.
"""

from __future__ import annotations

import json
import textwrap
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from trendlens.llm.row_keys import with_places
from trendlens.llm.samples import learning_rows, stretches
from trendlens.runtime import ensure_checkpoint_dir, run_folder
from trendlens.sources.sinks import replace_table
from trendlens.sources.tables import table_path

#: Customary notices of well-known licences.
TEMPLATES = {
    "MIT": ["Released under the MIT License.",
            "This project is licensed under the MIT License - see the LICENSE file for details.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the Software."],
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version."],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"],
    "BSD": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "MPL": ["Released under the Mozilla Public License, version 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."],
    "public domain": ["This is free and unencumbered software released into the public domain.",
                      "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"],
    "EPL": ["Licensed under the Eclipse Public License, version 2.0.",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "EUPL": ["Licensed under the European Union Public Licence, version 1.2.", "Licensed under the EUPL, version 1.2."],
    "CDDL": ["Licensed under the Common Development and Distribution License, version 1.0.",
             "The contents of this file are subject to the terms of the Common Development and Distribution License"],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Boost": ["Distributed under the Boost Software License, Version 1.0."],
    "zlib": ["Released under the zlib License.",
             "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software."],
    "Artistic": ["Licensed under the Artistic License 2.0."],
    "reserved": ["All rights reserved.",
                 "No part of this publication may be reproduced, distributed or transmitted in any form or by any means "
                 "without the prior written permission of the publisher."],
}
#: What short notices call a family, and the phrases around such a name, which confirm it.
NAMES = {"MIT": ["MIT"], "Apache": ["Apache"], "GPL": ["GPL", "GNU General Public"], "LGPL": ["LGPL", "GNU Lesser General Public"],
         "BSD": ["BSD"], "MPL": ["MPL", "Mozilla Public"], "CC": ["CC BY", "Creative Commons"], "AGPL": ["AGPL"], "EPL": ["EPL"],
         "EUPL": ["EUPL"], "CDDL": ["CDDL"], "ISC": ["ISC"], "Boost": ["Boost Software"], "zlib": ["zlib"], "Artistic": ["Artistic"]}
PHRASES = ["{} License", "{} licensed", "under {}", "{} or", "or {}", "{} and", "and {}", "License-Identifier: {}"]
#: Sentences that share words with notices but are none.
OTHERS = ["Please bring your driving license and the vehicle papers.", "The restaurant lost its license under the new law.",
          "She studied at MIT before she moved to Boston.", "The general public is invited to the free concert.",
          "The Apache people live in the south of the country.", "The version of the report released last year is out of date.",
          "He was granted permission to use the library free of charge.", "This work is done under the terms of the contract.",
          "She reserved all rooms of the hotel.", "Human rights are for all people.", "All seats are reserved for members.",
          "Creative people share their work with the public.", "All conditions must be met before the redistribution of land."]
UNKNOWN = "unknown"
#: Bounds of what is learned from: documents of the corpus, their characters, and word runs with a weight.
LEARN_DOCS, LEARN_CHARS, MOST_WEIGHTS = 600, 5000, 20_000
SIMILARITY, RUN = 0.8, 5


def _small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def words(paragraph: Column) -> Column:
    """Lower-case words, with each number as 0, so that versions and years don't matter."""
    return F.filter(F.split(F.regexp_replace(F.lower(paragraph), "[0-9]+", "0"), r"[^\p{L}0-9]+"), lambda w: w != "")


def _from(array: Column, start: int) -> Column:
    return F.slice(array, F.lit(start), F.greatest(F.size(array) - start + 1, F.lit(0)))


def _joined(left: Column, right: Column, skip: int) -> Column:
    """A hash for each element of ``left`` with the word that follows it, ``skip`` places on in ``right``."""
    after = _from(right, skip + 1)
    return F.zip_with(F.slice(left, F.lit(1), F.size(after)), after, lambda a, b: F.xxhash64(a, b))


def _features(paragraphs: DataFrame) -> DataFrame:
    """Adds ``runs``: hashes of all runs of two and three of the paragraph's ``words``."""
    return (paragraphs.withColumn("pairs", _joined(F.col("words"), F.col("words"), 1))
            .withColumn("runs", F.concat("pairs", _joined(F.col("pairs"), F.col("words"), 2))).drop("pairs"))


def _long_runs(array: Column, size: int = RUN) -> Column:
    """Distinct runs of ``size`` words; all words, if there are fewer."""
    places = F.sequence(F.lit(1), F.greatest(F.size(array) - size + 1, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda k: F.array_join(F.slice(array, k, F.lit(size)), " ")))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [{"family": family, "template": text} for family, texts in TEMPLATES.items() for text in texts]
    rows += [{"family": family, "template": phrase.format(name)} for family, names in NAMES.items() for name in names for phrase in PHRASES]
    return _small_table(spark, rows, "family: string, template: string").select(
        "family", "template", words(F.col("template")).alias("template_words"),
        _long_runs(words(F.col("template"))).alias("template_runs"))


def _whole(array: str) -> Column:
    return F.concat(F.lit(" "), F.array_join(array, " "), F.lit(" "))


def _named(array: str) -> Column:
    """The families that a list of words names."""
    names = [F.when(_whole(array).contains(f" {name.lower()} "), F.lit(family)) for family, some in NAMES.items() for name in some]
    return F.array_compact(F.array(*names))


def _compared(notices: DataFrame) -> DataFrame:
    """One row per notice and family: the most similar one, and others that are named in a customary phrase.

    ``notices`` has the columns id, place, lines, probability, words and ``families``, those to compare with.
    """
    shared = F.size(F.array_intersect("own_runs", "template_runs"))
    short = F.size("template_words") < RUN
    part = (F.when(short, _whole("words").contains(_whole("template_words")).cast("double"))
            .otherwise(shared / F.least(F.size("own_runs"), F.size("template_runs"))))
    rows = notices.withColumn("own_runs", _long_runs(F.col("words"))).withColumn("family", F.explode("families"))
    # Among equals, the longer template says more.
    best = F.max(F.struct(part.alias("similarity"), F.size("template_words").alias("size"), "template"))
    named = F.max(short & (part == 1)).alias("named")
    notice = ["id", "place", "lines", "probability"]
    found = (rows.join(F.broadcast(_templates(notices.sparkSession)), "family").groupBy(*notice, "family").agg(best.alias("best"), named)
             .groupBy(*notice).agg(F.collect_list(F.struct("best", "family", "named")).alias("found")))
    kept = F.filter("found", lambda f: f["named"] | (f == F.array_max("found")))
    return found.select(*notice, F.inline(kept)).select(*notice, "family", "best.template", "best.similarity")


def _examples(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """family, words and test: variants of the templates, and paragraphs of the corpus that are like none."""
    around = [("", ""), ("Copyright (c) 2019 Jane Doe. ", ""), ("", " All rights reserved."), ("Note: ", " Thank you."),
              ("The following text is not mine. ", ""), ("", " See the website for more details."),
              ("// ", ""), ("* ", " *"), ("This file is part of the project. ", "")]
    made = [{"family": family, "text": before + text[:max(30, int(len(text) * part))] + after, "test": k % 3 == 2}
            for family, texts in TEMPLATES.items() for text in texts for k, (before, after) in enumerate(around)
            for part in (1, 0.8)]
    made += [{"family": family, "text": line, "test": k % 3 == 2} for family, texts in TEMPLATES.items() for text in texts
             for width in (60, 72, 80) for k, line in enumerate(textwrap.wrap(text, width)) if len(text) > width and len(line) > 30]
    made += [{"family": family, "text": text.format(name), "test": k % 3 == 2} for family, names in NAMES.items() for name in names
             for k, text in enumerate(["SPDX-License-Identifier: {}", "Distributed under the {} license.", "Dual-licensed under {}",
                                       "// SPDX-License-Identifier: {}-2.0", "{} licensed", "License: {}"])]
    made += [{"family": UNKNOWN, "text": text, "test": k % 3 == 2} for k, text in enumerate(OTHERS)]
    known = _small_table(docs.sparkSession, made, "family: string, text: string, test: boolean").select(
        "family", words(F.col("text")).alias("words"), "test")
    lines = (learning_rows(docs.select(F.col(id_col).alias("id"), stretches(F.col(text_col), LEARN_CHARS, 5).alias("text")), "id", LEARN_DOCS)
             .select("id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .select("id", "place", words(F.col("line")).alias("words")).where(F.size("words") > 0))
    runs = F.broadcast(_templates(docs.sparkSession).select(F.explode("template_runs").alias("run")).distinct())
    own = F.flatten(F.array(*[_long_runs(F.col("words"), size) for size in range(1, RUN + 1)]))  # templates may be short
    notices = (lines.select("id", "place", F.explode(own).alias("run"))
               .join(runs, "run").select("id", "place").distinct())
    corpus = lines.join(notices, ["id", "place"], "left_anti").select(
        F.lit(UNKNOWN).alias("family"), "words", (F.pmod(F.xxhash64("words"), F.lit(3)) == 2).alias("test"))
    return _features(known.unionByName(corpus))


class LicenceModel(NamedTuple):
    weights: DataFrame  #: run, and its weight for each family, relative to the class of unknown paragraphs
    bias: list[float]  #: of each family
    slope: float  #: with ``level``: from a lead over ``unknown`` to a calibrated probability
    level: float


def _leads(paragraphs: DataFrame, weights: DataFrame, bias: list[float]) -> DataFrame:
    """id, place, family and lead of the best family, for paragraphs that have a run with a weight.

    The others hold nothing that any notice holds, so they are unknown.
    """
    scores = [F.struct((F.sum(F.col("weights")[k]) + F.lit(bias[k])).alias("lead"), F.lit(family).alias("family"))
              for k, family in enumerate(TEMPLATES)]
    # Plain explode would first filter on the size of the runs, which computes them, and the words, several times over.
    return (paragraphs.select("id", "place", F.explode_outer("runs").alias("run")).join(F.broadcast(weights), "run")
            .groupBy("id", "place").agg(F.greatest(*scores).alias("best")).select("id", "place", "best.*"))


def learn_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenceModel:
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    classes = F.array(*[F.lit(family) for family in (UNKNOWN, *TEMPLATES)])
    rows = (_examples(docs, id_col, text_col)
            .select((F.array_position(classes, F.col("family")) - 1).cast("double").alias("label"), "runs", "test",
                    F.col("runs").cast("array<string>").alias("terms"), F.monotonically_increasing_id().alias("id"))
            .checkpoint(eager=True))
    learned = rows.where("not test")
    counter = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=MOST_WEIGHTS).fit(learned.where("label > 0"))
    model = LogisticRegression(maxIter=40, regParam=1e-3, elasticNetParam=0.5, family="multinomial").fit(counter.transform(learned))
    lead = (model.coefficientMatrix.toArray() - model.coefficientMatrix.toArray()[0])[1:].T
    bias = (model.interceptVector.toArray() - model.interceptVector[0])[1:].tolist()
    weights = _small_table(spark, [{"run": int(run), "weights": w} for run, w in zip(counter.vocabulary, lead.round(5).tolist()) if any(w)],
                           "run: bigint, weights: array<double>")
    held = (_leads(rows.where("test").withColumn("place", F.lit(0)), weights, bias).join(rows.select("id", "label"), "id")
            .select("lead", (F.col("label") > 0).cast("double").alias("label")))
    level = LogisticRegression(regParam=1e-3).fit(VectorAssembler(inputCols=["lead"], outputCol="features").transform(held))
    return LicenceModel(weights, bias, float(level.coefficients[0]), float(level.intercept))


def licence_notices(docs: DataFrame, model: LicenceModel | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per likely notice and family: id, first line (``paragraph``, from 0) and number of lines, family, highest
    probability of a line, most similar template, similarity, confirmed.
    """
    model = model or learn_licences(docs, id_col, text_col)
    spark = docs.sparkSession
    docs, row = with_places(docs.select(F.col(id_col).alias("name"), F.col(text_col).alias("text")))
    texts = docs.select("name", "text", row.alias("id"))

    def lines(rows: DataFrame) -> DataFrame:
        return rows.select("id", F.posexplode_outer(F.split("text", "\n")).alias("place", "line"))

    chance = 1 / (1 + F.exp(-(F.col("lead") * model.slope + model.level)))
    scored = _leads(_features(lines(texts).select("id", "place", words(F.col("line")).alias("words"))), model.weights, model.bias)
    # Written, so that Spark sees how few lines are left before it plans how to fetch their texts again.
    likely = replace_table(scored.withColumn("probability", chance).where("probability > 0.5"), run_folder(spark, "licence-notices"))
    ids = likely.select("id").distinct()
    again = lines(texts.join(ids, "id", "left_semi")).join(likely, ["id", "place"]).withColumn("words", words(F.col("line")))
    stretch = F.col("place") - F.row_number().over(Window.partitionBy("id").orderBy("place"))
    notices = (again.withColumn("stretch", stretch).groupBy("id", "stretch")
               .agg(F.min("place").alias("place"), F.count("*").alias("lines"), F.max("probability").alias("probability"),
                    F.collect_set("family").alias("families"), F.sort_array(F.collect_list(F.struct("place", "words"))).alias("parts"))
               .withColumn("words", F.flatten("parts.words")).withColumn("families", F.array_union("families", _named("words"))))
    names = texts.select("id", "name").join(ids, "id", "left_semi")
    return _compared(notices).join(names, "id").select(
        F.col("name").alias(id_col), F.col("place").alias("paragraph"), "lines", "family", "probability", "template", "similarity",
        (F.col("similarity") >= SIMILARITY).alias("confirmed"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return licence_notices(spark.read.parquet(table_path(folder, "documents")))
