"""Find licence notices in texts with a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of a paragraph.
Every paragraph is scored. N-grams of nothing but everyday words such as "of the" carry no
weight, so a notice counts as much in a long paragraph as on a line of its own. A family
counts as confirmed only if its probability is above a threshold calibrated on notices
whose wording the fit did not see, and the paragraph shares enough n-grams with one of the
family's own templates.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.staging import parquet_stage, stage_dir

UNKNOWN = "unknown"
# Usual notices of each licence family, in full and by short name.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "mit": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "This project is licensed under the terms of the MIT license.",
            "SPDX-License-Identifier: MIT", "MIT-licensed", "License: MIT", "MIT License"),
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the Apache License, Version 2.0.",
               "Released under the Apache 2.0 license.",
               "SPDX-License-Identifier: Apache-2.0", "Apache-2.0", "Apache-licensed", "License: Apache 2.0"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "Released under the GPL license, version 2 or later.",
            "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only", "GPL-3.0", "GPL-2.0",
            "GPLv3", "GPLv2", "GNU GPL", "GPL-licensed"),
    "lgpl": ("This library is licensed under the GNU Lesser General Public License, version 2.1 or later.",
             "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
             "Released under the LGPL license, version 3.",
             "SPDX-License-Identifier: LGPL-2.1-or-later", "SPDX-License-Identifier: LGPL-3.0-only", "LGPL-3.0", "LGPL-2.1",
             "LGPLv3", "LGPLv2.1", "GNU LGPL", "LGPL-licensed", "GNU Lesser General Public License"),
    "agpl": ("This program is licensed under the GNU Affero General Public License, version 3.",
             "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
             "Released under the AGPL license, version 3.",
             "SPDX-License-Identifier: AGPL-3.0-or-later", "SPDX-License-Identifier: AGPL-3.0-only", "AGPL-3.0", "AGPLv3",
             "GNU AGPL", "AGPL-licensed", "GNU Affero General Public License"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0.",
            "Released under the MPL license, version 2.0.",
            "SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "MPL 2.0", "MPL-licensed", "Mozilla Public License"),
    "epl": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
            "Licensed under the Eclipse Public License, version 1.0.",
            "Released under the EPL license, version 2.0.",
            "SPDX-License-Identifier: EPL-2.0", "EPL-2.0", "EPL-1.0", "EPL-licensed", "Eclipse Public License"),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Licensed under the ISC License.",
            "This package is released under the terms of the ISC license.",
            "SPDX-License-Identifier: ISC", "License: ISC", "ISC-licensed", "ISC License"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Licensed under the 3-clause BSD License.",
            "Use of this source code is governed by a BSD-style license.",
            "SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause", "BSD-2-Clause", "BSD-licensed", "BSD License"),
    "creative_commons": ("Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "Creative Commons Attribution 4.0 International", "SPDX-License-Identifier: CC-BY-4.0",
                         "SPDX-License-Identifier: CC0-1.0", "CC0", "CC BY", "CC BY-SA", "Creative Commons"),
    "proprietary": ("All rights reserved.", "Copyright 2020 the authors. All rights reserved.",
                    "No part of this publication may be reproduced without prior written permission."),
}
# Sentences that use the same words but grant nothing.
OTHERS = ("She got her driving license last week.", "The store was granted a liquor license by the general council.",
          "The public library reserved all the rooms.", "Version 2.0 of the program was released under pressure.",
          "He asked for permission to use the work.", "The copyright trial was a public affair.",
          "The warranty covers all parts.", "They were permitted to copy the source of the story.",
          "The general public reserved its rights to free speech.", "A fishing license is valid in all forms.",
          "The Apache helicopter landed.", "She studied at MIT for a year.", "Er kam mit dem Zug.")
# Words of a notice of whatever licence.
NOTICE_WORDS = ("license", "licensed", "licence", "copyright", "rights", "permission", "redistribution", "redistribute", "gpl",
                "lgpl", "agpl", "bsd", "apache", "permitted", "reproduced", "warranty", "spdx")
# Single words that name a family on their own.
NAMES = ("gpl", "gplv2", "gplv3", "lgpl", "lgplv3", "agpl", "agplv3", "cc0")
TOKEN = r"[0-9]+(?:\.[0-9]+)+|[a-z0-9]+"
LENGTHS = (1, 2, 3)
SHARED = 0.5  # of a template's n-grams, at least, in a confirmed paragraph
FOLDS = 3


def _words(text: str) -> list[str]:
    return re.findall(TOKEN, text.lower())


def _grams(text: str, everyday: set[str]) -> set[str]:
    """Word n-grams that hold more than everyday words."""
    words = _words(text)
    grams = {tuple(words[i:i + n]) for n in LENGTHS for i in range(len(words) - n + 1)}
    return {" ".join(g) for g in grams if set(g) - everyday}


def gram_column(paragraph: Column) -> Column:
    """All word n-grams of a text column; the last ones may repeat."""
    def runs(words: Column, n: int) -> Column:  # the end has shorter ones
        return F.transform(words, lambda w, i: F.concat_ws(" ", w, *[F.get(words, i + k) for k in range(1, n)]))

    def of(words: Column) -> Column:
        return F.concat(*[runs(words, n) for n in LENGTHS])

    words = F.regexp_extract_all(F.lower(paragraph), F.lit(TOKEN), F.lit(0))
    return F.element_at(F.transform(F.array(words), of), 1)  # bound once, so that words are split once


def _examples() -> list[tuple[str, str, int]]:
    """(paragraph, family, fold): notices alone and in other text, and single words. A template is in one fold only."""
    single = sorted({w for texts in TEMPLATES.values() for t in texts for w in _words(t)} - set(NAMES))
    prose = " so ".join(single)  # a long text in which all words of the notices occur, but none of their phrases
    rows = [(prose, UNKNOWN, k) for k in range(FOLDS)] + [(f"the {w} of the", UNKNOWN, i % FOLDS) for i, w in enumerate(single)]
    for family, texts in [*TEMPLATES.items(), (UNKNOWN, OTHERS)]:
        for i, text in enumerate(texts):
            rows += [(p, family, i % FOLDS) for p in (text, f"Distributed under {text}" if family != UNKNOWN else text,
                                                      f"{prose} so {text} So {prose}")]
    return rows


class LicenceClassifier:
    """The fitted regression, its vocabulary and the probability from which a family is believed."""

    def __init__(self, spark: SparkSession):
        everyday = {w for language in ("english", "german") for w in StopWordsRemover.loadDefaultStopWords(language)}
        rows = F.explode(F.array(*[F.struct(F.lit(t).alias("paragraph"), F.lit(f).alias("family"), F.lit(k).alias("fold"))
                                   for t, f, k in _examples()]))
        notices = parquet_stage(spark.range(0, 1, 1, 1).select(rows.alias("r")).select("r.*"), stage_dir(spark, "notices"))
        self.families = [UNKNOWN, *TEMPLATES]
        self.grams = {family: [sorted(_grams(t, everyday)) for t in texts] for family, texts in TEMPLATES.items()}
        vocabulary = sorted({g for texts in self.grams.values() for t in texts for g in t}.union(*(_grams(t, everyday) for t in OTHERS)))
        self.vectors = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features").setBinary(True)
        number = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")) - 1
        examples = self.vectors.transform(notices.select(
            number.cast("double").alias("label"), "fold", gram_column(F.col("paragraph")).alias("grams"))) \
            .select("label", "fold", "features").cache()
        fit = LogisticRegression(regParam=0.002, elasticNetParam=0.1, maxIter=20, family="multinomial").fit
        # Believe what at least 95 of 100 rightly named notices reach when their template is left out of the fit.
        left_out = [fit(examples.where(F.col("fold") != k)).transform(examples.where(F.col("fold") == k)) for k in range(FOLDS)]
        self.least = reduce(DataFrame.unionByName, left_out) \
            .where((F.col("prediction") == F.col("label")) & (F.col("label") > 0)) \
            .agg(F.percentile(F.array_max(vector_to_array("probability")), F.lit(0.05))).first()[0] or 1.0
        self.model: LogisticRegressionModel = fit(examples)
        examples.unpersist()


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per paragraph of ``docs(doc_id, text)`` that looks like a licence notice or uses a notice's words.

    Columns: doc_id, paragraph (its line, from 0), family (``unknown`` unless confirmed),
    likely_family, probability, shared (the largest share of a template's n-grams found) and
    text. Documents without such a paragraph, with a null or an empty text, give no rows.
    """
    classifier = LicenceClassifier(docs.sparkSession)
    paragraphs = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")) \
        .withColumn("grams", gram_column(F.col("text")))
    scored = classifier.model.transform(classifier.vectors.transform(paragraphs)) \
        .where((F.col("prediction") > 0) | F.arrays_overlap("grams", F.array(*map(F.lit, NOTICE_WORDS))))
    likely = F.element_at(F.array(*map(F.lit, classifier.families)), (F.col("prediction") + 1).cast("int"))

    def share(family: str) -> Column:
        return F.greatest(*[F.size(F.array_intersect("grams", F.array(*map(F.lit, grams)))) / F.lit(len(grams))
                            for grams in classifier.grams[family]])

    shared = F.lit(0.0)
    for family in TEMPLATES:
        shared = F.when(F.col("likely_family") == family, share(family)).otherwise(shared)
    out = scored.withColumn("likely_family", likely).withColumn("shared", shared) \
        .withColumn("probability", F.array_max(vector_to_array("probability")))
    confirmed = (F.col("probability") >= classifier.least) & (F.col("shared") >= SHARED)
    return out.select("doc_id", "paragraph", F.when(confirmed, F.col("likely_family")).otherwise(F.lit(UNKNOWN)).alias("family"),
                      "likely_family", "probability", "shared", "text")


def licences_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return scan_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))
