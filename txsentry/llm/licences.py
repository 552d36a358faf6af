"""Licence notices in texts: a trained paragraph classifier, confirmed against templates.

Sparse word n-grams feed a logistic regression over licence families, notices of other
licences, and sentences that grant nothing. Its probabilities are calibrated on sentences
worded in ways that it wasn't fitted on. A predicted family counts only if the paragraph
also has one of its telling words (its name, or a word of a licence text that doesn't name
itself) and shares enough words with one of its templates. Other paragraphs that speak of a
licence, of copyright or of a missing warranty are notices of an unknown licence, unless the
classifier takes them for a mere mention. A paragraph with neither kind of word can be neither,
so it is left out before the model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Common notices of each family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License.",
               "This software is released under the Apache 2.0 licence.", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Distributed under the MIT licence, see the file LICENSE.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
            "to deal in the Software without restriction"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "Licensed under the GPL, version 2 or later.", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "bsd": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Released under the BSD 3-Clause License.", "Distributed under the terms of the BSD licence.", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "cc": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "Text is available under the Creative Commons Attribution-ShareAlike License.", "SPDX-License-Identifier: CC-BY-4.0"],
    "cc0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal.",
            "SPDX-License-Identifier: CC0-1.0"],
    "lgpl": ["Licensed under the LGPL, version 2.1 or later.", "This library is licensed under the GNU Lesser General Public License, version 3.",
             "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
             "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "agpl": ["Licensed under the AGPL, version 3.", "This work is licensed under the GNU Affero General Public License, version 3.",
             "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
             "SPDX-License-Identifier: AGPL-3.0-only"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0.",
                "Released under the MPL 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "eclipse": ["This program is made available under the terms of the Eclipse Public License 2.0.", "Licensed under the Eclipse Public License.",
                "Released under the EPL 2.0.", "SPDX-License-Identifier: EPL-2.0"],
    "isc": ["Released under the ISC License.", "Licensed under the terms of the ISC licence.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense"],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020 by the authors. All rights reserved.", "Alle Rechte vorbehalten.",
                            "Todos los derechos reservados.", "Tous droits réservés."],
}
#: How notices name the licences.
TITLES = {"apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 licence"], "mit": ["MIT License", "MIT licence", "MIT/X11 license"],
          "gpl": ["GNU General Public License, version 2", "GPL, version 3", "GNU GPL v3 or later"], "bsd": ["BSD 2-Clause License", "New BSD License", "BSD licence"],
          "cc": ["Creative Commons Attribution 3.0 License", "CC BY 4.0 licence", "CC BY-NC-SA 4.0 license"], "cc0": ["CC0 1.0 Universal dedication", "CC0 1.0 licence"],
          "lgpl": ["GNU Lesser General Public License, version 2.1", "LGPL, version 3", "GNU LGPL v3"],
          "agpl": ["GNU Affero General Public License, version 3", "AGPL, version 3", "GNU AGPL v3"],
          "mozilla": ["Mozilla Public License, version 2.0", "MPL 2.0", "Mozilla Public License 1.1"],
          "eclipse": ["Eclipse Public License, version 1.0", "EPL 2.0", "Eclipse Public License 2.0"], "isc": ["ISC License", "ISC licence"],
          "unlicense": ["Unlicense"], "unknown": ["Acme Public License 1.1", "Example Software License", "Sample Community Licence, version 2", "licence of its publisher"]}
#: Sentences that grant a licence and sentences that only speak of one. The last two of each serve for calibration alone.
GRANTS = ["Licensed under the {}.", "Released under the {}.", "This software is distributed under the terms of the {}.", "This work is licensed under the {}.",
          "This file is available under the {}; see LICENSE for details.", "Published under the {}.", "You may use this package under the {}."]
TALK = ["Many people have never read the {}.", "She wrote her thesis about the {}.", "The speaker compared the {} with older ones.", "Lawyers disagree about the {}.",
        "The history of the {} fills two books.", "An article on the {} was in last week's paper.", "He has printed the {} on a shirt.", "Is there a translation of the {} yet?",
        "Nobody at the meeting had heard of the {} before.", "What does the {} say about patents?", "They argued for an hour about the {}.", "A short history of the {} was printed last year."]
HELD_OUT = 2
#: Telling words; a notice holds one of its family's.
NAMES = {"apache": ["apache"], "mit": ["mit", "hereby"], "gpl": ["gpl", "gnu"], "bsd": ["bsd", "redistribution"], "cc": ["cc", "creative"],
         "cc0": ["cc0"], "lgpl": ["lgpl", "lesser"], "agpl": ["agpl", "affero"], "mozilla": ["mozilla", "mpl"], "eclipse": ["eclipse", "epl"],
         "isc": ["isc", "fee"], "unlicense": ["unlicense", "unencumbered"], "all-rights-reserved": ["reserved", "vorbehalten", "reservados", "réservés"]}
#: Notices of licences without a family of their own; the names and holders are examples.
UNLISTED = ["Licensed under the Acme Public License, version 1.1.", "Released under the Example License.", "This work is distributed under the terms of its own licence.",
            "The software is provided \"as is\", without warranty of any kind.", "This program comes without any warranty.", "Provided as is.",
            "THE PROGRAM IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND", "Use of this file is subject to the licence agreement.",
            "See the file LICENSE for the terms of use.", "Veröffentlicht unter der Beispiel-Lizenz.",
            *(f"SPDX-License-Identifier: {name}" for name in ("Zlib", "BSL-1.0", "Artistic-2.0", "PHP-3.01", "OFL-1.1", "Python-2.0")),
            *(form.format(year, holder) for form in ("Copyright (c) {} {}", "Copyright {} {}", "© {} {}")
              for year, holder in ((1998, "Jane Doe"), (2012, "Hans Muster"), (2019, "The Example Authors"), (2016, "The Sample Project Contributors"), (2021, "Some Company, Inc."), (2023, "Mary Major")))]
#: Sentences that name a family or speak of licences without granting one.
OTHERS = ["The Apache helicopter landed near the river.", "She studied physics at MIT and later taught there.",
          "Mit dem Zug fahren wir nach Berlin.", "The gnu is a large antelope of the plains.", "Please send the letter in cc to the office.",
          "Creative people often work at night.", "He lost his driving licence last year.", "The committee released the report under pressure.",
          "BSD was written at a university.", "The licence fee pays for public radio.", "Er kommt mit der neuen Version.", "GNU stands for a recursive name.",
          "The parties hereby agree to the terms of this contract.", "Permission is hereby refused to any person without a ticket.",
          "The redistribution of land was permitted under certain conditions.", "Redistribution of wealth is a matter of politics.",
          "She renewed her fishing licence in spring.", "You need a licence to drive a lorry.", "The pub lost its licence to sell beer.",
          "Copyright law differs between countries.", "The judge spoke about copyright for an hour.", "The table was reserved for two.",
          "The meal was provided as is usual on such flights.", "He bought the car without a warranty.",
          "They watched the eclipse from the hill.", "The lesser evil won.", "The fee was too high for most people."]
MENTION, UNKNOWN = "mention", "unknown"
CLASSES = [MENTION, *TEMPLATES, UNKNOWN]
#: From 1 up: the held-out sentences are simpler than real ones, so they may make the classifier less sure but not surer.
TEMPERATURES = [1.2**i for i in range(16)]
FEATURES = 1 << 12
LEAST_PROBABILITY, LEAST_SHARED = 0.5, 0.5
_NAMED = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(n for names in NAMES.values() for n in names) + r")(?![\p{L}\p{N}])"
#: What a notice of any licence speaks of.
_GENERAL = r"(?i)licen[sc]|lizenz|copyright|©|\bspdx\b|rights reserved|provided\W+as\W+is\b|without\W+(?:any\W+)?warrant"
#: The end of a line that was wrapped: a long line, no end of a sentence, and text on the next line.
_WRAPPED = r"(?m)^([^\n]{40,}[^\r\n.!?:;])\r?\n(?=\S)"
_JOINT = "\x0b"


def _words(column: str):
    return F.filter(F.split(F.lower(column), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def labelled_sentences(spark: SparkSession, *, held_out: bool) -> DataFrame:
    """``paragraph, label, words``: sentences to fit on, or those worded otherwise, to calibrate with.

    A label is a place in ``CLASSES``.
    """
    part = slice(-HELD_OUT, None) if held_out else slice(-HELD_OUT)
    others = [(text, 0) for text in OTHERS] + [(text, CLASSES.index(UNKNOWN)) for text in UNLISTED]
    rows = [(form.format(title), CLASSES.index(family)) for family, titles in TITLES.items() for title in titles for form in GRANTS[part]]
    rows += [(form.format(title), 0) for titles in TITLES.values() for title in titles for form in TALK[part]]
    rows += others[::5] if held_out else [row for i, row in enumerate(others) if i % 5]
    if not held_out:
        rows += [(text, CLASSES.index(family)) for family, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame([(text, float(label)) for text, label in rows], "paragraph string, label double").coalesce(1).withColumn("words", _words("paragraph"))


def _chance(scores, of, temperature: float):
    """Probability of one class, given the scores of all; a higher temperature makes it less sure."""
    return 1 / F.aggregate(scores, F.lit(0.0), lambda total, score: total + F.exp((score - of) / temperature))


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """Fit the classifier, and the temperature at which its probabilities fit the held-out sentences best."""
    steps = [NGram(n=2, inputCol="words", outputCol="pairs"),
             HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="word_counts"),
             HashingTF(numFeatures=FEATURES, binary=True, inputCol="pairs", outputCol="pair_counts"),
             VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
             LogisticRegression(family="multinomial", regParam=0.003, maxIter=60)]
    model = Pipeline(stages=steps).fit(labelled_sentences(spark, held_out=False))
    judged = model.transform(labelled_sentences(spark, held_out=True)).select(vector_to_array("rawPrediction").alias("scores"), F.col("label").cast("int"))
    losses = judged.agg(*(F.avg(-F.log(_chance(F.col("scores"), F.col("scores")[F.col("label")], t))).alias(str(t)) for t in TEMPERATURES)).first()
    return model, min(TEMPERATURES, key=lambda t: losses[str(t)])


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, family, notices, probability`` for each licence family granted in a document.

    Paragraphs are lines, and runs of lines that were wrapped; of a run, the whole and its lines are
    judged. ``notices`` counts them, ``probability`` is the surest one's. Notices that fit no family
    have the family ``unknown``, and the probability that they are more than a mention. A null text
    has no notices; rows with the same ``doc_id`` are counted together.
    """
    def speaks(column: str):
        return F.col(column).rlike(_NAMED) | F.col(column).rlike(_GENERAL)

    runs = (docs.select("doc_id", "text").where(speaks("text"))
            .select("doc_id", F.posexplode(F.split(F.regexp_replace("text", _WRAPPED, f"$1{_JOINT}"), r"\n")).alias("place", "run")).where(speaks("run")))
    lines = runs.select("doc_id", "place", F.xxhash64("run").alias("run_hash"), "run",
                        F.explode(F.array_distinct(F.concat(F.array("run"), F.split("run", _JOINT)))).alias("paragraph")).where(speaks("paragraph"))
    model, temperature = train(docs.sparkSession)
    scores = vector_to_array("rawPrediction")
    judged = model.transform(lines.withColumn("whole", F.col("paragraph") == F.col("run")).drop("run").withColumn("words", _words("paragraph"))).select(
        "doc_id", "place", "run_hash", "whole", "words", F.array(*map(F.lit, CLASSES))[F.col("prediction").cast("int")].alias("family"),
        _chance(scores, F.array_max(scores), temperature).alias("probability"), (1 - _chance(scores, scores[0], temperature)).alias("granted"),
        F.col("paragraph").rlike(_GENERAL).alias("general"))

    def shares(family: str):
        known = [F.array_distinct(_words_of(text)) for text in TEMPLATES[family]]
        shared = F.greatest(*(F.size(F.array_intersect("words", k)) / F.size(k) for k in known))
        return (F.col("family") == family) & (shared >= LEAST_SHARED) & F.arrays_overlap("words", F.array(*map(F.lit, NAMES[family])))

    confirmed = (F.col("probability") >= LEAST_PROBABILITY) & reduce(lambda a, b: a | b, map(shares, TEMPLATES))
    unknown = F.col("general") & (F.col("granted") >= LEAST_PROBABILITY)
    notices = judged.withColumn("confirmed", confirmed).where(F.col("confirmed") | unknown).select(
        "doc_id", "place", "run_hash", "whole", F.when(F.col("confirmed"), F.col("family")).otherwise(UNKNOWN).alias("family"),
        F.when(F.col("confirmed"), F.col("probability")).otherwise(F.col("granted")).alias("probability"))
    # What names no licence in a run that has a known one belongs to that notice.
    run = ["doc_id", "place", "run_hash"]
    found = notices.groupBy(*run, "family").agg(F.greatest(F.count_if("whole"), F.count_if(~F.col("whole"))).alias("notices"),
                                                F.max("probability").alias("probability"))
    named = F.max(F.col("family") != UNKNOWN).over(Window.partitionBy(*run))
    return (found.withColumn("named", named).where((F.col("family") != UNKNOWN) | ~F.col("named"))
            .groupBy("doc_id", "family").agg(F.sum("notices").alias("notices"), F.max("probability").alias("probability")))


def _words_of(text: str):
    return F.filter(F.split(F.lower(F.lit(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
