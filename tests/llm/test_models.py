"""Trained operators on made-up pages and notices that their training didn't see."""

import random

from txsentry.llm.language import identify
from txsentry.llm.licences import CLASSES, find_licences, labelled_sentences, train

WORDS = {"en": "the and that with this from have they which would there their about people water after where right think world",
         "de": "der und nicht eine sich auch nach über werden können zwischen während schon immer haben wurde durch gegen unter welche"}


def sentence(rng, lang, n=30):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def test_pages_get_the_language_of_their_text_or_of_their_host(spark, documents):
    rng = random.Random(11)
    labelled = documents([(i, sentence(rng, lang), lang, "web") for i, lang in enumerate(["en", "de"] * 100)])
    rows, want = [], {}
    for i in range(200):
        want[i] = lang = rng.choice(["en", "de"])
        rows.append((i, f"https://{lang}{i % 7}.example/{i}", f'<html lang="{lang}"><body><p>{sentence(rng, lang)}</p></body></html>'))
    rows += [(300, "https://de1.example/empty", ""), (301, "https://en1.example/none", None), (302, None, None), (0, *rows[0][1:])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = identify(pages, labelled).collect()
    assert len(got) == len(rows)
    found = {r.page_id: r.lang for r in got}
    assert all(found[i] == lang for i, lang in want.items())
    assert found[300] == "de" and found[301] == "en" and found[302] in ("en", "de")
    assert identify(pages.limit(0), labelled).count() == 0
    assert {r.lang for r in identify(pages, labelled.limit(0)).collect()} == {None}


def test_notices_are_found_and_mentions_are_not(documents, odd_rows):
    rows = odd_rows + [
        (100, "Some text.\nThis file is released under the MIT License.\nMore text."), (101, "Code licensed under the Apache License, Version 2.0"),
        (102, "My brother works at MIT these days."), (103, "Ich fahre mit dem Rad."), (104, "An Apache helicopter flew by."),
        (105, "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0"),
        (106, "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software"), (107, "I hereby declare the games open."),
        (108, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted"), (109, "Redistribution of income is debated.")]
    found = {(r.doc_id, r.family) for r in find_licences(documents(rows)).collect()}
    assert found == {(100, "mit"), (101, "apache"), (105, "mit"), (105, "apache"), (106, "mit"), (108, "bsd")}
    assert find_licences(documents([])).count() == 0


def test_every_notice_has_a_family_or_is_unknown(documents):
    lines = {"All rights reserved.": "all-rights-reserved", "Copyright 2024 Some Company. All rights reserved.": "all-rights-reserved",
             "This file is licensed under the Mozilla Public License, version 2.0.": "mozilla", "Released under the Eclipse Public License 2.0": "eclipse",
             "This package is released under the ISC license.": "isc", "This code is released under the Unlicense.": "unlicense",
             "Licensed under the LGPL, version 3.": "lgpl", "Licensed under the AGPL, version 3 or later.": "agpl", "This data is released under CC0 1.0.": "cc0",
             "This work is licensed under the GNU General Public License, version 2.": "gpl", "Licensed under CC BY-NC 3.0.": "cc",
             "Licensed under the Artistic License 2.0.": "unknown", "Released under the Boost Software License.": "unknown",
             "SPDX-License-Identifier: PostgreSQL": "unknown", "Copyright (c) 2023 John Smith": "unknown",
             "My sister got her driving licence in June.": None, "The rooms were reserved by phone.": None}
    found = {r.doc_id: r.family for r in find_licences(documents([(i, f"Some text.\n{line}\nMore.") for i, line in enumerate(lines)])).collect()}
    assert {line: found.get(i) for i, line in enumerate(lines)} == lines


def test_wrapped_notices_are_found_once(documents):
    isc = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
           "copyright notice and this permission notice appear in all copies.")
    gnu = "This program is free software: you can redistribute it and/or modify it\nunder the terms of the GNU General Public License as published by\nthe Free Software Foundation."
    texts = [isc, gnu, isc.replace("\n", "\r\n"), f"A story.\n{isc}\nThe end.", 'THE SOFTWARE IS PROVIDED "AS IS".',
             "A long line about nothing at all that has no full stop\nReleased under the MIT License.\nMore."]
    found = sorted((r.doc_id, r.family, r.notices) for r in find_licences(documents(list(enumerate(texts)))).collect())
    assert found == [(0, "isc", 1), (1, "gpl", 1), (2, "isc", 1), (3, "isc", 1), (4, "unknown", 1), (5, "mit", 1)]


def test_classifier_is_right_and_as_sure_as_it_should_be(spark):
    model, temperature = train(spark)
    rows = model.transform(labelled_sentences(spark, held_out=True)).select("label", "prediction").collect()
    assert sum(r.label == r.prediction for r in rows) / len(rows) >= 0.9
    assert {int(r.label) for r in rows} >= {0, len(CLASSES) - 1} and 1 <= temperature < 4
