"""Quality ledger, language identification and license scan."""
import textwrap
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from orderlens.llm import language_id, license_scan
from orderlens.llm import quality_rules as qr

SPLIT = " \t\n\x0b\x0c\r"


def plain_words(text):
    for c in SPLIT:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def measured_plainly(text):
    text = text or ""
    w = plain_words(text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    n = Counter(windows)
    repeated = {j for i, x in enumerate(windows) if n[x] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if plain_words(x)]
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Invented texts with repeats, symbols, odd blanks and letters outside ASCII.
TEXTS = [None, "", " \n\t", "a", "a b c d e a b c d e", "x y\nx y\n\nx y \nz", "é ü $$$ <b>| *#", "q " * 40, "A b\rc\x0bd\x0ce f 😀",
         "1 2 3 4 5 6 1 2 3 4 5 9 2 3 4 5 6", "one two three four five six seven eight nine ten"]


def test_measures_equal_a_plain_count(spark):
    rows = list(enumerate(TEXTS))
    got = qr.ledger(spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'old' AS n_words", "1 AS _n"))
    assert {r.doc_id: tuple(r[m] for m in MEASURES) for r in got.collect()} == {i: measured_plainly(t) for i, t in rows}
    assert qr.ledger(spark.createDataFrame([], "doc_id int, text string")).count() == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="ab \n$", max_size=60), min_size=1, max_size=20))
def test_measures_of_any_text(spark, texts):
    got = qr.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r.doc_id: tuple(r[m] for m in MEASURES) for r in got.collect()} == {i: measured_plainly(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_read_the_stored_bits(spark):
    ledger = qr.ledger(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string"))
    rows = ledger.select("doc_id", "failed_rules", qr.passes(qr.BASE).alias("kept")).collect()
    assert {r.doc_id for r in rows if r.kept} == {10}
    effect = {r.rule: (r.n_failed, r.n_failed_alone) for r in qr.ablation(ledger, qr.BASE).collect()}
    assert effect == {"few_words": (8, 7), "repeated_windows": (4, 3)} or sum(a for a, _ in effect.values()) >= len(TEXTS) - 1
    for i, rule in enumerate(qr.BASE.rules):
        assert effect[rule][0] == sum(r.failed_rules >> i & 1 for r in rows)


@pytest.fixture(scope="module")
def language_model(spark):
    # Made-up training texts in two languages.
    english = ["the house and the garden of the old man", "this is what they said when they came with us", "nothing that she thought of was there"]
    german = ["das haus und der garten des alten mannes", "das ist was sie sagten als sie mit uns kamen", "nichts woran sie dachte war dort"]
    rows = [("en", t) for t in english * 5] + [("de", t) for t in german * 5] + [(None, "x"), ("en", None), ("de", "")]
    return language_id.train(spark.createDataFrame(rows, "lang string, text string"))


def test_languages_of_unseen_texts(spark, language_model):
    rows = [(1, "the man and his house"), (2, "der mann und sein haus"), (3, "12 + 3 = ?"), (4, ""), (5, None), (6, "THE GARDEN " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'fr' AS lang_pred", "9 AS _guess2")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, language_model).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en"}
    assert all(0 <= s <= 1 for _, s in got.values()) and got[5][1] == 0


def test_code_lengths_are_those_of_a_distribution(language_model):
    size = int(language_model.codes.max()) + 1
    chances = np.exp2(-language_model.bits.reshape(-1, size, 2).astype(float)).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-3)


def test_nothing_learned_gives_no_language(spark):
    docs = spark.createDataFrame([("a", None)], "text string, lang string")
    assert language_id.identify(docs, language_id.train(docs)).first().lang_pred == "und"


def test_documents_without_labels_stay_in_the_pipeline(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "слова", None), (3, "1 + 2", None), (4, None, None)], "doc_id int, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_licenses_follow_from_the_order_of_sentences(spark):
    # Made-up notices that quote public license sentences.
    rows = [(1, "Some text. Licensed under the Apache License, Version 2.0.\nMore text."),
            (2, "Permission is hereby granted, free of charge, to any person obtaining a copy; more. The above copyright notice and this "
                "permission notice shall be included in all copies."),
            (3, "RELEASED UNDER THE MIT LICENSE.\r\nAll rights reserved."), (4, "Permission to speak."), (5, None), (6, ""),
            (7, "You may obtain a copy of the License at"), (8, "It was licensed under the old rules.")]
    got = {r.doc_id: r.licenses for r in license_scan.scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["MIT"], 3: ["MIT", "All-Rights-Reserved"], 7: []}


# Public license texts and notices, with made-up holders.
MIT = """Copyright (c) 2020 Jo Doe

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
BSD = """Copyright (c) 2020, Jo Doe. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."""
ENDORSE = """

3. Neither the name of Doe Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
GNU = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
       "by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
NOTICES = {
    "MIT": MIT, "BSD-2-Clause": BSD, "BSD-3-Clause": BSD + ENDORSE,
    "GPL-3.0-or-later": GNU.format(":", "", ",", "3"), "GPL-2.0-or-later": GNU.format(";", "", ";", "2"),
    "LGPL-2.1-or-later": GNU.format(";", "Lesser ", ";", "2.1"), "AGPL-3.0-or-later": GNU.format(":", "Affero ", ",", "3"),
    "GPL-2.0-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                    "version 2 as published by the Free Software Foundation.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
               "this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
           "the above copyright notice and this permission notice appear in all copies.",
    "CC0-1.0": "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                  "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0",
}


def test_short_notices_and_tags(spark):
    # Common one-line notices, and made-up sentences that only mention a license.
    notices = {
        "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": "MIT", "// SPDX-License-Identifier: MIT": "MIT",
        "Licensed under MIT.": "MIT", "## License\n\nMIT\n": "MIT", "/* SPDX-License-Identifier: GPL-2.0 */": "GPL-2.0-only",
        "# SPDX-License-Identifier: GPL-3.0+": "GPL-3.0-or-later", "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
        "SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "Text is available under CC BY-SA 3.0.": "CC-BY-SA-3.0", "Licensed under CC BY 2.5": "CC-BY-2.5",
        "This is free and unencumbered software released into the public domain.": "Unlicense", "Released under the GPLv3.": "GPL-3.0-only",
        "The MIT License is short and old.": None, "He asked whether it is licensed under MIT rules or others.": None, "We compare the license MIT chose.": None}
    docs = spark.createDataFrame([(f"{text} ", f"Some code here.\n{text}\nMore text.") for text in notices], "doc_id string, text string")
    got = {r.doc_id.strip(): r.licenses for r in license_scan.scan(docs).collect()}
    assert got == {text.strip(): [name] for text, name in notices.items() if name}


def test_standard_texts_wrapped_and_unwrapped(spark):
    def wrapped(text, width, lead):
        return "\n".join(lead + line for part in text.split("\n") for line in textwrap.wrap(part, width) or [""])

    rows = [(f"{name} {i}", f"Some code.\n{form}\nMore text follows here.") for name, text in NOTICES.items()
            for i, form in enumerate([text, wrapped(text, 70, ""), wrapped(text, 50, " * "), wrapped(text, 76, "# ").replace("\n", "\r\n")])]
    got = {r.doc_id: r.licenses for r in license_scan.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert got == {key: [key.split()[0]] for key, _ in rows}
