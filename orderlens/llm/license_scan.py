"""License scan: known license sentences first, then rules over their order.

Texts are brought to a plain form in which known sentences are found wherever a sentence or line
begins, also when they run over several lines. Which license a text states follows from the
sequence of sentences it holds, so a notice of several sentences is one license, and a sentence
that several licenses share counts for none by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import let

# What stands before a license's name: a sentence, a machine-readable tag, or a heading.
SUBJECT = ("(?:(?:(?:(?:this|the|all|our) (?:\\w+ ){1,3}|(?:text|content|code|source code|documentation|data) )(?:is|are) )?(?:licensed|released|distributed|available) under (?:the terms of )?(?:the |an? )?"
           "|(?:spdx license identifier|license) )")
# What may follow any known sentence.
POINTER = "(?: see (?:\\w+ ){1,8}for (?:more |full )?(?:details|information))?"
GNU = "(?:\\w+ ){1,8}(?:is|are) free software you can redistribute (?:it|them) and or modify (?:it|them) under the terms of the gnu "
FSF = "(?: as published by the free software foundation)?"
LATER = " either version {} of the license or at your option any later version"
# Sentences of public licenses and their notices in plain form (lower case, words only) and their identifiers.
# They are regular expressions in which a blank stands for any gap between words; the longer stand before the shorter.
SENTENCES = {
    "licensed under the apache license version 2 0(?: the license)?": "apache-2",
    SUBJECT + "apache(?: software)?(?: license)?(?: version)?(?: v)? ?2(?: 0)?(?: the license| license)?": "apache-2",
    "you may not use this (?:file|work|software) except in compliance with the license": "comply",
    "you may obtain a copy of the license at": "obtain",
    SUBJECT + "(?:mit|expat)(?: license)?": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy(?: of this software and associated documentation files the "
    "software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
    "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to "
    "the following conditions)?": "granted-free",
    "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies"
    "(?: or substantial portions of the software)?": "notice-included",
    "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that "
    "the above copyright notice and this permission notice appear in all copies": "isc",
    "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted": "0bsd",
    SUBJECT + "isc(?: license)?": "isc",
    SUBJECT + "0bsd(?: license)?": "0bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    SUBJECT + "unlicense": "unlicense",
    SUBJECT + "(?:gnu )?lgpl ?v?2 1(?: only)?(?: license)?": "lgpl-2.1",
    SUBJECT + "(?:gnu )?lgpl ?v?2 1 or(?: any)? later(?: version)?": "lgpl-2.1-later",
    # $1 and $2 stand for what the groups of the sentence hold.
    SUBJECT + "(?:gnu )?((?:l|a)?gpl) ?v?([23])(?: 0)?(?: only)?(?: license)?": "$1-$2",
    SUBJECT + "(?:gnu )?((?:l|a)?gpl) ?v?([23])(?: 0)? or(?: any)? later(?: version)?": "$1-$2-later",
    **{GNU + kind + "general public license" + FSF + LATER.format(version): f"{name}-{version[0] if version != '2 1' else '2.1'}-later"
       for kind, name, versions in (("", "gpl", "23"), ("lesser ", "lgpl", ("2 1", "3")), ("library ", "lgpl", "2"), ("affero ", "agpl", "3"))
       for version in versions},
    **{f"(?:{GNU}|{SUBJECT}gnu ){kind}general public license{FSF}(?: version| v) ?{version}(?: 0)?{FSF}(?: only)?": f"{name}-{version.replace(' ', '.')}"
       for kind, name, versions in (("", "gpl", "23"), ("lesser ", "lgpl", ("2 1", "3")), ("affero ", "agpl", "3")) for version in versions},
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "either version 3 of the license or at your option any later version": "version-3-later",
    "either version 2 of the license or at your option any later version": "version-2-later",
    "this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0": "mpl-2",
    SUBJECT + "(?:mozilla public license|mpl)(?: v| version)? ?2 0": "mpl-2",
    "to the extent possible under law (?:\\w+ ){1,12}waived all copyright and related or neighboring rights to (?:\\w+ ?){1,12}": "cc0",
    SUBJECT + "(?:cc0|creative commons zero)(?: v?1 0)?(?: universal)?(?: license)?": "cc0",
    **{SUBJECT + f"(?:cc {short}|creative commons attribution{long}) ([1-4]) ([05])(?: international| unported| generic)?(?: license)?":
       f"cc-{short.replace(' ', '-')}-$1.$2"
       for short, long in (("by nc sa", " noncommercial sharealike"), ("by nc nd", " noncommercial noderivatives"), ("by nc", " noncommercial"),
                           ("by nd", " noderivatives"), ("by sa", " sharealike"), ("by", ""))},
    "redistribution and use in source and binary forms with or without modification are permitted"
    "(?: provided that the following conditions are met)?": "redistribution",
    "neither the names? of (?:\\w+ ){1,12}nor the names of (?:its|their|other|the) (?:\\w+ )?contributors may be used"
    "(?: to endorse or promote products derived from this software without specific prior written permission)?": "no-endorsement",
    SUBJECT + "(?:bsd 3 clause|3 clause bsd|new bsd)(?: license)?": "bsd-3",
    SUBJECT + "(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?": "bsd-2",
    "(?:copyright (?:\\w+ ){1,12})?all rights reserved": "reserved",
}
# Sequences of identifiers and the license each states, the longer before the shorter.
RULES = [
    (("apache-2", "comply", "obtain"), "Apache-2.0"),
    (("granted-free", "notice-included"), "MIT"),
    # The phrase on reserved rights is part of the BSD texts.
    (("reserved", "redistribution", "no-endorsement"), "BSD-3-Clause"),
    (("redistribution", "no-endorsement"), "BSD-3-Clause"),
    (("reserved", "redistribution"), "BSD-2-Clause"),
    (("gpl", "version-3-later"), "GPL-3.0-or-later"),
    (("gpl", "version-2-later"), "GPL-2.0-or-later"),
    (("apache-2",), "Apache-2.0"),
    (("mit",), "MIT"),
    (("gpl-3",), "GPL-3.0-only"),
    (("gpl-2",), "GPL-2.0-only"),
    (("lgpl-3",), "LGPL-3.0-only"),
    (("lgpl-2.1",), "LGPL-2.1-only"),
    (("agpl-3",), "AGPL-3.0-only"),
    (("gpl-3-later",), "GPL-3.0-or-later"),
    (("gpl-2-later",), "GPL-2.0-or-later"),
    (("lgpl-3-later",), "LGPL-3.0-or-later"),
    (("lgpl-2.1-later",), "LGPL-2.1-or-later"),
    (("lgpl-2-later",), "LGPL-2.0-or-later"),
    (("agpl-3-later",), "AGPL-3.0-or-later"),
    (("mpl-2",), "MPL-2.0"),
    (("isc",), "ISC"),
    (("0bsd",), "0BSD"),
    (("cc0",), "CC0-1.0"),
    (("unlicense",), "Unlicense"),
    (("lgpl-2",), "LGPL-2.0-only"),
    *(((f"cc-{kind}-{version}",), f"CC-{kind.upper()}-{version}") for kind in ("by-nc-sa", "by-nc-nd", "by-nc", "by-nd", "by-sa", "by")
      for version in ("4.0", "3.0", "2.5", "2.0", "1.0")),
    (("bsd-3",), "BSD-3-Clause"),
    (("bsd-2",), "BSD-2-Clause"),
    (("redistribution",), "BSD-2-Clause"),
    (("reserved",), "All-Rights-Reserved"),
]


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    # A line for every piece between line breaks and ends of sentences. Sentences may run over several lines.
    later = F.regexp_replace(text, "(?<=GPL-[23]\\.[01])\\+", " or later")
    pieces = F.regexp_replace(later, "[\\r\\n]+|(?<=[.;:!?])\\s+(?=\\p{Lu})|(?<=[;:])\\s+", "\n")
    plain = F.regexp_replace(F.regexp_replace(F.lower(pieces), "[^a-z0-9\n]+", " "), " *\n[ \n]*", "\n")
    for sentence, name in SENTENCES.items():
        pattern, pointer = (part.replace(" ?", "\\s?").replace(" ", "\\s") for part in (sentence, POINTER))
        plain = F.regexp_replace(plain, f"(?m)^ ?(?:\\w\\s)?(?:{pattern}){pointer} ?$", f"<{name}>")
    # Every known sentence has one of these words.
    likely = text.rlike("(?i)licen[sc]e|released under|available under|distributed under|permission|copyright|redistribut|rights reserved|free software|public domain")
    return F.when(likely, F.regexp_extract_all(plain, F.lit("<([^>]+)>"), 1)).otherwise(F.array().cast("array<string>"))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, sentence_ids, licenses`` for each document with a known license sentence.

    ``licenses`` holds each license once, in the order of ``RULES``. A sentence that took part
    in one rule is not used again by a later one; sentences that fit no rule give an empty
    list. Null and empty texts have no sentences and no row. Rows that repeat give repeated rows.
    """
    found = docs.select("doc_id", sentence_ids(F.col("text")).alias("sentence_ids")).where(F.size("sentence_ids") > 0)

    rules = F.array(*(F.struct(F.lit("".join(f"<{i}>" for i in ids)).alias("ids"), F.lit(name).alias("name")) for ids, name in RULES))
    start = F.struct(F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">")).alias("rest"),
                     F.array().cast("array<string>").alias("names"))
    matched = F.aggregate(rules, start, lambda state, rule: F.struct(
        F.replace(state["rest"], rule["ids"], F.lit(" ")).alias("rest"),
        F.when(F.contains(state["rest"], rule["ids"]), F.array_union(state["names"], F.array(rule["name"])))
        .otherwise(state["names"]).alias("names")))
    return found.select("doc_id", "sentence_ids", let(matched, lambda m: m["names"]).alias("licenses"))
