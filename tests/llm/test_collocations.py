"""Phrase mining against a plain count of all phrases."""
import random
import re
from collections import Counter, defaultdict

import pytest

from orderlens.llm import collocations

SCHEMA = "text string, lang string, a string"


def made_up_documents():
    """Invented sentences with fixed phrases, odd spacing, other scripts, and rows without text or language."""
    rng = random.Random(5)
    words = ["the", "a", "old", "mill", "river", "été", "水", "no gap", "x#y"]
    rows = []
    for i in range(300):
        parts = [rng.choice(words + ["New York City", "river bank", "Old Mill Road"]) for _ in range(rng.randint(1, 30))]
        text = "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "!?", "\r\n", "\x0b"]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "de", None, "und"]), "x"))
    return rows + [("", "en", None), (None, "en", None), (" .\n", "fr", None), ("once only", "fr", None)]


def expected(rows, longest, least, percent):
    counts, words = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = set()
    for lang, of_lang in counts.items():
        frequent = {p: a for p, a in of_lang.items() if len(p) > 1 and a >= least}
        for phrase, a in frequent.items():
            inside = (b for p, b in frequent.items() if len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p))))
            if any(100 * b >= percent * a for b in inside):
                continue
            score, cut = min((10**6 * a * a // (of_lang[phrase[:k]] * of_lang[phrase[k:]]), k) for k in range(1, len(phrase)))
            out.add((lang, " ".join(phrase), a, of_lang[phrase[:cut]], of_lang[phrase[cut:]], words[lang], score))
    return out


@pytest.mark.parametrize("longest, shard", [(3, 2_000_000), (4, 50), (2, 50)])
def test_equals_a_plain_count(spark, monkeypatch, longest, shard):
    rows = made_up_documents()
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in collocations.mine(docs, longest=longest, least=6).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, longest, 6, 50)
    assert len({row[0] for row in got}) == 3


def test_strongest_ranks_by_score_then_count_then_bytes(spark):
    rows = [("en", "b", 5, 9, 9, 99, 7), ("en", "a", 5, 9, 9, 99, 7), ("en", "é", 5, 9, 9, 99, 7), ("en", "z", 6, 9, 9, 99, 7),
            ("en", "q", 1, 9, 9, 99, 8), ("de", "b", 5, 9, 9, 99, 1)]
    found = spark.createDataFrame(rows, "lang string, phrase string, a long, l long, r long, n long, score long")
    got = [(r.lang, r["rank"], r.phrase) for r in collocations.strongest(found, most=4).collect()]
    assert sorted(got) == [("de", 1, "b"), ("en", 1, "q"), ("en", 2, "z"), ("en", 3, "a"), ("en", 4, "b")]


def test_tables_without_words_give_no_rows(spark):
    for rows in ([], [(None, "en", "x"), (" ,", None, "x")]):
        assert collocations.mine(spark.createDataFrame(rows, SCHEMA)).collect() == []
