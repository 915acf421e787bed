"""Packed sequences hold every token of every text exactly once."""
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, length string"


def made_up_texts():
    """Invented words of many lengths, a very long text, other scripts and spaces, empty and null texts."""
    rng = random.Random(1)
    words = ["It's", "river", "x1y22", "straße", "ΣΑΣ", "水曜日", "été", "a b", "<|endoftext|>", "...", "\U0001f600", "we'll"]
    texts = [rng.choice(["", " ", "\n"]).join(f"{rng.choice(words)} {rng.choice(words)}" for _ in range(rng.randint(1, 120))) for _ in range(200)]
    return texts + ["word " * 3000, "", "  ", None, None, texts[0], texts[0]]


@pytest.mark.parametrize("size, slice_bytes, known", [(256, 16 << 20, 8 << 20), (64, 500, 100)])
def test_round_trip(spark, monkeypatch, size, slice_bytes, known):
    monkeypatch.setattr(packing, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(packing, "KNOWN_TOKENS", known)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = packing.pack(docs, PATH, end=2, size=size).collect()

    tokenizer = Tokenizer.from_file(PATH)
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == sum(map(len, of_doc[r.doc_id])) and len(r.ids) == 4 * r.length > 0
        of_doc[r.doc_id].append(np.frombuffer(r.ids, "<u4"))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.concatenate(of_doc.pop(i)).tolist() == ids
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(ids)}
    assert not of_doc

    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sum(of_sequence[r.sequence_id])
        of_sequence[r.sequence_id].append(r.length)
    totals = [sum(lengths) for lengths in of_sequence.values()]
    assert max(totals) <= size
    # Only gaps too small for a piece stay empty; the rests at the end are powers of two.
    assert all(total & (total - 1) == 0 or size - total < packing.LEAST_PIECE for total in totals)


def test_an_empty_table_gives_no_pieces(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), PATH, end=2).collect() == []
