"""Near-duplicate groups against a comparison of all pairs."""
import itertools
import random

import pytest

from orderlens.llm import near_duplicates as nd
from orderlens.llm.components import connected

SCHEMA = "doc_id long, text string, component_id string, n_shingles int"


def made_up_documents():
    """Invented word sequences: copies with growing edits, exact copies, short, empty and null texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.randint(30, 160))]
        for edits in (0, 0, 1, 2, 4, 7, 11):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += ["one", "ONE", "one two", "one  two\n", "", "  ", None, None]
    rng.shuffle(rows)
    return [(i * 3, t, "x", 1) for i, t in enumerate(rows)]


def expected(rows, size, percent):
    sets = {}
    for doc, text, *_ in rows:
        w = (text or "").lower().split()
        sets[doc] = {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()
    group = {d: d for d in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return sorted((d, len(sets[d]), group[d], d == group[d]) for d in sets)


@pytest.mark.parametrize(("size", "block"), [(2, 500_000), (5, 500_000), (2, 300)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
    rows = made_up_documents()
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), size=size)
    assert sorted(map(tuple, got.collect())) == expected(rows, size, 80)


def test_one_of_each_group_stays_and_repeated_rows_go(spark):
    rows = [(1, "a b c d e f", "x", 1), (1, "a b c d e f", "x", 1), (2, "A b c  d e f", "x", 1), (None, "a b c d e f", "x", 1), (4, None, None, None)]
    kept = nd.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id", "n_shingles"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4]


def test_only_texts_of_candidates_are_sent_to_comparisons(spark):
    texts = spark.range(-5_000, 15_000).selectExpr("nullif(id, 7) AS node", "'text' AS text")
    nodes = spark.range(-5_000, 15_000, 10).selectExpr("id AS node")
    wanted = {r.node for r in nodes.collect()}
    sent = {r.node for r in nd.only_candidates(texts, nodes).collect()}
    assert wanted <= sent and len(sent) < 1.01 * len(wanted)
    assert nd.only_candidates(texts, nodes.limit(0)).count() == 0


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chains_become_one_component(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = [*itertools.pairwise(order), (5, 5), (900, 901)]
    got = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: 0 for n in range(1, 200)}, 901: 900}
