"""The tree of shared beginnings against one built from all prefixes."""
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from orderlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns():
    """Invented turns: shared openings, many copies, one long conversation twice, nulls and repeated numbers."""
    rng = random.Random(2)
    talks = [[(rng.choice("ua"), rng.choice(["hi", "ho", "é", ""])) for _ in range(rng.randint(1, 6))] for _ in range(120)]
    talks += [[("u", "same"), ("a", "same")]] * 90
    long = [("u", f"step {i}") for i in range(300)]
    talks += [long, long[:250] + [("a", "other end")], long[:250]]
    rng.shuffle(talks)
    rows = [(conv, turn, role, text, "x") for conv, talk in enumerate(talks) for turn, (role, text) in enumerate(talk)]
    rows += [(900, None, None, None, "x"), (900, 3, "u", "hi", "x"), (None, 1, "u", "hi", "x")]
    rows += [(901, 1, "u", "twice", "x")] * 2
    rng.shuffle(rows)
    return rows


def expected(rows, ids):
    talks = {c: [] for c in ids}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(talk)) for c, talk in talks.items()}
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
             sha256(",".join(str(c) for c in convs if talks[c] == node).encode()).hexdigest()) for node, convs in members.items()}


@pytest.mark.parametrize("partitions", ["1", "7", "60"])
def test_equals_all_prefixes(spark, partitions):
    rows, silent = made_up_turns(), [(950,), (3,), (951,)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tree = prefix_trie.build(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(silent, "conv_id long"))
        got = [tuple(r) for r in tree.collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == len(set(got)) and set(got) == expected(rows, [c for c, in silent])


def test_no_turns_give_no_nodes(spark):
    assert prefix_trie.build(spark.createDataFrame([], SCHEMA)).collect() == []
