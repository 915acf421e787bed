"""Near-duplicate documents by MinHash with tensored bands.

Two small collections of sub-keys are computed for each document, each sub-key
from a few minimum hashes. Every pair (one sub-key of each collection) is the
key of a table, so 2 x 12 sub-keys give 144 tables: about the square root of the
hashing that 144 separate keys would need. Documents that meet in a table are
candidates; links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import MIX, bit_positions, collect_filter, has_bits, stored, window_hashes, word_hashes
from orderlens.llm.components import connected

# Shingles that one comparing task holds of either side.
BLOCK_SHINGLES = 500_000
# Size of the filter over candidates, and how many bits each of them sets.
FILTER_BITS, PROBES = 1 << 26, 2


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``size``-word shingles; of the whole sequence if it is shorter."""
    hashes = word_hashes(text)
    return np.unique(window_hashes(hashes, min(size, max(len(hashes), 1))))


def sub_keys(sets: np.ndarray, tables: int, rows: int) -> np.ndarray:
    """Both collections of sub-keys: ``2 x tables`` hashes, each of ``rows`` minimum hashes."""
    factors = np.random.default_rng(20).integers(1, 2**63, 2 * tables * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    low = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(sets), 4096):
        np.minimum(low, np.multiply.outer(factors, sets[start:start + 4096]).min(axis=1), out=low)
    keys = np.arange(2 * tables, dtype=np.uint64)
    for part in low.reshape(2 * tables, rows).T:
        keys = keys * MIX + part
    return keys.reshape(2, tables)


def profiles(docs: DataFrame, size: int, tables: int, rows: int) -> DataFrame:
    """For each document: its number of shingles, a fingerprint of the set, and its sub-keys."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"n_shingles": [], "set_sum": [], "set_mix": [], "left_keys": [], "right_keys": []}
            for text in batch["text"]:
                found = shingles(text.as_py(), size)
                left, right = sub_keys(found, tables, rows).view(np.int64) if len(found) else np.zeros((2, 0), np.int64)
                mixed = (found ^ (found >> np.uint64(31))) * MIX
                for name, value in zip(out, (len(found), found.sum().astype(np.int64), mixed.sum().astype(np.int64),
                                             left, right), strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(v, pa.list_(pa.int64()) if k.endswith("keys") else pa.int64())
                                    for k, v in out.items())], ["doc_id", *out])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        profile, "doc_id long, n_shingles long, set_sum long, set_mix long, left_keys array<long>, right_keys array<long>")


def similar_pairs(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(document, smallest document of its group) for groups joined by links within ``sets``.

    Every pair is compared unless a chain of links already joins it: a few
    documents are held against all, then each one outside the largest group.
    """
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group = np.arange(len(sets))
    present = np.zeros(codes.max() + 1, np.int32)

    def compare(i: int) -> None:
        own = codes[starts[i]:starts[i] + sizes[i]]
        present[own] = 1
        both = np.add.reduceat(present[codes], starts)
        present[own] = 0
        near = 100 * both >= percent * (sizes + sizes[i] - both)
        joined = np.isin(group, np.unique(group[near]))
        group[joined] = group[joined].min()

    first = min(len(sets), 8)
    for i in range(first):
        compare(i)
    largest = np.bincount(group).argmax()
    for i in np.flatnonzero(group != largest):
        if i >= first:
            compare(i)
    out = []
    order = np.lexsort((ids, group))
    heads = dict(zip(group[order][::-1], ids[order][::-1], strict=True))
    for i, g in enumerate(group):
        if ids[i] != heads[g]:
            out.append((int(ids[i]), int(heads[g])))
    return out


def only_candidates(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``node`` is in ``nodes``, and few others.

    What goes here need not be shuffled for the join that decides.
    """
    def place_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"position": bit_positions(batch["key"].to_numpy().view(np.uint64), PROBES, FILTER_BITS)
                                   .ravel().astype(np.int64)})

    held = collect_filter(nodes.select(F.xxhash64("node").alias("key")).mapInArrow(place_bits, "position long"), FILTER_BITS)

    @F.pandas_udf("boolean")
    def may_be_in(keys: pd.Series) -> pd.Series:
        return pd.Series(has_bits(held, keys.to_numpy().view(np.uint64), PROBES))

    return texts.where(may_be_in(F.xxhash64("node")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, tables: int = 12, rows: int = 3) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept``: the number of distinct
    ``size``-word shingles, the smallest id of the document's group, and whether the
    document is that one. Two sets of similarity 0.8 meet in a table with probability
    0.9996 under the default ``tables`` and ``rows``; only confirmed links count.

    Equal sets become one class before any comparison, so exact copies cost one row
    each. Classes that meet in tables led by one document, the one with the smallest id, form a
    comparison group. Groups above ``BLOCK_SHINGLES`` are dealt out in blocks, each with the leader,
    so near copies of the leader cost one comparison each; only the others are then held against all blocks.
    Only the texts of documents that met another are sent to a comparison.

    Null or empty texts have no shingles and link with nothing. Rows that repeat an id
    each get a row in the result; they share the group. A null id gets a null
    component and is kept. Other columns are ignored.
    """
    known = stored(profiles(docs, size, tables, rows), "shingle_profiles")
    same = ["n_shingles", "set_sum", "set_mix"]
    linked = known.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(linked.groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("left_keys").alias("left_keys"),
                                               F.first("right_keys").alias("right_keys")), "shingle_classes")

    keyed = (classes.select("node", "right_keys", F.explode("left_keys").alias("left"))
             .select("node", "left", F.explode("right_keys").alias("right"))
             .select("node", F.xxhash64("left", "right").alias("key")))
    met = stored(keyed.withColumn("leader", F.min("node").over(Window.partitionBy("key")))
                 .where("leader != node").select("leader", "node").distinct(), "shingle_candidates")
    members = (met.unionByName(met.select("leader", F.col("leader").alias("node")).distinct())
               .join(classes.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles")), "node"))

    def blocks_of(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(name))

    def block(name: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(name)).cast("int")

    def every(name: str) -> Column:
        return F.sequence(F.lit(0), F.col(name) - 1)

    def confirm(table: pa.Table) -> pa.Table:
        # The leader has the smallest id, so it comes first and takes its near copies out of the comparison.
        table = table.sort_by("node")
        found = similar_pairs(table["node"].to_numpy(), [shingles(t.as_py(), size) for t in table["text"]], percent)
        return pa.table({"leader": table["leader"][:len(found)], "a": pa.array([x for x, _ in found], pa.int64()),
                         "b": pa.array([x for _, x in found], pa.int64())})

    texts = only_candidates(docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text")),
                            met.select(F.explode(F.array("leader", "node")).alias("node")))

    def compared(tasks: DataFrame) -> DataFrame:
        return tasks.join(texts, "node").groupBy("leader", "low", "high").applyInArrow(confirm, "leader long, a long, b long")

    placed = members.join(blocks_of(members, "blocks"), "leader").withColumn(
        "high", F.explode(F.when(F.col("node") == F.col("leader"), every("blocks")).otherwise(F.array(block("blocks")))))
    links = stored(compared(placed.select("leader", "node", F.lit(0).alias("low"), "high")), "confirmed_links")
    # What its leader did not take meets the other blocks of its group.
    apart = placed.where("blocks > 1 AND node != leader").join(
        links.where("b = leader").select("leader", F.col("a").alias("node")), ["leader", "node"], "left_anti")
    if not apart.isEmpty():
        parts = blocks_of(apart, "parts")
        tasks = (apart.join(parts, "leader").select("leader", "node", block("parts").alias("low"), F.explode(every("blocks")).alias("high"))
                 .unionByName(placed.join(parts, "leader").select("leader", "node", F.explode(every("parts")).alias("low"), "high")))
        links = stored(links.unionByName(compared(tasks.distinct())), "confirmed_links")
    groups = connected(links.select("a", "b"))
    named = (classes.select(*same, "node").join(groups, "node", "left")
             .select(*same, F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (known.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def keep_one_of_each(docs: DataFrame, **options: int) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id, and of a repeated id one row."""
    kept = near_duplicates(docs, **options).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL"))
