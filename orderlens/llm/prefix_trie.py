"""The tree of shared beginnings of conversations: which turns many conversations open with.

A node is a distinct sequence of first turns; the root is the empty one. Conversations are sorted by their
turns and dealt out in ranges, so equal and similar ones lie together and a group of copies of any size
spreads over several tasks. Every task peels its range: from the greatest depth down it merges the
conversations that end there with the nodes that are left, completes them, takes off their last turn and
groups again. Only nodes on the path to the first or last conversation of a range can reach into another
range. These few are added up afterwards.

A null role or text counts as empty. Turns are ordered by number, nulls first; turns with equal numbers all
count, ordered by content. Turns without a conversation id are left out; no turns and no conversations give no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlens.llm.common import stored

ROWS = 10_000
NO_IDS = sha256().hexdigest()
# An open node may reach into other ranges; it has one row for each end (``line``) of the range that it lies on,
# and its figures stand in the first. A closed node is complete; where its parent is open, it names the parent's line.
PEELED = pa.schema(
    [("open", pa.bool_()), ("key", pa.binary()), ("parent", pa.binary()), ("ids", pa.string()), ("ends_sha256", pa.string())]
    + [(name, pa.int64()) for name in ("line", "depth", "reach", "size", "conv_id", "parent_conv_id", "n_convs", "n_children",
                                       "n_leaves", "saved_tokens", "first_id")])


class Node:
    """What a task knows of a node while it peels: one conversation through it, sums, and finished children."""

    __slots__ = ("row", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ended", "below")

    def __init__(self, row: int, conv_id: int) -> None:
        self.row, self.conv_id = row, conv_id
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ended: list[int] = []
        self.below: list[dict] = []


def prefix_keys(paths: list[list[bytes]]) -> list[list[bytes]]:
    """For each path, a key for every beginning of it, the empty one included. Neighbours share their common part."""
    out, before, known = [], [], [b""]
    for path in paths:
        same = next((i for i, (a, b) in enumerate(zip(path, before)) if a != b), min(len(path), len(before)))
        keys = known[:same + 1]
        for turn in path[same:]:
            keys.append(md5(keys[-1] + turn).digest())
        out.append(keys)
        before, known = path, keys
    return out


def peel(ids: list[int], paths: list[list[bytes]], sizes: list[list[int]]) -> Iterator[dict]:
    """The nodes of a sorted range of conversations, as rows of ``PEELED``."""
    keys = prefix_keys(paths)
    lines = defaultdict(list)
    for row in {0, len(ids) - 1}:
        for key in keys[row]:
            lines[key].append(row)
    ending = defaultdict(list)
    for row, path in enumerate(paths):
        ending[len(path)].append(row)

    nodes: dict[bytes, Node] = {}
    for depth in range(max(ending), -1, -1):
        for row in ending[depth]:
            node = nodes.setdefault(keys[row][depth], Node(row, ids[row]))
            node.n_convs += 1
            node.conv_id = min(node.conv_id, ids[row])
            node.ended.append(ids[row])
        shorter: dict[bytes, Node] = {}
        for key, node in nodes.items():
            size = sizes[node.row][depth - 1] if depth else 0
            of_node = {"key": key, "depth": depth, "size": size, "parent": keys[node.row][depth - 1] if depth else None}
            ended = ",".join(map(str, node.ended))
            for child in node.below:
                yield child | ({"line": ids[lines[key][0]]} if key in lines else {"parent_conv_id": node.conv_id})
            if key not in lines:
                node.n_leaves = node.n_leaves or 1
                node.saved += (node.n_convs - 1) * size
            figures = {"conv_id": node.conv_id, "n_convs": node.n_convs, "n_children": node.n_children,
                       "n_leaves": node.n_leaves, "saved_tokens": node.saved}
            for i, row in enumerate(lines.get(key, ())):
                mine = figures | ({"first_id": node.ended[0], "ids": ended} if node.ended else {}) if i == 0 else {}
                yield of_node | mine | {"open": True, "line": ids[row], "reach": len(paths[row])}
            if depth:
                parent = shorter.setdefault(of_node["parent"], Node(node.row, node.conv_id))
                parent.n_convs += node.n_convs
                parent.conv_id = min(parent.conv_id, node.conv_id)
                if key not in lines:
                    parent.n_children += 1
                    parent.n_leaves += node.n_leaves
                    parent.saved += node.saved
                    parent.below.append(of_node | figures | {"open": False, "ends_sha256": sha256(ended.encode()).hexdigest()})
        nodes = shorter


def peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, paths, sizes = [], [], []
    for batch in batches:
        ids += batch["conv_id"].to_pylist()
        paths += batch["path"].to_pylist()
        sizes += batch["sizes"].to_pylist()
    rows: list[dict] = []
    for row in peel(ids, paths, sizes) if ids else ():
        rows.append(row)
        if len(rows) == ROWS:
            yield pa.RecordBatch.from_pylist(rows, PEELED)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, PEELED)


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key over its id lists, which arrive in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
            if now == key:
                digest.update(b",")
            else:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = now, sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                         ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def open_nodes(rows: DataFrame) -> DataFrame:
    """Add up the nodes that reach over several ranges, from their rows in each."""
    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    merged = rows.groupBy("key").agg(
        *(F.first(c).alias(c) for c in ("depth", "parent", "size")), F.min("conv_id").alias("conv_id"), F.min("line").alias("owner"),
        F.max("reach").alias("reach"), *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    # A subtree's sums need each node once: every node counts on one of its lines, and lines are summed upwards.
    alone = ((F.col("n_children") == 0) & (F.col("reach") == F.col("depth"))).cast("long")
    own = merged.select("key", "owner", (F.col("n_leaves") + alone).alias("leaves"),
                        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    owned = (F.col("line") == F.col("owner")).cast("long")
    upwards = Window.partitionBy("line").orderBy(F.desc("depth"))
    sums = (rows.select("line", "key", "depth").join(own, "key")
            .select("key", F.sum(owned * F.col("leaves")).over(upwards).alias("n_leaves"),
                    F.sum(owned * F.col("saved")).over(upwards).alias("saved_tokens"),
                    F.coalesce(F.lag(owned).over(upwards), F.lit(0)).alias("more"))
            .groupBy("key").agg(*(F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens", "more"))))
    ends = (rows.where("ids IS NOT NULL").select("key", "first_id", "ids").repartition("key")
            .sortWithinPartitions("key", "first_id").select("key", "ids").mapInArrow(digest_ids, "key binary, ends_sha256 string"))
    return (merged.drop("n_leaves", "saved_tokens").join(sums, "key").join(ends, "key", "left")
            .withColumns({"n_children": F.col("n_children") + F.col("more"), "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_IDS))}))


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of ``turns`` (``conv_id, turn, role, text``), the root included.

    ``conversations`` may name further conversations by ``conv_id``; those without turns belong to the root
    only. A node is named by its smallest conversation and its depth. Returns ``conv_id, depth, parent_conv_id,
    n_convs`` (conversations that begin with it), ``n_children, n_leaves`` (childless nodes below, itself
    included), ``saved_tokens`` (bytes of text that need no second pass if every node below, itself included, is
    read once) and ``ends_sha256`` (a digest of the ids of the conversations that end here, in order).
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    digested = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.struct("turn", content.alias("content"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    paths = digested.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        paths = paths.join(ids, "conv_id", "full")
    empty = F.array()
    paths = stored(paths.select("conv_id", F.coalesce("turns.content", empty.cast("array<binary>")).alias("path"),
                                F.coalesce("turns.size", empty.cast("array<long>")).alias("sizes")), "conversation_paths")
    ranges = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    peeled = stored(ranges.mapInArrow(peel_range, from_arrow_schema(PEELED)), "peeled_conversations")

    rows = peeled.where("open")
    across = stored(open_nodes(rows), "shared_beginnings")
    names = across.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    closed = peeled.where("NOT open")
    # By line as well as by parent, so that the many children of one node spread over the tasks.
    names_by_line = rows.select("line", F.col("key").alias("parent")).join(names, "parent")
    return (closed.where("parent_conv_id IS NOT NULL").select(*columns)
            .unionByName(closed.where("parent_conv_id IS NULL").drop("parent_conv_id").join(names_by_line, ["line", "parent"]).select(*columns))
            .unionByName(across.join(names, "parent", "left").select(*columns)))
