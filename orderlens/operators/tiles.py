"""Exact tiles (quartiles and the like) of large tables, equal to ``NTILE``.

``NTILE`` over a whole table moves every row into one task. Here Spark sorts the rows in ranges over all tasks.
A row's position is its place in its range plus the sizes of the ranges before, and the tile follows from the
position. Several orderings share one sort, and groups of any size are tiled within it.

Values that repeat a lot, such as days or counts, need no sort: counting them shows which rows end the tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

# Holds whole numbers and amounts in cents exactly.
VALUE = "decimal(38,6)"
# Neighbours in the order of ties are counted together, 2 ** BLOCK_BITS of them at most.
BLOCK_BITS = 15


@dataclass(frozen=True)
class TileOrder:
    """One tiling: the output column ``name`` ranks ``column``, a number. Nulls count as larger than all values."""

    name: str
    column: str
    descending: bool = False

    def sort_key(self, kind: str = VALUE) -> Column:
        """A struct whose ascending order is this ordering, with values of type ``kind``."""
        value, last = F.col(self.column).cast(kind), F.col(self.column).isNull().cast("int")
        return F.struct(-last if self.descending else last, -value if self.descending else value)


def tile(position: Column, rows: Column, k: int) -> Column:
    """The tile of a position from 1: sizes differ by at most one, and lower tiles take the extra rows."""
    small, extra = F.floor(rows / k), rows % k
    in_large = extra * (small + 1)
    return F.when(position <= in_large, F.ceil(position / (small + 1))).otherwise(
        extra + F.ceil((position - in_large) / F.greatest(small, F.lit(1)))).cast("int")


def exact_tiles_by_group(df: DataFrame, group_col: str, id_col: str, orders: list[TileOrder], k: int = 4) -> DataFrame:
    """``df`` with a tile from 1 to ``k`` for each ordering within each group, ties by ``id_col``.

    A row is known by its group and id, which must be unique together. The ids decide the order of equal values.
    """
    # One copy of a row for each ordering; the first carries the row itself.
    copies = [F.struct(F.lit(i).alias("ordering"), order.sort_key().alias("key"),
                       (F.struct(*df.columns) if i == 0 else F.lit(None)).alias("row")) for i, order in enumerate(orders)]
    sort = ["group", "ordering", "key", "id"]
    # Null groups are equal inside a struct.
    rows = materialize(df).select(F.struct(group_col).alias("group"), F.col(id_col).alias("id"), F.inline(F.array(*copies)))
    # The upper bits of ``at`` number the range, the lower 33 bits the row in it.
    placed = materialize(rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("at", F.monotonically_increasing_id())
                         .drop("key").withColumn("range", F.shiftright("at", 33)))
    # As many rows as there are ranges, and one more for each group and ordering.
    parts = placed.groupBy("group", "ordering", "range").agg(F.count("*").alias("size"), F.min("at").alias("first"))
    whole = Window.partitionBy("group", "ordering")
    parts = parts.select("group", "ordering", "range", F.sum("size").over(whole).alias("rows"),
                         (F.sum("size").over(whole.orderBy("range")) - F.col("size") - F.col("first") + 1).alias("shift"))
    numbered = placed.join(F.broadcast(parts), ["group", "ordering", "range"]).withColumn(
        "tile", tile(F.col("at") + F.col("shift"), F.col("rows"), k))
    scores = [F.max(F.when(F.col("ordering") == i, F.col("tile"))).alias(order.name) for i, order in enumerate(orders)]
    return numbered.groupBy("group", "id").agg(F.first("row", ignorenulls=True).alias("row"), *scores).select(
        "row.*", *(order.name for order in orders))


def exact_tiles(df: DataFrame, id_col: str, orders: list[TileOrder], k: int = 4) -> DataFrame:
    """``df`` with a tile from 1 to ``k`` for each ordering over all rows, ties by the unique ``id_col``."""
    return exact_tiles_by_group(df.withColumn("_all", F.lit(0)), "_all", id_col, orders, k).drop("_all")


def exact_tiles_of_counts(df: DataFrame, group_col: str, at_col: str, orders: list[TileOrder], k: int = 4) -> DataFrame:
    """``df`` with the tiles of ``exact_tiles_by_group``, for orderings by days, counts and other whole numbers that repeat a lot.

    ``at_col`` decides ties: a whole number, unique within a group, from ``monotonically_increasing_id`` over sorted rows.
    Rows stay where they are and only counts are shuffled. ``df`` is read three times and must give the same rows each time.
    """
    keys = [F.struct(F.lit(i).alias("ordering"), order.sort_key("long").alias("key")) for i, order in enumerate(orders)]
    rows = df.select(F.struct(group_col).alias("group"), F.col(at_col).alias("at"), F.shiftright(at_col, BLOCK_BITS).alias("block"),
                     F.inline(F.array(*keys)))
    cell = ["group", "ordering", "key", "block"]
    whole = Window.partitionBy("group", "ordering")
    counts = rows.groupBy(*cell).agg(F.count("*").alias("size")).select(
        *cell, F.sum("size").over(whole).alias("rows"), (F.sum("size").over(whole.orderBy("key", "block")) - F.col("size")).alias("before"), "size")
    # The last row of each tile but the highest: the cell it is in, and its place there.
    last = F.expr(f"tile * (rows div {k}) + least(tile, rows % {k}) - before")
    ends = (counts.withColumn("tile", F.explode(F.sequence(F.lit(1), F.lit(k - 1)))).withColumn("place", last)
            .where("place BETWEEN 1 AND size").select(*cell, "tile", "place"))
    within = Window.partitionBy("group", "ordering", "tile").orderBy("at")
    cuts = rows.join(F.broadcast(ends), cell).withColumn("n", F.row_number().over(within)).where("n = place")
    names = {(i, t): f"_end_{i}_{t}" for i in range(len(orders)) for t in range(1, k)}
    by_group = cuts.groupBy(F.col("group").alias("_group")).agg(*(
        F.max(F.when((F.col("ordering") == i) & (F.col("tile") == t), F.struct("key", "at"))).alias(name) for (i, t), name in names.items()))

    def tile_of(i: int, order: TileOrder) -> Column:
        row = F.struct(order.sort_key("long").alias("key"), F.col(at_col).alias("at"))
        return sum(((F.col(names[i, t]) < row).cast("int") for t in range(1, k)), F.lit(1)).alias(order.name)

    found = df.withColumn("_group", F.struct(group_col)).join(F.broadcast(by_group), "_group")
    return found.select(*df.columns, *(tile_of(i, order) for i, order in enumerate(orders)))
