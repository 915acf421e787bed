"""Distributed exact tiles equal Spark's single-partition NTILE on inputs with ties and nulls."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators import tiles
from orderlens.operators.tiles import TileOrder, exact_tiles, exact_tiles_by_group, exact_tiles_of_counts, tile
from orderlens.session import materialize

ORDERS = [TileOrder("t_int", "a"), TileOrder("t_dec", "b"), TileOrder("t_desc", "a", descending=True)]


def brute(df, k):
    cols = {}
    for o in ORDERS:
        m = F.col(o.column)
        order = m.desc_nulls_first() if o.descending else m.asc_nulls_last()
        cols[o.name] = F.ntile(k).over(Window.orderBy(order, F.col("id").asc()))
    return df.withColumns(cols)


def make(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = None if rng.random() < 0.1 else rng.choice([1, 1, 1, 2, 3])  # heavy ties, some nulls
        b = None if rng.random() < 0.05 else Decimal(rng.randint(-500, 50000)) / 100
        rows.append((f"id{rng.getrandbits(40):012x}{i}", a, b))
    return spark.createDataFrame(rows, "id string, a int, b decimal(18,2)")


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 10, 257])
@pytest.mark.parametrize("k", [4, 3])
def test_tiles_match_ntile(spark, n, k):
    df = make(spark, n, seed=n * 7 + k)
    got = sorted(exact_tiles(df, "id", ORDERS, k=k).select("id", *[o.name for o in ORDERS]).collect())
    want = sorted(brute(df, k).select("id", *[o.name for o in ORDERS]).collect())
    assert got == want


@pytest.mark.parametrize("n", [97, 600])
def test_tiles_match_ntile_over_many_ranges(spark, n):
    df = make(spark, n, seed=n)
    got = exact_tiles(df.repartition(7), "id", ORDERS, k=4)
    want = brute(df, 4)
    assert sorted(got.select("id", "t_int", "t_dec", "t_desc").collect()) == \
        sorted(want.select("id", "t_int", "t_dec", "t_desc").collect())


def test_tile_sizes_differ_by_at_most_one_and_lower_tiles_are_larger(spark):
    positions = spark.range(1, 40).withColumnRenamed("id", "n").withColumn("position", F.explode(F.sequence(F.lit(1), "n")))
    tiled = positions.withColumn("tile", tile(F.col("position"), F.col("n"), 4))
    for n, tiles in tiled.groupBy("n").agg(F.array_sort(F.collect_list("tile"))).collect():
        sizes = [tiles.count(t) for t in range(1, 5)]
        assert sum(sizes) == n
        assert max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)


def test_tiles_need_no_global_window(spark):
    df = make(spark, 50, seed=3)
    plan = exact_tiles(df, "id", ORDERS, k=4)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_grouped_tiles_match_ntile_per_group(spark):
    parts = [make(spark, n, seed=n).withColumn("g", F.lit(g).cast("int")) for g, n in [(1, 3), (2, 57), (3, 120), (4, 1), (None, 9)]]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    got = exact_tiles_by_group(df, "g", "id", ORDERS, k=4)
    cols = {}
    for o in ORDERS:
        m = F.col(o.column)
        order = m.desc_nulls_first() if o.descending else m.asc_nulls_last()
        cols[o.name] = F.ntile(4).over(Window.partitionBy("g").orderBy(order, F.col("id").asc()))
    want = df.withColumns(cols)
    pick = ["g", "id", "t_int", "t_dec", "t_desc"]
    assert sorted(got.select(*pick).collect(), key=str) == sorted(want.select(*pick).collect(), key=str)


def test_a_larger_population_with_heavy_ties(spark):
    df = spark.range(200_000).select(
        F.format_string("p%07d", F.xxhash64("id") % 10_000_000).alias("pid"), "id",
        (F.pmod(F.xxhash64(F.col("id") * 7), F.lit(5)) + 1).cast("int").alias("a"),
        (F.pmod(F.xxhash64(F.col("id") * 13), F.lit(1_000_000)) / 100).cast("decimal(18,2)").alias("b"))
    df = df.withColumn("id", F.concat_ws("-", "pid", F.col("id").cast("string"))).drop("pid")
    got = exact_tiles(df, "id", ORDERS, k=4)
    want = brute(df, 4)
    diff = got.select("id", "t_int", "t_dec", "t_desc").exceptAll(want.select("id", "t_int", "t_dec", "t_desc"))
    assert diff.count() == 0


def test_larger_groups(spark):
    parts = [make(spark, n, seed=n + g).withColumn("g", F.lit(g)) for g, n in [(1, 3000), (2, 2500), (3, 10)]]
    df = parts[0].unionByName(parts[1]).unionByName(parts[2])
    got = exact_tiles_by_group(df, "g", "id", ORDERS, k=4)
    cols = {}
    for o in ORDERS:
        m = F.col(o.column)
        order = m.desc_nulls_first() if o.descending else m.asc_nulls_last()
        cols[o.name] = F.ntile(4).over(Window.partitionBy("g").orderBy(order, F.col("id").asc()))
    pick = ["g", "id", "t_int", "t_dec", "t_desc"]
    assert got.select(*pick).exceptAll(df.withColumns(cols).select(*pick)).count() == 0
    assert got.count() == df.count()


@pytest.mark.parametrize("bits", [0, 3, 15])
def test_tiles_of_counts_match_ntile_and_move_no_rows(spark, monkeypatch, bits):
    monkeypatch.setattr(tiles, "BLOCK_BITS", bits)
    df = make(spark, 300, seed=bits).withColumn("g", F.when(F.col("id") > "id2", F.ascii(F.substring("id", 3, 1)) % 5))
    df = materialize(df.repartitionByRange("id").sortWithinPartitions("id").withColumn("at", F.monotonically_increasing_id()))
    orders = [TileOrder("t_up", "a"), TileOrder("t_down", "a", descending=True)]
    got = exact_tiles_of_counts(df, "g", "at", orders)
    wanted = {o.name: F.ntile(4).over(Window.partitionBy("g").orderBy(F.desc_nulls_first("a") if o.descending else F.asc_nulls_last("a"), "id"))
              for o in orders}
    assert sorted(got.select("id", *wanted).collect()) == sorted(df.select("id", *[c.alias(n) for n, c in wanted.items()]).collect())
    # The rows themselves pass no shuffle: the outer join reads them next to the broadcast cuts.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
