"""Spreading hot keys of a join changes the plan, never the rows."""

from pyspark.sql import functions as F

from orderlens.operators.skew import hot_keys, join_splitting_hot_keys
from util import rows_of


def test_split_join_equals_plain_join(spark):
    # one key holds a third of the rows; null keys and keys missing on the other side included
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id").alias("v"))
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), ("zz", 5)], "key string, w int")
    assert hot_keys(big, "key", fraction=0.5, share=0.1) == ["hot"]
    assert hot_keys(big, "key", fraction=0.5)[0] == "hot"
    for how in ("inner", "left"):
        want = rows_of(big.join(small, "key", how))
        assert rows_of(join_splitting_hot_keys(big, small, "key", how, fraction=0.5)) == want
        assert rows_of(join_splitting_hot_keys(big, small, "key", how, keys=[])) == want
        assert rows_of(join_splitting_hot_keys(big, small, "key", how,
                                               keys=lambda: ["hot"])) == want
        assert rows_of(join_splitting_hot_keys(big, small, "key", how)) == want


def test_both_sides_are_read_once(spark, scratch):
    spark.range(2000).selectExpr("IF(id % 2 = 0, 'hot', 'cold') AS key", "id").write.parquet(f"{scratch}/big")
    spark.createDataFrame([("hot", 1), ("cold", 2)], "key string, w int").write.parquet(f"{scratch}/small")
    joined = join_splitting_hot_keys(spark.read.parquet(f"{scratch}/big"), spark.read.parquet(f"{scratch}/small"), "key", keys=["hot"])
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2
