"""Feed lateness equals a brute-force scan over the arrival order, across input partitions."""

import datetime as dt
import itertools
import random

from orderlens.plans import feed
from orderlens.plans.feed import arrival_lateness, late_order_detection
from util import rows_of


def test_lateness_matches_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(feed, "BLOCK_ROWS", 40)
    # made-up order feed: mostly in purchase order, some rows arriving days late, a few junk times
    rng = random.Random(5)
    start = dt.datetime(2022, 1, 1)
    rows, times = [], []
    for i in range(300):
        t = start + dt.timedelta(hours=i * 5)
        if rng.random() < 0.05:
            t -= dt.timedelta(days=rng.randint(1, 90))  # arrives late
        text = t.strftime("%Y-%m-%d %H:%M:%S") if rng.random() > 0.02 else "n/a"
        rows.append((f"o{i:04d}", text))
        times.append(t if text != "n/a" else None)
    # one file, and three files of unequal size whose names keep the order
    schema = "order_id string, order_purchase_timestamp string"
    for folder, cuts in (("one", [0, 300]), ("three", [0, 30, 250, 300])):
        for i, (a, b) in enumerate(itertools.pairwise(cuts)):
            spark.createDataFrame(rows[a:b], schema).coalesce(1).write.parquet(f"{scratch}/{folder}/part={i}")
    df = spark.read.parquet(f"{scratch}/three")
    assert rows_of(late_order_detection(df)) == rows_of(late_order_detection(spark.read.parquet(f"{scratch}/one")))
    got = {r["order_id"]: r["lateness_days"] for r in arrival_lateness(df).collect()}
    latest = None
    for (oid, _), t in zip(rows, times):
        want = None if t is None else max(0.0, ((latest - t).total_seconds() / 86400.0) if latest else 0.0)
        assert (got[oid] is None and want is None) or abs(got[oid] - want) < 1e-9, oid
        if t is not None:
            latest = t if latest is None else max(latest, t)
    summary = late_order_detection(df).collect()
    assert sum(r["orders"] for r in summary) == sum(t is not None for t in times)
    assert sum(r["late_orders"] for r in summary) >= 10
