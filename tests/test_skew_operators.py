"""Skew-safe operators agree with plain per-group windows, including on a hot key."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from nestlake.operators.grouping import dense_rank_desc, percent_rank_asc, top_k_per_group
from nestlake.operators.ranking import asc, desc
from nestlake.operators.sequence import with_previous, with_running_max


def _stamps(spark):
    # Made-up load stamps: key 1 is hot (a third of all rows), spread over many days.
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = set()
    for i in range(1500):
        rows.add((1, base + dt.timedelta(hours=rng.randrange(24 * 120))))
    for k in range(2, 300):
        for _ in range(rng.randrange(1, 12)):
            rows.add((k, base + dt.timedelta(hours=rng.randrange(24 * 120))))
    rows = sorted(rows)
    vals = [(k, t, (None if i % 7 == 0 else i)) for i, (k, t) in enumerate(rows)]
    return spark.createDataFrame(vals, "k long, t timestamp, v long")


def test_previous_and_next_match_lag_and_lead(spark):
    df = _stamps(spark)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("t").over(w).alias("p"), F.lead("t").over(w).alias("n")).collect()
    got = with_previous(with_previous(df, "k", "t", out="p"), "k", "t", out="n", reverse=True).select("k", "t", "p", "n")
    assert sorted(got.collect()) == sorted(want)


def test_running_max_matches_window(spark):
    df = _stamps(spark)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("k", "t", F.max("v").over(w).alias("m")).collect()
    got = with_running_max(df, "k", "t", "v", out="m").select("k", "t", "m").collect()
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _groups(spark):
    # Made-up rows: group "hot" holds a third of the rows; ties and null values included.
    rng = random.Random(9)
    rows = [("hot", i, rng.randrange(50)) for i in range(3000)]
    rows += [(f"g{i % 40}", 10_000 + i, rng.randrange(50)) for i in range(6000)]
    rows += [(None, 20_000 + i, None if i % 3 else rng.randrange(5)) for i in range(30)]
    return spark.createDataFrame(rows, "g string, id long, v long")


def test_top_k_per_group_matches_row_number(spark):
    df = _groups(spark)
    order = [desc("v"), asc("id")]
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("position", F.row_number().over(w)).where("position <= 3").collect()
    got = top_k_per_group(df, ["g"], order, 3).select(*df.columns, "position").collect()
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_dense_rank_matches_window(spark):
    df = _groups(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = df.withColumn("rank", F.when(F.col("v").isNotNull(), F.dense_rank().over(w))).collect()
    got = dense_rank_desc(df, ["g"], "v").collect()
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_percent_rank_matches_window(spark):
    df = _groups(spark).where(F.col("v").isNotNull())
    w = Window.partitionBy("g").orderBy("v")
    want = {(r["g"], r["id"]): r["pct"] for r in df.withColumn("pct", F.percent_rank().over(w)).collect()}
    got = {(r["g"], r["id"]): r["pct"] for r in percent_rank_asc(df, ["g"], "v").collect()}
    assert want.keys() == got.keys()
    assert all(abs(want[k] - got[k]) < 1e-12 for k in want)


def test_neighbours_match_lag_and_lead(spark):
    from nestlake.operators.sequence import with_neighbours

    df = _stamps(spark)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "v", F.lag("t").over(w).alias("p"), F.lead("t").over(w).alias("n")).collect()
    got = with_neighbours(df, "k", "t", prev="p", next_="n").select("k", "t", "v", "p", "n").collect()
    assert sorted(got, key=repr) == sorted(want, key=repr)
