"""Models: held-out quality on made-up data with a known structure, and the jobs' shapes."""

import random

from pyspark.sql import functions as F

from nestlake.plans import learning

COLS = "id long, primary_type string, base_experience long, hp double, attack double, defense double, " \
       "focus double, resolve double, speed double, height double, weight double"


def _made_up(n=600, seed=5):
    # Made-up creatures: the type decides which statistic is high; base experience is linear in the stats.
    rng = random.Random(seed)
    types = ["alpha", "beta", "gamma"]
    rows = []
    for i in range(n):
        t = types[i % 3]
        stats = [rng.gauss(50, 5) for _ in range(6)]
        stats[i % 3] += 60
        exp = int(2 * stats[0] + stats[1] + 10)
        height = None if i % 50 == 0 else rng.uniform(1, 20)
        rows.append((i, t, None if i % 40 == 0 else exp, *stats, height, rng.uniform(10, 900)))
    return rows


def test_classifier_held_out_accuracy(spark):
    df = spark.createDataFrame(_made_up(), COLS)
    scored = learning.classify_types(df)
    test = scored.where(F.col("split") == "test")
    acc = test.where(F.col("primary_type") == F.col("predicted_type")).count() / test.count()
    assert acc > 0.95
    assert scored.count() == 600


def test_regression_held_out_error(spark):
    df = spark.createDataFrame(_made_up(), COLS)
    out = learning.regress_base_experience(df)
    test = out.where((F.col("split") == "test") & F.col("base_experience").isNotNull())
    mae = test.select(F.avg(F.abs(F.col("predicted") - F.col("base_experience")))).first()[0]
    assert mae < 3.0
    missing = out.where(F.col("base_experience").isNull())
    assert missing.where(F.col("filled").isNull()).count() == 0 and missing.count() == 15


def test_clusters_recover_groups(spark):
    df = spark.createDataFrame(_made_up(), COLS)
    out = learning.cluster_stats(df, k=3).join(df.select("id", "primary_type"), "id")
    purity = out.groupBy("cluster", "primary_type").count().groupBy("cluster").agg(F.max("count").alias("m"))
    assert purity.agg(F.sum("m")).first()[0] / 600 > 0.95


def test_jobs_score_every_current_creature(spark, sf001):
    n = learning.current_creatures(spark, sf001).select("id").distinct().count()
    for job in (learning.type_from_stats_classifier, learning.base_experience_regression, learning.stat_clusters):
        out = job(spark, sf001)
        assert out.count() == n
        assert out.select("id").distinct().count() == n
