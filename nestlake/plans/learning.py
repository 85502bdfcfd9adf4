"""Models over creature statistics, trained and applied with Spark MLlib.

Features are the six base statistics plus height and weight of current
creatures, pivoted from the nested ``stats`` array in one aggregation.
Training and scoring are distributed MLlib estimators; no data is collected
on the Spark driver.  Held-out rows are chosen by a seeded hash of the id, so
a rerun makes the same split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.operators.sketches import hash_uniform
from nestlake.plans.catalogue import primary_types
from nestlake.plans.history import current_creatures
from nestlake.session import shared_dir

# The six statistics every creature document carries.
STAT_NAMES = ("hp", "attack", "defense", "focus", "resolve", "speed")
FEATURES = [*STAT_NAMES, "height", "weight"]
CREATURE_COLUMNS = ["id", "name", "height", "weight", "base_experience", "types", "stats"]


def creature_features(current: DataFrame) -> DataFrame:
    """One row per current id: statistics (greatest value per name), height, weight, first-slot type, base experience.

    Missing values stay null; the model pipelines fill them with the column
    mean (MLlib ``Imputer``) so every id can be scored.
    """
    stats = current.select("id", F.explode("stats").alias("s")).select(
        "id", F.col("s.stat.name").alias("stat"), F.col("s.base_stat").alias("v")
    ).where(F.col("stat").isin(list(STAT_NAMES)))
    wide = stats.groupBy("id").pivot("stat", list(STAT_NAMES)).agg(F.max("v"))
    base = current.groupBy("id").agg(
        F.max("height").alias("height"), F.max("weight").alias("weight"), F.max("base_experience").alias("base_experience")
    )
    ptype = primary_types(current).groupBy("id").agg(F.min("primary_type").alias("primary_type"))
    rows = base.join(wide, "id", "left").join(ptype, "id", "left")
    out = rows.select("id", "primary_type", "base_experience", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    # Estimators pass over their input several times (indexing, imputing,
    # scaling, iterations); the compact feature table is checkpointed once so
    # the document joins upstream run once.
    shared_dir(current.sparkSession)
    return out.checkpoint(eager=True)


def _imputer(cols: list[str]) -> Imputer:
    return Imputer(strategy="mean", inputCols=cols, outputCols=[f"{c}_filled" for c in cols])


def _filled(cols: list[str]) -> list[str]:
    return [f"{c}_filled" for c in cols]


def _with_split(df: DataFrame, holdout: float, seed: int) -> DataFrame:
    return df.withColumn("split", F.when(hash_uniform("id", seed=seed) < holdout, "test").otherwise("train"))


def type_from_stats_classifier(spark: SparkSession, root: str, holdout: float = 0.2, seed: int = 11) -> DataFrame:
    """Predict each current creature's first-slot type from statistics and size (multinomial logistic regression).

    Output: ``id, primary_type, predicted_type, probability, split``; the
    ``test`` rows were held out of training and measure accuracy.
    """
    return classify_types(creature_features(current_creatures(spark, root, CREATURE_COLUMNS)), holdout, seed)


def classify_types(features: DataFrame, holdout: float = 0.2, seed: int = 11) -> DataFrame:
    """Fit the type classifier on the non-held-out labelled rows and score every row."""
    data = _with_split(features, holdout, seed)
    labelled = data.where(F.col("primary_type").isNotNull())
    indexer = StringIndexer(inputCol="primary_type", outputCol="label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=_filled(FEATURES), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(maxIter=50, regParam=0.01, family="multinomial")
    model = Pipeline(stages=[indexer, _imputer(FEATURES), assembler, scaler, lr]).fit(labelled.where(F.col("split") == "train"))
    labels = model.stages[0].labels
    scored = _score(model, data)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    return to_name.transform(scored).select(
        "id", "primary_type", "predicted_type",
        F.array_max(vector_to_array("probability")).alias("probability"), "split",
    )


def _score(model, data: DataFrame) -> DataFrame:
    # The label indexer is only needed for training; scoring uses the remaining stages.
    out = data
    for stage in model.stages[1:]:
        out = stage.transform(out)
    return out


def base_experience_regression(spark: SparkSession, root: str, holdout: float = 0.2, seed: int = 13) -> DataFrame:
    """Regress base experience on statistics and size; predict it for every creature, filling gaps.

    Output: ``id, base_experience, predicted, filled, split``; ``filled`` is the
    known value, or the prediction where the document has none.
    """
    return regress_base_experience(creature_features(current_creatures(spark, root, CREATURE_COLUMNS)), holdout, seed)


def regress_base_experience(features: DataFrame, holdout: float = 0.2, seed: int = 13) -> DataFrame:
    """Fit the base-experience regression on known, non-held-out rows and predict every row."""
    data = _with_split(features, holdout, seed)
    known = data.where(F.col("base_experience").isNotNull() & (F.col("split") == "train"))
    assembler = VectorAssembler(inputCols=_filled(FEATURES), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="base_experience", regParam=0.1)
    model = Pipeline(stages=[_imputer(FEATURES), assembler, lr]).fit(known.withColumn("base_experience", F.col("base_experience").cast("double")))
    scored = model.transform(data)
    return scored.select(
        "id", "base_experience", F.col("prediction").alias("predicted"),
        F.coalesce(F.col("base_experience").cast("double"), F.col("prediction")).alias("filled"), "split",
    )


def stat_clusters(spark: SparkSession, root: str, k: int = 6, seed: int = 17) -> DataFrame:
    """Cluster current creatures by standardised statistic profiles with k-means (Lloyd iterations).

    Output: ``id, cluster, distance`` (Euclidean distance to the cluster centre
    in standardised units).
    """
    return cluster_stats(creature_features(current_creatures(spark, root, CREATURE_COLUMNS)), k, seed)


def cluster_stats(data: DataFrame, k: int = 6, seed: int = 17) -> DataFrame:
    """k-means over the standardised statistics of ``data``; ``id, cluster, distance``."""
    spark = data.sparkSession
    assembler = VectorAssembler(inputCols=_filled(list(STAT_NAMES)), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[_imputer(list(STAT_NAMES)), assembler, scaler, km]).fit(data)
    centers = model.stages[-1].clusterCenters()
    centre_rows = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, centre array<double>")
    scored = model.transform(data).select("id", "cluster", vector_to_array("features").alias("f"))
    with_centre = scored.join(F.broadcast(centre_rows), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("f", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    return with_centre.select("id", "cluster", dist.alias("distance"))
