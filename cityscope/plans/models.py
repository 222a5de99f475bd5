"""Vulnerability classifier: flags high-vulnerability readings from the combined dataset.

Features per reading of a known city: temperature, humidity, cloud cover,
census population (carried forward, as in the yearly index) and the region's
flood risk for the reading year. The label marks readings whose yearly score
is in the top quarter. A logistic regression is trained with Spark ML on a
seeded split, saved, loaded back and used to score every row, as a deployed
model would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityscope.operators.joins import join_small
from cityscope.plans.census import resolve_flood
from cityscope.plans.yearly import uvi_yearly_index
from cityscope.session import fresh_dir
from cityscope.tables import materialize, read_table

CLASSIFIER_FEATURES = ("temp", "humidity", "clouds", "population", "flood_risk")
HIGH_QUANTILE = 0.75


def classifier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Yearly index rows with a score, the region's flood risk, and the high/low label."""
    rows = uvi_yearly_index(spark, root).filter(F.col("uvi").isNotNull())
    flood = resolve_flood(read_table(spark, root, "flood_zones")).select("region_code", "year", "flood_risk")
    rows = join_small(rows, flood, ["region_code", "year"], "left").withColumn(
        "flood_risk", F.coalesce("flood_risk", F.lit(0.0)))
    threshold = rows.approxQuantile("uvi", [HIGH_QUANTILE], 0.001)
    cut = threshold[0] if threshold else 0.0
    return rows.withColumn("high", (F.col("uvi") >= F.lit(cut)).cast("double"))


def train_classifier(rows: DataFrame, model_path: str, seed: int = 7):
    """Fit the scaled logistic-regression pipeline on a seeded 80 % split and save it.

    Rows that are alike in features and label, as a reading's are in all areas of its
    region, are trained on once and count as often as they occur. Returns
    ``(model, test_rows)``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = rows.select("region_code", "year", "id", "dt", "osm_id", "high",
                       *[F.col(c).cast("double").alias(c) for c in CLASSIFIER_FEATURES])
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    alike = train.groupBy("high", *CLASSIFIER_FEATURES).agg(F.count("*").cast("double").alias("times"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="raw_features", handleInvalid="skip"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="high", weightCol="times", maxIter=200, regParam=0.0),
    ])
    model = pipeline.fit(materialize(alike, "classifier_training"))
    model.write().overwrite().save(model_path)
    return model, test


def score(model_path: str, rows: DataFrame) -> DataFrame:
    """Load a saved classifier and score rows: ``prediction`` and ``probability_high``."""
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    model = PipelineModel.load(model_path)
    scored = model.transform(rows)
    return scored.withColumn("probability_high", vector_to_array("probability")[1]).drop(
        "raw_features", "features", "rawPrediction", "probability")


def vulnerability_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train, save and deploy the classifier; return every labelled row with its score."""
    path = model_path or fresh_dir(spark, "vulnerability_classifier")
    rows = materialize(classifier_rows(spark, root), "classifier_rows")
    train_classifier(rows, path)
    data = rows.select("region_code", "year", "id", "dt", "osm_id", "high",
                       *[F.col(c).cast("double").alias(c) for c in CLASSIFIER_FEATURES])
    return score(path, data)
