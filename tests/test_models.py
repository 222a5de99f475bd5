from pyspark.sql import functions as F

from cityscope.plans.models import CLASSIFIER_FEATURES, classifier_rows, score, train_classifier
from cityscope.plans.yearly import uvi_regression, uvi_yearly_index


def test_classifier_held_out_accuracy(spark, sf001, scratch):
    rows = classifier_rows(spark, sf001).checkpoint()
    assert rows.count() > 100
    model, test = train_classifier(rows, scratch + "/model")
    scored = score(scratch + "/model", test)
    n = scored.count()
    correct = scored.filter(F.col("prediction") == F.col("high")).count()
    assert n > 20 and correct / n >= 0.9


def test_classifier_trains_on_alike_rows_once(spark, scratch, monkeypatch):
    from pyspark.ml.classification import LogisticRegression

    seen, fit = [], LogisticRegression.fit
    monkeypatch.setattr(LogisticRegression, "fit", lambda self, data: seen.append(data) or fit(self, data))
    reading, area = F.col("id") % 20, F.floor(F.col("id") / 20)
    rows = spark.range(1000).select(
        F.lit("LON").alias("region_code"), F.lit(2024).alias("year"), reading.alias("id"), F.lit(None).cast("timestamp").alias("dt"), area.alias("osm_id"),
        (reading > 14).cast("double").alias("high"), *[(reading * k % 7 + reading).alias(c) for k, c in enumerate(CLASSIFIER_FEATURES)])
    _, test = train_classifier(rows, scratch + "/alike")
    assert seen[0].count() == 20
    assert seen[0].agg({"times": "sum"}).first()[0] == 1000 - test.count()


def test_regression_recovers_formula(spark, sf001, scratch):
    coef = dict(uvi_regression(spark, sf001, model_path=scratch + "/lr").collect())
    assert abs(coef["intercept"]) < 1e-6
    for term, value in [("population", 1e-4), ("temp", 1e-3), ("humidity", -5e-4), ("clouds", 2e-4)]:
        assert abs(coef[term] - value) <= 1e-6 * abs(value)


def test_regression_reads_each_reading_once(spark, sf001, scratch, monkeypatch):
    from pyspark.ml.regression import LinearRegression

    seen, fit = [], LinearRegression.fit
    monkeypatch.setattr(LinearRegression, "fit", lambda self, data: seen.append((data, self.getWeightCol())) or fit(self, data))
    uvi_regression(spark, sf001, model_path=scratch + "/lr_once")
    (data, weight), index = seen[0], uvi_yearly_index(spark, sf001).filter("uvi is not null")
    assert data.count() == index.join(index.groupBy("region_code").agg({"osm_id": "min"}), "region_code").filter("osm_id = `min(osm_id)`").count()
    assert data.agg({weight: "sum"}).first()[0] == index.count()
