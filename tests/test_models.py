"""Learned models: the scored rows are exactly the test rows, no test outcome reaches the fit, the
models beat their simple baselines on held-out data, and saved models load back."""

import math

import pytest
from oracle import assert_matches
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from stratus.operators import models
from stratus.operators.models_sql import CORRECTION_TEST_PAIRS_SQL, NOWCAST_TEST_EXAMPLES_SQL
from stratus.plans import models as jobs


@pytest.fixture(scope="module")
def correction(spark, sf01):
    return jobs.run_forecast_correction_model(spark, sf01).cache()


@pytest.fixture(scope="module")
def nowcast(spark, sf01):
    return jobs.run_rain_nowcast_model(spark, sf01).cache()


def test_correction_scores_exactly_the_test_pairs(correction, sf01):
    assert_matches(correction.drop("corrected_temp"), sf01, CORRECTION_TEST_PAIRS_SQL)


def test_correction_beats_the_raw_forecast(correction):
    r = correction.agg(F.avg(F.abs(F.col("corrected_temp") - F.col("observed_temp"))).alias("fixed"),
                       F.avg(F.abs(F.col("forecast_temp") - F.col("observed_temp"))).alias("raw")).first()
    assert r.fixed < r.raw


def test_correction_ignores_test_observations(spark, sf01):
    """Changing every observation after the cut-off leaves the corrected values unchanged."""
    forecast = spark.read.parquet(f"{sf01}/forecast_weather.parquet")
    current = spark.read.parquet(f"{sf01}/current_weather.parquet")
    after = F.col("date_unix") >= F.lit(models.CUTOFF).cast("timestamp")
    shifted = current.withColumn("main_temp", F.when(after, F.col("main_temp") + 40.0).otherwise(F.col("main_temp")))
    a = models.forecast_correction(forecast, current).select("latitude", "longitude", "date_unix",
                                                             "datetime_extracted", "corrected_temp")
    b = models.forecast_correction(forecast, shifted).select("latitude", "longitude", "date_unix",
                                                             "datetime_extracted", "corrected_temp")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_nowcast_scores_exactly_the_test_examples(nowcast, sf01):
    assert_matches(nowcast.drop("probability"), sf01, NOWCAST_TEST_EXAMPLES_SQL)


def test_nowcast_beats_the_base_rate(spark, nowcast, sf01):
    ex = models.nowcast_examples(spark.read.parquet(f"{sf01}/current_weather.parquet"))
    base = ex.filter(F.col("date_unix") < F.lit(models.CUTOFF).cast("timestamp")).agg(
        F.avg(F.col("label").cast("double"))).first()[0]
    rows = nowcast.collect()
    assert rows and all(0.0 < r.probability < 1.0 for r in rows)
    model_loss = sum(-math.log(r.probability if r.label else 1 - r.probability) for r in rows) / len(rows)
    base_loss = sum(-math.log(base if r.label else 1 - base) for r in rows) / len(rows)
    assert model_loss < base_loss


def test_models_run_on_rows_with_nulls_and_repeats(spark, odd):
    assert_matches(jobs.run_rain_nowcast_model(spark, odd).drop("probability"), odd, NOWCAST_TEST_EXAMPLES_SQL)
    assert_matches(jobs.run_forecast_correction_model(spark, odd).drop("corrected_temp"), odd,
                   CORRECTION_TEST_PAIRS_SQL)


def test_climate_clusters_cover_every_city_once(spark, sf01, odd):
    for d in (sf01, odd):
        out = jobs.run_climate_kmeans(spark, d)
        cw = spark.read.parquet(f"{d}/current_weather.parquet")
        ids = (cw.filter(F.col("id").isNotNull() & F.col("date_unix").isNotNull() & F.col("main_temp").isNotNull())
               .select("id").distinct())
        assert out.count() == out.select("id").distinct().count() == ids.count()
        clusters = [r.cluster for r in out.select("cluster").distinct().collect()]
        assert all(0 <= c < 4 for c in clusters) and len(clusters) == min(4, ids.count())


def test_saved_nowcast_model_scores_new_rows(spark, sf01, scratch):
    cw = spark.read.parquet(f"{sf01}/current_weather.parquet")
    path = f"{scratch}/nowcast"
    first = models.rain_nowcast(cw, model_path=path)
    ex = models.nowcast_examples(cw).filter(F.col("date_unix") >= F.lit(models.CUTOFF).cast("timestamp"))
    again = models.load_model(path).transform(ex)
    a = first.select("id", "date_unix", "probability").orderBy("id", "date_unix").collect()
    b = again.select("id", "date_unix", vector_to_array("probability")[1].alias("p")).orderBy("id", "date_unix").collect()
    assert len(a) == len(b)
    assert all(math.isclose(x.probability, min(max(y.p, 1e-9), 1 - 1e-9), rel_tol=1e-9) for x, y in zip(a, b))
