"""The forest and its importances on the small tables meet their accuracy bars."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import spark_frame
from wattgrid.plans import market, modeling
from wattgrid.sources.tables import MarketReports


@pytest.fixture(scope="module")
def models(spark, sf_small):
    return modeling.WindPriceModels(market.market_hourly(MarketReports.from_dir(spark, sf_small)))


def test_forest_beats_mean_on_test_rows(models):
    pred = spark_frame(modeling.random_forest_fit(models.rows, models.split))
    train, test = pred[pred.split == "train"], pred[pred.split == "test"]
    assert len(test) > 0
    base = np.sqrt(np.mean((test.label - train.label.mean()) ** 2))
    rmse = np.sqrt(np.mean((test.label - test.prediction) ** 2))
    assert rmse <= 0.95 * base
    assert pred.prediction.between(train.label.min(), train.label.max()).all()


def test_feature_importance_ranking(models):
    imp = spark_frame(modeling.feature_importance(models.rows, models.split))
    assert list(imp["rank"]) == list(range(1, len(imp) + 1)) and len(imp) <= 15
    assert set(imp.feature) <= set(models.rows.names)
    assert imp.importance.between(0, 1).all() and imp.importance.is_monotonic_decreasing
    assert any(f == "lmp" or f.endswith("_wavg_price") for f in imp.feature)


def test_split_is_complete_and_disjoint(models):
    counts = {r["split"]: r["count"] for r in models.split.groupBy("split").count().collect()}
    n = models.rows.frame.count()
    assert counts["test"] == int(np.ceil(0.25 * n)) and counts["train"] + counts["test"] == n


def test_feature_matrix_rows_complete(models):
    fm = models.rows.features_map()
    assert fm.filter(F.col("label").isNull()).count() == 0
    names = models.rows.names
    assert names[:3] == ["actual_load", "forecast_load", "forecast_error"]
    assert "wind_wavg_price" not in names and "run_of_river_economic_max" not in names
