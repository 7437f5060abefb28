from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from slotledger.models import forecasts
from slotledger.models.additive import AdditiveModel, Level
from slotledger.models.segments import FEATURES, slot_segments
from slotledger.queries import models
from slotledger.queries.common import FORECAST_START
from slotledger.schema import HISTORY
from slotledger.sources.tables import create_small_df
from tests.support import assert_matches_sql, connect_duckdb, table

FORECASTS = [
    (forecasts.predict_impressions, float("inf")),
    (forecasts.predict_click_rate, 1),
    (forecasts.underdelivery_risk, 1),
]


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def held_out(predictions_df, data_dir: str, ground_truth_sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        connection.register("predictions", predictions_df.toArrow())
        join_sql = f"FROM predictions JOIN ({ground_truth_sql}) USING (dt, project_id, slot_id)"
        return connection.sql(join_sql).df()


ACTUAL_IMPRESSIONS_SQL = """SELECT dt, project_id, slot_id, max(impressions) AS truth FROM delivery_history
               GROUP BY ALL HAVING truth > 0"""


def test_impression_forecast_outperforms_planner_estimates(spark, sample_dir):
    holdout = held_out(
        models.predict_scheduled_impressions(spark, sample_dir),
        sample_dir,
        ACTUAL_IMPRESSIONS_SQL,
    )

    def compute_log_mae(predictions, actuals):
        return np.abs(np.log1p(predictions) - np.log1p(actuals.truth)).mean()

    with_estimate = holdout[holdout.est_impressions > 0]
    without_estimate = holdout[~(holdout.est_impressions > 0)]
    assert len(with_estimate) >= 1000
    planner_error = compute_log_mae(with_estimate.est_impressions, with_estimate)
    assert (
        compute_log_mae(with_estimate.predicted_impressions, with_estimate)
        < 0.65 * planner_error
    )
    assert compute_log_mae(
        without_estimate.predicted_impressions, without_estimate
    ) < 0.6 * compute_log_mae(holdout.truth.median(), without_estimate)


def test_click_rate_forecast_outperforms_constant_baseline(spark, sample_dir):
    actual_ctr_sql = f"""
        SELECT *, clicks / impressions AS rate,
               avg(clicks / impressions) FILTER (dt < DATE '{FORECAST_START}') OVER () AS flat
        FROM delivery_history WHERE impressions >= 100 AND clicks BETWEEN 0 AND impressions"""
    holdout = held_out(
        models.predict_click_rate(spark, sample_dir), sample_dir, actual_ctr_sql
    )
    assert len(holdout) >= 1000
    baseline_mae = (holdout.flat - holdout.rate).abs().mean()
    assert (holdout.predicted_ctr - holdout.rate).abs().mean() < 0.6 * baseline_mae


def test_underdelivery_risk_has_high_auc_and_matches_observed_rate(spark, sample_dir):
    holdout = held_out(
        models.underdelivery_risk(spark, sample_dir), sample_dir, ACTUAL_IMPRESSIONS_SQL
    )
    is_shortfall = 5 * holdout.truth < 4 * holdout.est_impressions
    assert min(is_shortfall.sum(), (~is_shortfall).sum()) >= 300
    auc = (holdout.risk.rank()[is_shortfall].mean() - (is_shortfall.sum() + 1) / 2) / (
        ~is_shortfall
    ).sum()
    assert auc > 0.85
    assert holdout.risk.mean() == pytest.approx(is_shortfall.mean(), abs=0.05)


def test_small_group_effects_shrink_and_unseen_groups_have_higher_variance(spark):
    train_df = create_small_df(
        spark, [("rare", -4.0), *[("common", 4.0)] * 3], "g string, y double"
    )
    model = AdditiveModel.fit(train_df, col("y"), [Level(["g"], prior=0.25)])
    test_df = create_small_df(spark, zip(["common", "rare", "unseen"]), "g string")
    common, rare, unseen = sorted(model.predict(test_df).collect())
    assert [common.expected, rare.expected, unseen.expected] == pytest.approx(
        [3, -8 / 3, 0]
    )
    assert common.variance < rare.variance < unseen.variance


def test_segments_explain_most_feature_variance(spark, sample_dir):
    segments_df = models.slot_segments(spark, sample_dir)
    features_sql = """
        SELECT slot_id, ln(avg(impressions)) AS log_volume,
               ln((sum(clicks) + 1) / sum(impressions)) AS log_ctr,
               ln(1000 * sum(actual_cost) / sum(impressions)) AS log_cpm
        FROM delivery_history
        WHERE slot_id IS NOT NULL AND impressions > 0 AND actual_cost > 0 AND clicks >= 0
        GROUP BY slot_id"""
    assert_matches_sql(segments_df.drop("segment"), features_sql, sample_dir)

    slots = segments_df.toArrow().to_pandas()
    scaled = slots[list(FEATURES)].apply(lambda x: (x - x.mean()) / x.std(ddof=0))
    inertia = (
        ((scaled - scaled.groupby(slots.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(slots.segment) == set(range(6))
    assert inertia < 0.5 * scaled.size


@pytest.mark.parametrize("volumes", [[], [5], [5, 5], [5, 5, 900]])
def test_identical_slots_share_segment_in_small_datasets(spark, volumes):
    lines = [f"{slot},{volume},1,1" for slot, volume in enumerate(volumes)]
    history_df = table(
        spark, HISTORY, "\n".join(["slot_id,impressions,clicks,actual_cost", *lines])
    )
    slots = slot_segments(history_df).collect()
    assert len(slots) == len(volumes)
    assert len({(row.log_volume, row.segment) for row in slots}) == len(set(volumes))
    assert all(row.segment in range(6) for row in slots)
