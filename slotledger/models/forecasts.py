"""Forecasts for booked days on or after ``start``, trained only on history before ``start``.

Delivery and click-through rate (CTR) vary multiplicatively, so all models are fitted in log space.
Effects are ordered from coarse to fine, so an unseen slot or project falls back to its channel.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sqrt,
    weekday,
    when,
)

from slotledger.functions import all_present, is_booked, parse_estimate, without_nan
from slotledger.models.additive import AdditiveModel, Level
from slotledger.operators import filter_date_range
from slotledger.plans.schedule import bookings
from slotledger.schema import KEY

# Clipping bound for the daily log ratio of delivered to estimated impressions. Larger deviations
# are more likely tracking errors than a property of the slot.
_MAX_LOG_RATIO = 1.5
# Below this many impressions, daily CTR is mostly noise.
_MIN_IMPRESSIONS = 100
# Scales the logistic function to approximate the standard normal CDF.
_PROBIT_SCALE = 1.702
# Keeps risk probabilities away from 0 and 1 when history has zero variance.
_MIN_VARIANCE = 1e-4
# Fallback CTR when there is no training data.
_NEUTRAL_CTR = 0.01

_DELIVERY_LEVELS = (
    Level(["estimated"], prior=0.001),
    Level(["estimated", "channel", "weekend"], prior=2),
    Level(["estimated", "slot_id"], prior=0.2),
)
_CLICK_LEVELS = (
    Level(["weekend"], prior=0.001),
    Level(["channel"], prior=1),
    Level(["slot_id"], prior=0.5),
    Level(["project_id"], prior=0.5),
)


def _add_context_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"channel": coalesce("media_type", lit("")), "weekend": weekday("dt") >= 5}
    )


def _training_history(history: DataFrame, start: date) -> DataFrame:
    return _add_context_features(
        filter_date_range(history.filter(all_present(KEY)), before=start)
    )


def _upcoming_schedule(schedule_current: DataFrame, start: date) -> DataFrame:
    upcoming_df = filter_date_range(schedule_current, start=start)
    booked_df = _add_context_features(
        bookings(upcoming_df, "media_type", "est_impressions")
    )
    return booked_df.withColumn(
        "est_impressions", parse_estimate(col("est_impressions"))
    )


def _expected_delivery(
    history: DataFrame, schedule_current: DataFrame, start: date
) -> DataFrame:
    """Return upcoming days with the ``expected`` log ratio of impressions to ``baseline``.

    The baseline is the day's estimate if it has one (``estimated``), and 1 otherwise. Historical
    days with an estimate are used as training examples for both cases.
    """
    estimate = without_nan(col("est_impressions"))
    is_estimated = col("estimated")
    has_estimate = coalesce((estimate > 0) & (estimate < math.inf), lit(False))
    baseline = when(is_estimated, estimate).otherwise(1.0)

    measured_df = _training_history(history, start).filter(
        is_booked(col("resource_attr")) & (col("impressions") > 0)
    )
    training_df = measured_df.withColumn("estimated", explode(lit([False, True])))
    log_ratio = log(col("impressions") / baseline)
    clipped = greatest(least(log_ratio, lit(_MAX_LOG_RATIO)), lit(-_MAX_LOG_RATIO))
    model = AdditiveModel.fit(
        training_df.filter(has_estimate | ~is_estimated),
        when(is_estimated, clipped).otherwise(log_ratio),
        _DELIVERY_LEVELS,
    )
    upcoming_df = _upcoming_schedule(schedule_current, start).withColumn(
        "estimated", has_estimate
    )
    return model.predict(upcoming_df).withColumn("baseline", baseline)


def predict_impressions(
    history: DataFrame, schedule_current: DataFrame, start: date
) -> DataFrame:
    """Forecast impressions for each booked day.

    Estimates are adjusted by the channel's and slot's historical delivery against estimates. Days
    with only a placeholder fall back to the slot's typical volume.
    """
    predicted = (col("baseline") * exp("expected")).alias("predicted_impressions")
    forecast_df = _expected_delivery(history, schedule_current, start)
    return forecast_df.select(*KEY, "est_impressions", predicted)


def underdelivery_risk(
    history: DataFrame, schedule_current: DataFrame, start: date, share: float = 0.8
) -> DataFrame:
    """Return the probability that each booked day delivers less than ``share`` of its estimate.

    Days without an estimate are excluded.
    """
    z_score = (math.log(share) - col("expected")) / sqrt(
        col("variance") + _MIN_VARIANCE
    )
    risk = (1 / (1 + exp(-_PROBIT_SCALE * z_score))).alias("risk")
    forecast_df = _expected_delivery(history, schedule_current, start).filter(
        "estimated"
    )
    return forecast_df.select(*KEY, "est_impressions", risk)


def predict_click_rate(
    history: DataFrame, schedule_current: DataFrame, start: date
) -> DataFrame:
    """Forecast CTR for each booked day from its channel, slot and project."""
    impressions = col("impressions")
    clicks = col("clicks")
    training_df = _training_history(history, start).filter(
        (impressions >= _MIN_IMPRESSIONS) & clicks.between(0, impressions)
    )
    # Add a pseudocount of 0.5 to avoid log(0) on days with no clicks.
    log_lift = log((clicks + 0.5) / impressions / _NEUTRAL_CTR)
    model = AdditiveModel.fit(training_df, log_lift, _CLICK_LEVELS)
    ctr = least(_NEUTRAL_CTR * exp("expected"), lit(1.0)).alias("predicted_ctr")
    return model.predict(_upcoming_schedule(schedule_current, start)).select(*KEY, ctr)
