"""Calibrate agency impression counts against the advertiser's first-party counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    exp,
    log,
    regr_intercept,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from slotledger.functions import total
from slotledger.operators import lookup
from slotledger.sources.scratch import materialize


def agency_count_calibration(history: DataFrame, min_distinct: int = 10) -> DataFrame:
    """Fit first-party = ``scale_factor`` x agency ^ ``slope`` per channel and impute missing data.

    The fit is a log-log least squares regression. ``imputed_impressions`` sums the predictions for
    rows with agency impressions but no first-party impressions. Channels with fewer than
    ``min_distinct`` distinct agency counts in the training data are not fitted.
    """
    is_tracked = col("impressions") > 0
    is_untracked = zeroifnull("impressions") == 0
    log_first_party = when(is_tracked, log("impressions"))
    log_agency = log("agency_impressions")
    # Wrap the join key in a struct to make joins on channel null-safe.
    agency_df = history.filter(col("agency_impressions") > 0).withColumn(
        "channel", struct("media_type")
    )

    can_fit = (
        count_distinct(when(is_tracked, col("agency_impressions"))) >= min_distinct
    )
    coefficients_df = materialize(
        agency_df.groupBy("channel").agg(
            count_if(is_tracked).alias("training_rows"),
            count_if(is_untracked).alias("unmeasured_rows"),
            when(can_fit, regr_slope(log_first_party, log_agency)).alias("slope"),
            when(can_fit, regr_intercept(log_first_party, log_agency)).alias(
                "intercept"
            ),
        )
    )
    imputed_df = (
        lookup(agency_df.filter(is_untracked), coefficients_df, ["channel"], salt=True)
        .groupBy("channel")
        .agg(total(exp(col("intercept") + col("slope") * log_agency)).alias("imputed"))
    )
    return coefficients_df.join(imputed_df, "channel", "left").select(
        "channel.media_type",
        "training_rows",
        "unmeasured_rows",
        "slope",
        exp("intercept").alias("scale_factor"),
        when(col("slope").isNotNull(), zeroifnull("imputed")).alias(
            "imputed_impressions"
        ),
    )
