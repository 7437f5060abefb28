"""Cluster similar ad slots into segments so planners can find substitutes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop, struct

from slotledger.functions import ratio
from slotledger.sources.scratch import materialize

FEATURES = ("log_volume", "log_ctr", "log_cpm")

# A standard deviation this small is floating-point error, so the feature is treated as constant.
_CONSTANT = 1e-12


def slot_features(history: DataFrame) -> DataFrame:
    """Compute the log of each slot's daily volume, CTR and CPM from its paid rows."""
    paid = history.filter(
        col("slot_id").isNotNull()
        & (col("impressions") > 0)
        & (col("actual_cost") > 0)
        & (col("clicks") >= 0)
    )
    impressions = F.sum("impressions")
    return paid.groupBy("slot_id").agg(
        log(ratio(impressions, count("*"))).alias("log_volume"),
        log(ratio(F.sum("clicks") + 1, impressions)).alias("log_ctr"),
        log(ratio(1000 * F.sum("actual_cost"), impressions)).alias("log_cpm"),
    )


def slot_segments(
    history: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return `slot_features` with a zero-based ``segment`` from k-means on standardised features."""
    slots = materialize(slot_features(history))
    stats = slots.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        if stddev and stddev > _CONSTANT
    ]
    if not scaled_features:
        return slots.withColumn("segment", lit(0))
    features_df = slots.withColumn("features", array_to_vector(array(*scaled_features)))
    model = KMeans(k=num_segments, seed=seed, tol=0.02, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
