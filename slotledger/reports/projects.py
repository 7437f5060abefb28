"""Delivery and spend reports by project."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, unix_date, when

from slotledger.functions import is_booked, ratio, total, totals, without_nan


def project_daily_report(report: DataFrame) -> DataFrame:
    """Aggregate an `active_report` by project, day and channel, adding CTR, CPM and CPC."""
    impressions = col("impressions")
    clicks = col("clicks")
    cost = col("actual_cost")
    return (
        report.groupBy("project_id", "dt", "media_type")
        .agg(
            count_distinct("slot_id").alias("slots"),
            *totals("impressions", "clicks", "agency_impressions", "actual_cost"),
        )
        .withColumns(
            {
                "ctr": ratio(clicks, impressions),
                "cpm": ratio(1000 * cost, impressions),
                "cpc": ratio(cost, clicks),
            }
        )
    )


def project_pacing(history: DataFrame) -> DataFrame:
    """Compute cumulative delivery, spend and ``pace`` (actual / estimated delivery) per project.

    Rows are pre-aggregated, so a window partition has one row per day regardless of project size.
    """
    daily_totals = (
        history.dropna(subset=["project_id", "dt"])
        .withColumn("est_impressions", without_nan(col("est_impressions")))
        .groupBy("project_id", "dt")
        .agg(*totals("impressions", "est_impressions", "actual_cost"))
    )
    project_window = Window.partitionBy("project_id").orderBy("day_no")
    running_totals = [
        F.sum(name)
        .over(project_window)
        .cast(daily_totals.schema[name].dataType)
        .alias(f"cum_{name}")
        for name in ("impressions", "est_impressions", "actual_cost")
    ]
    impressions_7d = (
        F.sum("impressions")
        .over(project_window.rangeBetween(-6, 0))
        .alias("impressions_7d")
    )
    return (
        daily_totals.withColumn("day_no", unix_date("dt"))
        .select("project_id", "dt", "impressions", impressions_7d, *running_totals)
        .withColumn("pace", ratio(col("cum_impressions"), col("cum_est_impressions")))
    )


def residual_traffic_share(history: DataFrame) -> DataFrame:
    """Sum booked and residual impressions per project and device, with residual share and cost."""
    mobile = col("device_type").eqNullSafe("M")
    booked = is_booked(col("resource_attr"))
    segments = {
        "mobile_booked": mobile & booked,
        "mobile_residual": mobile & ~booked,
        "pc_booked": ~mobile & booked,
        "pc_residual": ~mobile & ~booked,
    }
    impressions = col("impressions")
    by_project = history.dropna(subset=["project_id"]).groupBy("project_id")
    return by_project.agg(
        *(
            total(when(condition, impressions)).alias(name)
            for name, condition in segments.items()
        ),
        ratio(total(when(~booked, impressions)), total(impressions)).alias(
            "residual_share"
        ),
        total(when(~booked, col("actual_cost"))).alias("residual_cost"),
    )
