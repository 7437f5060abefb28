import math

import pytest
from pyspark.sql.functions import col, date_add, expr, floor, lit

from slotledger.queries.reports import approx_cpm_quantiles, approx_inventory_reach
from slotledger.reports.inventory import inventory_reach
from tests.support import assert_rows_equal, march

EXACT_REACH_SQL = """
WITH used AS (
    FROM delivery_history WHERE impressions > 0 AND project_id IS NOT NULL AND slot_id IS NOT NULL),
windows AS (SELECT DISTINCT dt, device_type, unnest([7, 28]) AS window_days FROM used)
SELECT w.*, count(*) AS row_count, count(DISTINCT slot_id) AS slots,
       count(DISTINCT (project_id, slot_id)) AS placements
FROM windows w
JOIN used u ON u.device_type = w.device_type AND u.dt BETWEEN w.dt - window_days + 1 AND w.dt
GROUP BY ALL
"""
CPM_VALUES_SQL = """
SELECT CAST(date_trunc('month', dt) AS DATE), media_type,
       list_sort(list(1000 * CAST(actual_cost AS DOUBLE) / impressions))
FROM delivery_history WHERE dt IS NOT NULL AND actual_cost > 0 AND impressions > 0 GROUP BY ALL
"""


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    history = spark.range(300_000).select(
        date_add(lit(march(1)), (col("id") % 3).cast("int")).alias("dt"),
        col("id").alias("project_id"),
        floor(col("id") / 6).alias("slot_id"),
        lit("M").alias("device_type"),
        lit(1).alias("impressions"),
    )
    reach = inventory_reach(history).collect()
    assert len(reach) == 6
    for row in reach:
        assert row.slots == pytest.approx(50_000, rel=0.03)
        assert row.placements == pytest.approx(100_000 * row.dt.day, rel=0.03)

    reach_with_duplicates = inventory_reach(history.union(history).repartition(5))
    assert_rows_equal(
        reach_with_duplicates.withColumn("row_count", expr("row_count div 2")), reach
    )
