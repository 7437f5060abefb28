"""DuckDB SQL for the exact queries in `slotledger.queries.reports`."""

from slotledger.queries import common_sql as sql
from slotledger.queries.common_sql import COMPLETE_KEY, KEY

PROJECT_DAILY_REPORT = f"""
SELECT *, clicks / nullif(impressions, 0) AS ctr,
       1000 * CAST(actual_cost AS DOUBLE) / nullif(impressions, 0) AS cpm,
       CAST(actual_cost AS DOUBLE) / nullif(clicks, 0) AS cpc
FROM (SELECT project_id, dt, media_type, count(DISTINCT slot_id) AS slots,
             {sql.sums("impressions", "clicks", "agency_impressions")},
             {sql.sum_money("actual_cost")} AS actual_cost
      FROM {sql.report("delivery_history")} GROUP BY ALL)
"""

PROJECT_PACING = f"""
WITH days AS (
    SELECT project_id, dt, {sql.sums("impressions")}, sum(actual_cost) AS cost,
           coalesce(sum(if(isnan(est_impressions), 0, est_impressions)), 0) AS estimate
    FROM delivery_history GROUP BY ALL)
SELECT d.project_id, d.dt, d.impressions,
       CAST(sum(e.impressions) FILTER (e.dt >= d.dt - 6) AS BIGINT) AS impressions_7d,
       CAST(sum(e.impressions) AS BIGINT) AS cum_impressions,
       sum(e.estimate) AS cum_est_impressions, {sql.sum_money("e.cost")} AS cum_actual_cost,
       cum_impressions / nullif(cum_est_impressions, 0) AS pace
FROM days d JOIN days e ON e.project_id = d.project_id AND e.dt <= d.dt
GROUP BY d.project_id, d.dt, d.impressions
"""

_CLASS_IMPRESSIONS_TEMPLATE = (
    "CAST(coalesce(sum(impressions) FILTER (class = '{c}'), 0) AS BIGINT) AS {c}"
)

RESIDUAL_TRAFFIC_SHARE = f"""
SELECT project_id,
       {sql.each(_CLASS_IMPRESSIONS_TEMPLATE, "mobile_booked", "mobile_residual", "pc_booked", "pc_residual")},
       (mobile_residual + pc_residual) / nullif(sum(impressions), 0) AS residual_share,
       {sql.sum_money("if(class LIKE '%residual', actual_cost, 0)")} AS residual_cost
FROM (SELECT *, if(device_type = 'M', 'mobile', 'pc')
                || if(resource_attr <> '余量', '_booked', '_residual') AS class
      FROM delivery_history WHERE project_id IS NOT NULL)
GROUP BY project_id
"""

FLIGHT_DELIVERY = f"""
WITH flights AS (
    SELECT project_id, slot_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS booked_days,
           {sql.sum_money("actual_cost")} AS actual_cost
    FROM (SELECT *, row_number() OVER (PARTITION BY project_id, slot_id ORDER BY dt) AS place
          FROM {sql.filter_complete_keys(sql.EXACT_SCHEDULE)})
    GROUP BY project_id, slot_id, dt - CAST(place AS INTEGER))
SELECT f.*, CAST(coalesce(sum(impressions) FILTER (dt <= last_dt), 0) AS BIGINT) AS impressions,
       count(DISTINCT dt) FILTER (dt <= last_dt AND impressions > 0) AS delivered_days,
       CAST(coalesce(sum(impressions) FILTER (dt > last_dt), 0) AS BIGINT) AS next_day_impressions
FROM flights f LEFT JOIN delivery_history h
  ON h.project_id = f.project_id AND h.slot_id = f.slot_id AND dt BETWEEN first_dt AND last_dt + 1
GROUP BY ALL
"""

MEASUREMENT_DISCREPANCIES = f"""
SELECT project_id, slot_id, side, count(*) AS compared_days,
       CAST(sum(own) AS BIGINT) AS own_impressions,
       CAST(sum(reported) AS BIGINT) AS reported_impressions,
       (sum(reported) - sum(own)) / sum(own) AS discrepancy
FROM (SELECT {KEY}, max(impressions) AS own FROM delivery_history GROUP BY ALL)
JOIN (SELECT {KEY}, 'agency' AS side, sum(agency_impressions) AS reported
      FROM third_party GROUP BY ALL
      UNION ALL SELECT {KEY}, 'media', sum(media_impressions) FROM third_party GROUP BY ALL)
USING ({KEY})
WHERE own > 0 AND reported <> 0
GROUP BY ALL HAVING 10 * abs(sum(reported) - sum(own)) > sum(own)
"""

DELIVERY_ANOMALIES = f"""
WITH days AS (
    SELECT {KEY}, max(impressions) AS impressions FROM delivery_history
    WHERE {COMPLETE_KEY} AND impressions IS NOT NULL AND resource_attr <> '余量' GROUP BY ALL),
levels AS (
    SELECT project_id, slot_id, median(impressions) AS usual FROM days
    GROUP BY ALL HAVING count(*) >= 7)
SELECT {KEY}, impressions, usual,
       median(abs(impressions - usual)) OVER (PARTITION BY project_id, slot_id) AS spread,
       if(impressions > usual, 'spike', 'drop') AS direction
FROM days JOIN levels USING (project_id, slot_id)
QUALIFY abs(impressions - usual) > greatest(5 * spread, usual / 2)
"""

DELIVERY_ROLLUP = f"""
SELECT CAST(3 - bit_count(grouping(month_start, device_type, media_type)) AS INTEGER) AS depth,
       month_start, device_type, media_type, count(*) AS row_count,
       count(DISTINCT project_id) AS project_count, {sql.sums("impressions", "clicks")},
       {sql.sum_money("planned_cost")} AS planned_cost, {sql.sum_money("actual_cost")} AS actual_cost
FROM (SELECT *, {sql.MONTH} AS month_start FROM delivery_history)
GROUP BY ROLLUP (month_start, device_type, media_type)
"""

TOP_SLOTS_BY_CHANNEL = f"""
SELECT month_start, media_type,
       CAST(row_number() OVER (channel ORDER BY clicks DESC, slot_id) AS INTEGER) AS place,
       slot_id, clicks, actual_cost,
       CAST(actual_cost AS DOUBLE) / clicks AS cpc, clicks / sum(clicks) OVER channel AS click_share
FROM (SELECT {sql.MONTH} AS month_start, {sql.CHANNEL} AS media_type, slot_id,
             {sql.sums("clicks")}, {sql.sum_money("actual_cost")} AS actual_cost
      FROM delivery_history
      WHERE dt IS NOT NULL AND slot_id IS NOT NULL AND media_type IS NOT NULL GROUP BY 1, 2, 3)
WHERE clicks > 0
WINDOW channel AS (PARTITION BY month_start, media_type)
QUALIFY place <= 10
"""
