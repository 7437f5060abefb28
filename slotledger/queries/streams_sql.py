"""DuckDB SQL for the final states of the queries in `slotledger.queries.streams`."""

from slotledger.queries import common_sql as sql
from slotledger.queries.common_sql import KEY

_LATEST_FEED = sql.delivered("delivery_feed", order="push_dt DESC, seq")
_FEED_DEDUPED_PER_PUSH = sql.delivered("delivery_feed", f"push_dt, {KEY}")

STREAM_FEED_INGEST = f"""
SELECT {KEY}, push_dt, first_push_dt, impressions, clicks, rows_seen FROM {_LATEST_FEED}
JOIN (SELECT {KEY}, min(push_dt) AS first_push_dt, count(*) AS rows_seen
      FROM delivery_feed GROUP BY ALL) USING ({KEY})
"""

STREAM_REPLACE_DAYS = f"""
SELECT dt, push_dt, count(*) AS row_count, {sql.sums("impressions", "clicks")}
FROM (FROM {sql.exclude_days("delivery_history", "delivery_feed")}
      UNION ALL BY NAME
      FROM {_FEED_DEDUPED_PER_PUSH}
      JOIN (SELECT dt, max(push_dt) AS push_dt FROM delivery_feed GROUP BY dt) USING (dt, push_dt))
GROUP BY ALL
"""

STREAM_EXTRACT = f"""
SELECT push_dt, {KEY}, {sql.ATTRIBUTES}, impressions, clicks FROM {sql.enrich_sql(_FEED_DEDUPED_PER_PUSH)}
"""

STREAM_MISSED_PLACEMENTS = f"""
SELECT {KEY}, media_type, actual_cost,
       CAST((SELECT max(push_dt) FROM delivery_feed) - dt - 1 AS INTEGER) AS days_overdue
FROM {sql.filter_complete_keys(sql.first("schedule_current", KEY))} ANTI JOIN delivery_feed USING ({KEY})
WHERE dt + 1 BETWEEN (SELECT min(push_dt) FROM delivery_feed)
                 AND (SELECT max(push_dt) FROM delivery_feed)
"""

STREAM_THIRD_PARTY_OVERLAY = f"""
SELECT {KEY}, {sql.each("{c}", *sql.COUNTS)}, source_rows, last_received_at
FROM {sql.reconcile_third_party_sql("delivery_history")}
JOIN (SELECT {KEY}, count(*) AS source_rows, max(received_at) AS last_received_at
      FROM third_party GROUP BY ALL) USING ({KEY})
"""

STREAM_MEASUREMENT_MATCH = f"""
SELECT {KEY}, impressions, agency_impressions,
       CASE WHEN impressions IS NULL THEN 'agency_only'
            WHEN agency_impressions IS NULL THEN 'feed_only' ELSE 'matched' END AS status,
       agency_impressions - impressions AS difference
FROM {_LATEST_FEED} FULL JOIN {sql.third_party_totals_sql()} USING ({KEY})
WHERE impressions IS NOT NULL OR agency_impressions IS NOT NULL
"""

STREAM_LATE_MEASUREMENTS = f"""
SELECT time_bucket(INTERVAL 6 HOUR, received_at) AS window_start, count(*) AS row_count,
       count(*) FILTER (CAST(received_at AS DATE) - dt > 3) AS late_rows,
       CAST(max(CAST(received_at AS DATE) - dt) AS INTEGER) AS max_lag_days,
       {sql.sums("agency_impressions")}
FROM third_party WHERE received_at IS NOT NULL GROUP BY ALL
"""
