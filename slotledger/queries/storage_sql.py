"""DuckDB SQL for the queries in `slotledger.queries.storage`."""

from slotledger.queries import common_sql as sql
from slotledger.queries.common_sql import COUNTS, KEY

APPEND_REPLACE_DAYS = f"""
FROM {sql.RETAINED_HISTORY}
UNION ALL BY NAME SELECT {KEY}, impressions, clicks FROM {sql.delivered(sql.PUSH)}
"""

HISTORY_VERSIONS = f"""
SELECT version_no, dt, version_no = 2 AS is_current, count(*) AS row_count, {sql.sums(*COUNTS)}
FROM (SELECT 1 AS version_no, * FROM delivery_history
      UNION ALL SELECT 2, * FROM {sql.reconcile_third_party_sql("delivery_history")})
GROUP BY ALL
"""

HISTORY_KEY_UPSERT = f"""
WITH winners AS {sql.delivered("delivery_feed", order="push_dt DESC, seq")}
SELECT h.* REPLACE (w.impressions AS impressions, w.clicks AS clicks), 'updated' AS outcome
FROM delivery_history h JOIN winners w USING ({KEY})
UNION ALL BY NAME
SELECT h.*, 'kept' AS outcome FROM delivery_history h ANTI JOIN winners USING ({KEY})
UNION ALL BY NAME
SELECT {KEY}, impressions, clicks, 'inserted' AS outcome
FROM winners ANTI JOIN delivery_history USING ({KEY})
"""

_PRIOR_THIRD_PARTY = (
    f"(FROM third_party WHERE received_at IS NULL OR received_at < {sql.RUN_DATE})"
)
_STORED_HISTORY = f"""(SELECT *, {sql.each("{c} AS old_{c}", *COUNTS)}
               FROM {sql.reconcile_third_party_sql("delivery_history", _PRIOR_THIRD_PARTY)})"""
_COUNT_DELTA_TEMPLATE = (
    "CAST(sum(coalesce({c}, 0) - coalesce(old_{c}, 0)) AS BIGINT) AS {c}_change"
)

OVERLAY_CHANGED_DAYS = f"""
SELECT dt, count(*) AS rows_changed, {sql.each(_COUNT_DELTA_TEMPLATE, *COUNTS)}
FROM {sql.reconcile_third_party_sql(_STORED_HISTORY)}
WHERE {" OR ".join(f"{name} IS DISTINCT FROM old_{name}" for name in COUNTS)}
GROUP BY dt
"""

_ESTIMATE_BACKFILL_TEMPLATE = (
    "coalesce(if(isnan(h.{c}), NULL, h.{c}), e.{c}, f.{c}) AS {c}"
)
_BACKFILLED = f"""(
    SELECT h.* EXCLUDE (device_type) REPLACE (
        coalesce(e.media_type, f.media_type) AS media_type,
        coalesce(h.resource_attr, e.resource_attr, '余量') AS resource_attr,
        {sql.each("coalesce(h.{c}, e.{c}, 0) AS {c}", "planned_cost", "actual_cost")},
        {sql.each(_ESTIMATE_BACKFILL_TEMPLATE, "est_impressions", "est_clicks")})
    FROM {sql.filter_complete_keys("delivery_history")} h
    JOIN {sql.FALLBACK_SCHEDULE} f ON h.project_id = f.project_id AND h.slot_id = f.slot_id
    LEFT JOIN {sql.EXACT_SCHEDULE} e ON h.dt = e.dt AND h.project_id = e.project_id AND h.slot_id = e.slot_id
    WHERE h.media_type IS NULL)"""

REPAIR_HISTORY_ATTRIBUTES = f"""
SELECT {sql.EXTRACT_COLUMNS}, stat_dt FROM {sql.finalize_attributes(_BACKFILLED)}
"""

HISTORY_SNAPSHOT = "FROM delivery_history"

HISTORY_AS_CSV = f"""
SELECT * REPLACE (
    {sql.each("nullif({c}, '') AS {c}", "media_type", "device_type", "resource_attr")},
    {sql.each("if(isnan({c}), NULL, {c}) AS {c}", "est_impressions", "est_clicks")})
FROM delivery_history
"""

_DEDUP_ORDER = sql.each(
    "{c} DESC NULLS LAST",
    *("stat_dt", "impressions", "clicks", "media_type", "device_type", "resource_attr"),
    *("planned_cost", "actual_cost"),
    *(f"if(isnan({name}), CAST('-inf' AS DOUBLE), {name})" for name in sql.ESTIMATES),
    *COUNTS,
)

DEDUPLICATE_HISTORY = f"""
SELECT *, CASE WHEN NOT ({sql.COMPLETE_KEY}) THEN 'unkeyed'
               WHEN row_number() OVER ranking = 1 THEN 'kept'
               WHEN h IS NOT DISTINCT FROM first_value(h) OVER ranking THEN 'copy'
               ELSE 'superseded' END AS outcome
FROM delivery_history h WINDOW ranking AS (PARTITION BY {KEY} ORDER BY {_DEDUP_ORDER})
"""
