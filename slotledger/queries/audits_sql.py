"""DuckDB SQL for the queries in `slotledger.queries.audits`."""

from slotledger.queries import common_sql as sql
from slotledger.queries.common_sql import COMPLETE_KEY, KEY, PUSH, SCHEDULE
from slotledger.queries.lines_sql import PARSED_LINES

_LAST_DAY = "(SELECT max(dt) FROM delivery_history)"

FEED_CONTINUITY = f"""
SELECT push_dt, loaded_last, feed_first, feed_last,
       CAST(feed_first - loaded_last AS INTEGER) AS day_diff, {sql.status("day_diff")} AS status
FROM (SELECT *, greatest({_LAST_DAY}, (SELECT max(dt) FROM delivery_feed WHERE push_dt < p.push_dt))
                AS loaded_last
      FROM (SELECT push_dt, min(dt) AS feed_first, max(dt) AS feed_last
            FROM delivery_feed GROUP BY ALL) p)
"""

APPEND_GATE = f"""
WITH pushes AS (
    SELECT push_dt, {sql.status(f"min(dt) - {_LAST_DAY}")} AS status
    FROM delivery_feed GROUP BY push_dt),
batch AS (SELECT DISTINCT push_dt, {KEY} FROM delivery_feed WHERE {COMPLETE_KEY}),
effects AS (
    SELECT push_dt, choice, status,
           (SELECT count(*) FROM delivery_history WHERE choice = 'replace'
            AND dt IN (SELECT dt FROM delivery_feed WHERE push_dt = p.push_dt)) AS rows_deleted,
           (SELECT count(*) FROM batch b WHERE b.push_dt = p.push_dt AND choice <> 'cancel'
            AND NOT (choice = 'keep' AND EXISTS (FROM delivery_history h WHERE h.dt = b.dt)))
           AS rows_appended
    FROM pushes p
    JOIN (VALUES ('overlap', 'keep'), ('overlap', 'replace'), ('overlap', 'cancel'),
                 ('gap', 'continue'), ('gap', 'cancel'), ('contiguous', 'continue'))
         AS offers(status, choice) USING (status))
SELECT *, (SELECT count(*) FROM delivery_history) - rows_deleted + rows_appended AS rows_after
FROM effects
"""

OVERLAP_DAYS = f"""
WITH stored AS (
    SELECT dt, count(*) AS history_rows,
           coalesce(list(DISTINCT [project_id, slot_id]) FILTER ({COMPLETE_KEY}), []) AS old
    FROM delivery_history GROUP BY ALL),
pushed AS (
    SELECT push_dt, dt, count(*) AS feed_rows,
           coalesce(list(DISTINCT [project_id, slot_id]) FILTER ({COMPLETE_KEY}), []) AS new
    FROM delivery_feed GROUP BY ALL)
SELECT push_dt, dt, history_rows, feed_rows, len(list_intersect(old, new)) AS shared_keys,
       len(old) - shared_keys AS history_only_keys, len(new) - shared_keys AS feed_only_keys
FROM pushed JOIN stored USING (dt)
"""

UNMATCHED_DELIVERIES = f"""
WITH s AS {SCHEDULE}
FROM (SELECT *, CASE
          WHEN NOT ({COMPLETE_KEY}) THEN 'incomplete_key'
          WHEN NOT EXISTS (FROM s WHERE s.project_id = f.project_id) THEN 'unknown_project'
          WHEN NOT EXISTS (FROM s WHERE s.slot_id = f.slot_id) THEN 'unknown_slot'
          WHEN NOT EXISTS (FROM s WHERE s.project_id = f.project_id AND s.slot_id = f.slot_id)
          THEN 'unknown_placement' END AS reason
      FROM delivery_feed f)
WHERE reason IS NOT NULL
"""

FEED_DISCARDED_DUPLICATES = f"""
SELECT f.*, k.seq AS kept_seq, k.impressions AS kept_impressions, k.clicks AS kept_clicks,
       f.impressions IS DISTINCT FROM k.impressions OR f.clicks IS DISTINCT FROM k.clicks AS differs
FROM delivery_feed f JOIN {sql.first("delivery_feed", f"push_dt, {KEY}")} k USING (push_dt, {KEY})
WHERE f.seq <> k.seq
"""

FEED_REVISIONS = f"""
WITH figures AS {sql.delivered("delivery_feed", f"push_dt, {KEY}")},
held AS (SELECT DISTINCT dt, push_dt FROM figures),
pairs AS (
    SELECT a.dt, a.push_dt, max(b.push_dt) AS previous_push_dt
    FROM held a JOIN held b ON a.dt = b.dt AND b.push_dt < a.push_dt GROUP BY ALL),
newer AS (
    SELECT p.*, project_id, slot_id, impressions AS new
    FROM pairs p JOIN figures USING (dt, push_dt)),
older AS (
    SELECT p.*, project_id, slot_id, impressions AS old
    FROM pairs p JOIN figures f ON f.dt = p.dt AND f.push_dt = p.previous_push_dt)
SELECT dt, push_dt, previous_push_dt,
       count(*) FILTER (old IS NULL) AS added_keys, count(*) FILTER (new IS NULL) AS dropped_keys,
       count(*) FILTER (old <> new) AS changed_keys,
       CAST(sum(coalesce(new, 0) - coalesce(old, 0)) AS BIGINT) AS net_change,
       CAST(sum(abs(coalesce(new, 0) - coalesce(old, 0))) AS BIGINT) AS gross_change
FROM newer FULL JOIN older USING ({KEY}, push_dt, previous_push_dt)
GROUP BY ALL
"""

HISTORY_DAY_AUDIT = """
WITH days AS (
    SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS day
    FROM delivery_history UNION SELECT dt FROM delivery_history),
stored AS (SELECT *, project_id IS NULL OR slot_id IS NULL AS no_id FROM delivery_history)
SELECT day AS dt, count(no_id) AS row_count, count(*) FILTER (no_id) AS null_id_rows,
       count(DISTINCT (project_id, slot_id)) FILTER (NOT no_id) AS placements,
       row_count - null_id_rows - placements AS surplus_rows,
       count(no_id) FILTER (media_type IS NULL) AS unlabelled_rows,
       count(*) FILTER (impressions < 0 OR clicks < 0 OR clicks > impressions) AS impossible_rows
FROM days LEFT JOIN stored ON day IS NOT DISTINCT FROM dt
GROUP BY day
"""

MISSING_HISTORY_KEYS = f"""
SELECT project_id, slot_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS missing_days,
       count(scheduled) AS scheduled_days
FROM (SELECT *, dt - CAST(row_number() OVER (PARTITION BY project_id, slot_id ORDER BY dt)
                          AS INTEGER) AS stretch
      FROM (FROM {sql.EXPECTED_KEYS} EXCEPT SELECT {KEY} FROM delivery_history)
      LEFT JOIN (SELECT DISTINCT {KEY}, true AS scheduled FROM schedule_current) USING ({KEY}))
GROUP BY project_id, slot_id, stretch
"""

ORPHAN_CORRECTIONS = f"""
SELECT origin, {KEY}, CASE
    WHEN NOT ({COMPLETE_KEY}) THEN 'incomplete_key'
    WHEN dt > {_LAST_DAY} THEN 'not_yet_loaded'
    WHEN NOT EXISTS (FROM delivery_history h
                     WHERE h.project_id = c.project_id AND h.slot_id = c.slot_id)
    THEN 'unknown_placement' ELSE 'missing_day' END AS reason, row_count
FROM (SELECT 'adjustments' AS origin, {KEY}, count(*) AS row_count FROM adjustments GROUP BY ALL
      UNION ALL SELECT 'third_party', {KEY}, count(*) FROM third_party GROUP BY ALL) c
ANTI JOIN delivery_history USING ({KEY})
"""

UNMONITORED_PLACEMENTS = f"""
WITH booked AS (
    SELECT project_id, slot_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS booked_days,
           {sql.sum_money("actual_cost")} AS actual_cost
    FROM {sql.first("schedule_current", KEY)} WHERE {COMPLETE_KEY} AND dt <= {_LAST_DAY} GROUP BY ALL),
counted AS (
    SELECT project_id, slot_id, {sql.sums("agency_impressions", "media_impressions")}
    FROM third_party WHERE dt <= {_LAST_DAY} GROUP BY ALL)
SELECT booked.*, {sql.each("coalesce({c}, 0) AS {c}", "agency_impressions", "media_impressions")}
FROM booked LEFT JOIN counted USING (project_id, slot_id)
ANTI JOIN (FROM delivery_history WHERE dt IS NOT NULL AND (impressions > 0 OR clicks > 0))
USING (project_id, slot_id)
"""

SCHEDULE_CONFLICTS = f"""
SELECT {KEY}, count(DISTINCT (media_type, resource_attr, planned_cost, actual_cost)) AS variants,
       count(*) FILTER (NOT is_current) AS archived_rows,
       count(*) FILTER (is_current) AS current_rows,
       min(actual_cost) AS min_actual_cost, max(actual_cost) AS max_actual_cost,
       first(actual_cost ORDER BY is_current, seq) AS first_actual_cost
FROM {sql.filter_complete_keys(SCHEDULE)} GROUP BY {KEY} HAVING variants > 1
"""

STALE_FALLBACKS = f"""
SELECT h.*, f.dt AS fallback_dt, f.media_type AS fallback_media_type,
       r.dt AS recent_dt, r.media_type AS recent_media_type
FROM (SELECT {KEY} FROM delivery_history WHERE {COMPLETE_KEY} EXCEPT SELECT {KEY} FROM {SCHEDULE}) h
JOIN {sql.FALLBACK_SCHEDULE} f ON f.project_id = h.project_id AND f.slot_id = h.slot_id
JOIN {SCHEDULE} r ON r.project_id = h.project_id AND r.slot_id = h.slot_id AND r.dt < h.dt
QUALIFY row_number() OVER (PARTITION BY h.dt, h.project_id, h.slot_id
                           ORDER BY r.dt DESC, r.is_current, r.seq) = 1
    AND r.media_type IS DISTINCT FROM f.media_type
"""

SHARED_SLOT_DAYS = f"""
SELECT slot_id, dt, count(*) AS project_count, list(project_id ORDER BY project_id) AS project_ids,
       count(*) FILTER (actual_cost > 0) AS paying_projects,
       {sql.sum_money("actual_cost")} AS actual_cost
FROM {sql.filter_complete_keys(sql.first("schedule_current", KEY))} GROUP BY ALL HAVING count(*) > 1
"""

BOOKING_CONFLICT_GROUPS = f"""
WITH RECURSIVE booked AS (
    SELECT *, count(*) OVER (PARTITION BY dt, slot_id) AS projects
    FROM (SELECT DISTINCT {KEY} FROM schedule_current WHERE {COMPLETE_KEY})),
links AS (
    SELECT DISTINCT a.project_id AS here, b.project_id AS there
    FROM booked a JOIN booked b USING (dt, slot_id)),
reach(project_id, start) AS (
    SELECT here, here FROM links
    UNION SELECT there, start FROM reach JOIN links ON here = project_id WHERE start < there)
SELECT project_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, shared_slot_days
FROM (SELECT project_id, min(start) AS group_id FROM reach GROUP BY ALL)
JOIN (SELECT project_id, count(*) FILTER (projects > 1) AS shared_slot_days
      FROM booked GROUP BY ALL) USING (project_id)
"""

REFRESH_CHANGE_LOG = f"""
WITH new_history AS {sql.NEW_HISTORY},
differing AS (
    SELECT DISTINCT ({KEY}) AS key
    FROM ((FROM new_history EXCEPT ALL FROM delivery_history)
          UNION ALL (FROM delivery_history EXCEPT ALL FROM new_history)))
SELECT {KEY}, CASE WHEN min(sign) > 0 THEN 'inserted' WHEN max(sign) < 0 THEN 'deleted'
                   ELSE 'updated' END AS change_type,
       count(*) FILTER (sign < 0) AS rows_before, count(*) FILTER (sign > 0) AS rows_after,
       {sql.sum_money("sign * CAST(actual_cost AS DECIMAL(20,2))")} AS actual_cost_change,
       {sql.each("CAST(coalesce(sum(sign * {c}), 0) AS BIGINT) AS {c}_change",
                 "impressions", "agency_impressions")}
FROM (SELECT -1 AS sign, * FROM delivery_history UNION ALL SELECT 1, * FROM new_history)
JOIN differing ON ({KEY}) IS NOT DISTINCT FROM key
GROUP BY {KEY}
"""

REFRESH_CONTROL_TOTALS = f"""
WITH fated AS (
    SELECT CASE WHEN NOT ({COMPLETE_KEY}) THEN 'feed_incomplete'
                WHEN seq > min(seq) OVER (PARTITION BY {KEY}) THEN 'feed_repeat'
                WHEN NOT EXISTS (FROM {SCHEDULE} s
                                 WHERE s.project_id = p.project_id AND s.slot_id = p.slot_id)
                THEN 'feed_unscheduled' ELSE 'feed_appended' END AS met, impressions, clicks
    FROM {PUSH} p
    UNION ALL
    SELECT CASE WHEN dt IN (SELECT dt FROM {PUSH}) THEN 'history_deleted' ELSE 'history_kept' END,
           impressions, clicks
    FROM delivery_history
    UNION ALL SELECT 'gap_filled', 0, 0 FROM {sql.complete_feed(sql.RETAINED_HISTORY)} WHERE origin = 'added')
SELECT fate, count(met) AS row_count, {sql.sums("impressions", "clicks")}
FROM unnest(['feed_incomplete', 'feed_repeat', 'feed_unscheduled', 'feed_appended',
             'history_deleted', 'history_kept', 'gap_filled']) AS fates(fate)
LEFT JOIN fated ON fate = met
GROUP BY fate
"""

RESTATEMENT_BRIDGE = f"""
SELECT project_id, {sql.MONTH} AS month_start, cause, count(*) AS row_count,
       {sql.sum_money("old")} AS cost_before, {sql.sum_money("new")} AS cost_after,
       CAST(cost_after - cost_before AS DECIMAL(28,2)) AS cost_change
FROM (SELECT h.project_id, h.dt, h.actual_cost AS old,
             CASE WHEN o.planned_cost IS NULL THEN if(h.project_id >= 1000, 'reset', 'kept')
                  WHEN origin = 'adjustments' THEN 'adjustment' ELSE 'schedule' END AS cause,
             CASE cause WHEN 'kept' THEN old WHEN 'reset' THEN 0 ELSE o.actual_cost END AS new
      FROM delivery_history h LEFT JOIN {sql.OVERRIDES} o USING ({KEY}))
GROUP BY project_id, month_start, cause
"""

QUARANTINE_BAD_LINES = f"""
WITH {PARSED_LINES}
SELECT * EXCLUDE (folder) FROM judged WHERE reason IS NOT NULL
"""

FILE_HEADER_DRIFT = f"""
WITH {PARSED_LINES},
files AS (
    SELECT file_path, folder, count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
    FROM lines GROUP BY ALL),
compared AS (
    SELECT *, coalesce(names, []) AS found,
           [list_position(found, name) FOR name IN wanted IF list_contains(found, name)] AS places
    FROM files LEFT JOIN headers USING (file_path, folder)
    JOIN (SELECT folder, list(header ORDER BY place) AS wanted FROM expected GROUP BY ALL)
    USING (folder))
SELECT file_path,
       list_sort([name FOR name IN wanted IF NOT list_contains(found, name)]) AS missing_headers,
       list_sort(list_distinct(
           [name FOR name IN found IF name <> '' AND NOT list_contains(wanted, name)]))
       AS extra_headers,
       places <> list_sort(places) AS reordered, data_lines
FROM compared
"""

BOOKED_COST_RECONCILIATION = f"""
WITH keys AS (
    SELECT {KEY} FROM delivery_history
    UNION SELECT {KEY} FROM schedule_history UNION SELECT {KEY} FROM schedule_current),
stored AS (
    SELECT {KEY}, count(*) AS n, coalesce(sum(actual_cost), 0) AS cost
    FROM delivery_history GROUP BY ALL),
compared AS (
    SELECT dt, project_id, n, coalesce(cost, 0) AS stored,
           coalesce(if(a.planned_cost IS NULL, s.actual_cost, a.actual_cost), 0) AS booked
    FROM {sql.filter_complete_keys("keys")} LEFT JOIN stored USING ({KEY})
    LEFT JOIN {sql.first("adjustments", KEY)} a USING ({KEY})
    LEFT JOIN {sql.first(SCHEDULE, KEY, "NOT is_current, seq")} s USING ({KEY})
    WHERE dt <= {_LAST_DAY})
SELECT project_id, {sql.MONTH} AS month_start,
       CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated'
            WHEN stored = booked THEN 'agreed' ELSE 'differs' END AS status,
       count(*) AS key_count, {sql.sum_money("booked")} AS booked_cost,
       {sql.sum_money("stored")} AS stored_cost, {sql.sum_money("stored - booked")} AS difference
FROM compared GROUP BY ALL
"""
