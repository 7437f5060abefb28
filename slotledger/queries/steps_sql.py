"""DuckDB SQL for the queries in `slotledger.queries.steps` that have a fixed output schema."""

from slotledger.queries import common_sql as sql
from slotledger.queries.common_sql import COUNTS, KEY, PRICING, PUSH, SCHEDULE
from slotledger.queries.lines_sql import CELL_TEXTS, day

_TERM_COLUMNS = ("media_type", "resource_attr", *PRICING)
_PLACEMENT_JOIN_CONDITION = "f.project_id = {0}.project_id AND f.slot_id = {0}.slot_id"

FEED_IN_HISTORY_COLUMNS = f"""
(FROM delivery_history LIMIT 0)
UNION ALL BY NAME SELECT {KEY}, impressions, clicks FROM delivery_feed
"""

SCHEDULE_AS_RESIDUAL = f"""
SELECT {KEY}, is_current, seq, media_type, '余量' AS resource_attr,
       {sql.each("CAST(0 AS DECIMAL(18,2)) AS {c}", "planned_cost", "actual_cost")},
       est_impressions, est_clicks
FROM {SCHEDULE}
"""

HISTORY_IN_FILL_PERIOD = f"""
FROM delivery_history WHERE dt >= DATE '2018-01-01' AND dt < {sql.RUN_DATE}
"""

FEED_OF_KNOWN_PLACEMENTS = (
    f"FROM delivery_feed SEMI JOIN {SCHEDULE} USING (project_id, slot_id)"
)

HISTORY_AFTER_RESET = f"""
SELECT * REPLACE ({sql.each("if(project_id >= 1000, 0, {c}) AS {c}", *PRICING)})
FROM delivery_history
"""

FEED_WITH_ZERO_METRICS = f"""
SELECT * REPLACE ({sql.each("coalesce({c}, 0) AS {c}", "impressions", "clicks")}) FROM delivery_feed
"""

ACTIVE_PROJECT_IDS = f"FROM {sql.ACTIVE_PROJECTS}"

FEED_WITH_OWN_BOOKING = f"""
SELECT f.*, {sql.each("{c}", *_TERM_COLUMNS)} FROM delivery_feed f LEFT JOIN {sql.EXACT_SCHEDULE} USING ({KEY})
"""

FEED_WITH_FIRST_BOOKING = f"""
SELECT f.*, b.dt AS booked_dt, {sql.each("{c}", *_TERM_COLUMNS)}
FROM delivery_feed f LEFT JOIN {sql.FALLBACK_SCHEDULE} b USING (project_id, slot_id)
"""

FEED_WITH_BEST_TERMS = f"""
SELECT f.*, CASE WHEN b.seq IS NOT NULL THEN true END AS matched,
       {sql.each("coalesce(e.{c}, b.{c}) AS {c}", *_TERM_COLUMNS)}
FROM delivery_feed f
LEFT JOIN {sql.EXACT_SCHEDULE} e ON f.dt = e.dt AND {_PLACEMENT_JOIN_CONDITION.format("e")}
LEFT JOIN {sql.first(f"({SCHEDULE_AS_RESIDUAL})", "project_id, slot_id", "is_current, seq")} b
  ON {_PLACEMENT_JOIN_CONDITION.format("b")}
"""

HISTORY_WITH_ADJUSTMENTS = f"""
SELECT h.* REPLACE ({sql.each("if(a.planned_cost IS NULL, h.{c}, a.{c}) AS {c}", *PRICING)})
FROM delivery_history h LEFT JOIN {sql.with_numeric_estimates(sql.first("adjustments", KEY))} a USING ({KEY})
"""

HISTORY_WITH_AGENCY_COUNTS = f"""
SELECT h.* REPLACE (
    {sql.each("coalesce(t.{c}, h.{c}) AS {c}", "agency_impressions", "agency_clicks")})
FROM delivery_history h LEFT JOIN {sql.third_party_totals_sql()} t USING ({KEY})
"""

HISTORY_OF_LISTED_PROJECTS = (
    "FROM delivery_history SEMI JOIN projects USING (project_id)"
)

HISTORY_WITHOUT_FEED_DAYS = (
    f"FROM {sql.exclude_days('delivery_history', 'delivery_feed')}"
)

THIRD_PARTY_SUMS = f"""
SELECT {KEY}, {sql.sums(*COUNTS)} FROM {sql.filter_complete_keys("third_party")} GROUP BY ALL
"""

PUSH_CONTINUITY = f"""
SELECT *, CAST(feed_first - history_last AS INTEGER) AS day_diff, {sql.status("day_diff")} AS status
FROM (SELECT (SELECT max(dt) FROM delivery_history) AS history_last,
             (SELECT min(dt) FROM {PUSH}) AS feed_first)
"""

FIRST_FEED_ROWS = f"FROM {sql.first('delivery_feed', f'push_dt, {KEY}')}"

FEED_AFTER_FIRST_ROW = "FROM delivery_feed ORDER BY seq OFFSET 1"

OVERRIDE_CANDIDATES = """
SELECT *, 0 AS priority FROM adjustments
UNION ALL BY NAME SELECT *, 1 AS priority FROM schedule_current
"""

WINNING_COSTS = f"""
SELECT {KEY}, seq, planned_cost, actual_cost, remark
FROM {sql.first(f"({OVERRIDE_CANDIDATES})", KEY, "priority, seq")}
"""

BOOKINGS_WITHOUT_HISTORY = f"""
SELECT {KEY} FROM schedule_current EXCEPT SELECT {KEY} FROM delivery_history
"""

DAYS_IN_HISTORY_AND_FEED = """
SELECT DISTINCT dt FROM delivery_history SEMI JOIN delivery_feed USING (dt)
"""

HISTORY_WITH_NEW_DAYS = f"""
FROM delivery_history
UNION ALL BY NAME
SELECT {KEY}, impressions, clicks FROM {sql.exclude_days(sql.delivered(PUSH), "delivery_history")}
"""

SCHEDULE_DEVICES = (
    f"SELECT origin, seq, media_type, {sql.DEVICE} AS device_type FROM {SCHEDULE}"
)

HISTORY_REPORT_CHANNELS = f"""
SELECT {KEY}, media_type, {sql.CHANNEL} AS report_media_type FROM delivery_history
"""

DATE_CELLS = f"""
SELECT file_path, line_no, place, raw_text, {day("raw_text")} AS dt
FROM (SELECT file_path, line_no, unnest(texts) AS raw_text,
             CAST(generate_subscripts(texts, 1) AS INTEGER) AS place
      FROM (SELECT *, {CELL_TEXTS} AS texts FROM csv_lines))
WHERE dt IS NOT NULL
"""

EXPECTED_DELIVERIES = f"FROM {sql.EXPECTED_KEYS}"

HISTORY_REPORTED_COUNTS = f"""
SELECT {KEY}, {sql.each("nullif({c}, 0) AS {c}", *COUNTS)} FROM delivery_history
"""

ESTIMATES_WITHOUT_PLACEHOLDERS = f"""
SELECT seq, {KEY},
       {sql.each("regexp_replace({c}, '^ *-+ *$', '0') AS {c}", "est_impressions", "est_clicks")}
FROM schedule_current
"""

NUMERIC_ESTIMATES = f"""
SELECT seq, {KEY}, est_impressions, est_clicks FROM {sql.with_numeric_estimates("schedule_current")}
"""
