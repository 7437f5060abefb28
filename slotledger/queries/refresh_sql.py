"""DuckDB SQL for the queries in `slotledger.queries.refresh`."""

from slotledger.queries import common_sql as sql
from slotledger.queries.common_sql import KEY, PUSH

DAILY_REFRESH = f"FROM {sql.NEW_HISTORY}"

ROLL_BACK_REFRESH = DAILY_REFRESH

_OVERLAPPING_DAYS = f"(SELECT dt FROM delivery_history INTERSECT SELECT dt FROM {PUSH})"
_EXTRACT = sql.extract("delivery_history")

DAILY_REFRESH_KEEP_STORED = f"FROM {sql.refresh_history_sql('delivery_history', sql.exclude_days(_EXTRACT, _OVERLAPPING_DAYS))}"

DAILY_REFRESH_RESTART = f"""
WITH new_history AS {sql.NEW_HISTORY}
SELECT output_name, dt, count(*) AS row_count, {sql.sums("impressions", "agency_impressions")},
       {sql.sum_money("actual_cost")} AS actual_cost
FROM (SELECT 'extract' AS output_name, * FROM {sql.extract(sql.RETAINED_HISTORY)}
      UNION ALL BY NAME SELECT 'history' AS output_name, * FROM new_history
      UNION ALL BY NAME SELECT 'report' AS output_name, * FROM {sql.report("new_history")})
GROUP BY ALL
"""

COMPLETE_FEED = f"FROM {sql.complete_feed('delivery_history')}"

DAILY_EXTRACT = f"FROM {_EXTRACT}"

_MEASURE_COLUMNS = (*sql.PRICING, "impressions", "clicks", *sql.COUNTS)
_DIMENSION_COLUMNS = (
    "dt",
    "project_id",
    "slot_id",
    "media_type",
    "device_type",
    "resource_attr",
)
_COLUMN_STATS = " UNION ALL ".join(
    f"""SELECT '{column}' AS source_column, count(*) AS row_count,
               count(nullif(CAST({column} AS VARCHAR), '')) AS filled_cells,
               CAST({f"coalesce(sum({column}), 0)" if column in _MEASURE_COLUMNS else "NULL"} AS DOUBLE)
               AS total
        FROM exported""" for column in (*_DIMENSION_COLUMNS, *_MEASURE_COLUMNS)
)

EXTRACT_EXPORT = f"""
WITH exported AS (
    SELECT x.* FROM {_EXTRACT} x ANTI JOIN (FROM {PUSH} ORDER BY seq LIMIT 1) p USING ({KEY})),
renames AS (
    SELECT source_name, arg_max(export_name, row_no) AS export_name FROM rename_map
    WHERE source_name IS NOT NULL AND export_name IS NOT NULL GROUP BY ALL),
named AS (
    SELECT f.*, coalesce(r.export_name, f.source_column) AS name
    FROM ({_COLUMN_STATS}) f LEFT JOIN renames r ON r.source_name = f.source_column
    QUALIFY count(*) OVER (PARTITION BY name) = 1),
listed AS (SELECT * FROM export_columns LEFT JOIN named ON export_name = name),
verdict AS (
    SELECT count(source_column) = count(*) AND count(DISTINCT export_name) = count(*) FROM listed)
SELECT col_no, export_name, source_column,
       {sql.each("if((FROM verdict), {c}, NULL) AS {c}", "row_count", "filled_cells", "total")}
FROM listed
"""

EFFECTIVE_SCHEDULE = f"""
SELECT {KEY}, origin, media_type, {sql.DEVICE} AS device_type, resource_attr,
       {sql.each("{c}", *sql.PRICING)},
       (origin, seq) IN (SELECT (origin, seq) FROM {sql.FALLBACK_SCHEDULE}) AS is_fallback
FROM {sql.filter_complete_keys(sql.EXACT_SCHEDULE)}
"""

COST_OVERRIDES = f"""
SELECT {KEY}, origin, {sql.each("{c}", *sql.PRICING)}, planned_cost IS NOT NULL AS applies,
       beaten_rows
FROM {sql.OVERRIDES}
JOIN (SELECT {KEY}, count(*) - 1 AS beaten_rows FROM {sql.OVERRIDE_CANDIDATES} GROUP BY ALL)
USING ({KEY})
"""

RESTATE_COSTS = f"FROM {sql.restate_costs_sql('delivery_history')}"

THIRD_PARTY_TOTALS = f"FROM {sql.third_party_totals_sql()}"

RECONCILE_THIRD_PARTY = f"FROM {sql.reconcile_third_party_sql('delivery_history')}"

ACTIVE_REPORT = f"FROM {sql.report('delivery_history')}"

UNREADABLE_ESTIMATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS origin, seq, '{column}' AS column_name, {KEY}, {column} AS raw_text
        FROM {table} WHERE NOT regexp_full_match({column}, ' *(-*|-?[0-9]+([.][0-9]+)?) *')"""
    for table in ("schedule_history", "schedule_current", "adjustments")
    for column in ("est_impressions", "est_clicks")
)

REDO_CORRECTIONS = f"""
WITH corrected AS {sql.reconcile_third_party_sql(sql.restate_costs_sql("delivery_history"))}
SELECT 'history' AS output_name, * FROM corrected
UNION ALL SELECT 'report', * FROM {sql.report("corrected")}
"""
