"""Shared DuckDB SQL fragments used to validate query results.

The SQL favors readability over performance and deliberately shares no code or constants with the
Spark implementation. It expects each input table as a view of the same name and assumes the
default run date.
"""

KEY = "dt, project_id, slot_id"
COMPLETE_KEY = "dt IS NOT NULL AND project_id IS NOT NULL AND slot_id IS NOT NULL"
COUNTS = ("agency_impressions", "agency_clicks", "media_impressions", "media_clicks")
ESTIMATES = ("est_impressions", "est_clicks")
PRICING = ("planned_cost", "actual_cost", *ESTIMATES)
ATTRIBUTES = f"media_type, device_type, resource_attr, {', '.join(PRICING)}"
EXTRACT_COLUMNS = f"{KEY}, {ATTRIBUTES}, impressions, clicks, {', '.join(COUNTS)}"
RUN_DATE = "DATE '2018-03-05'"
PUSH = f"(SELECT * FROM delivery_feed WHERE push_dt = {RUN_DATE})"
MONTH = "CAST(date_trunc('month', dt) AS DATE)"
DEVICE = "CASE WHEN starts_with(media_type, '无线端') THEN 'M' ELSE 'PC' END"
CHANNEL = "CASE WHEN contains(media_type, '无线端-') THEN '无线端' ELSE media_type END"
ACTIVE_PROJECTS = """(
    SELECT DISTINCT project_id FROM projects
    WHERE project_id IS NOT NULL AND status IN (1, 1.4, 1.5, 1.9, 2)
      AND lower(coalesce(stop_mark, '')) IN ('', '0', 'false'))"""


def each(template: str, *columns: str) -> str:
    """Format ``template`` for each column and join the results with commas."""
    return ", ".join(template.format(c=column) for column in columns)


def sums(*columns: str) -> str:
    """Build a BIGINT sum for each column, defaulting to 0 and aliased to the column name."""
    return each("CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}", *columns)


def sum_money(expr: str) -> str:
    """Build a DECIMAL sum of a monetary expression, defaulting to 0."""
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(28,2))"


def first(relation: str, keys: str, order: str = "seq") -> str:
    """Deduplicate ``relation`` on ``keys``, keeping the first row by ``order``."""
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order})"
    return f"(SELECT * FROM {relation} QUALIFY {row_number} = 1)"


def filter_complete_keys(relation: str) -> str:
    """Filter ``relation`` to rows with no null key columns."""
    return f"(SELECT * FROM {relation} WHERE {COMPLETE_KEY})"


def with_numeric_estimates(relation: str) -> str:
    """Parse both estimate columns of ``relation`` as numbers."""
    cast = """CASE WHEN regexp_full_match({c}, ' *-+ *') THEN 0
                   WHEN regexp_full_match({c}, ' *-?[0-9]+([.][0-9]+)? *')
                   THEN TRY_CAST({c} AS DOUBLE) END AS {c}"""
    return f"(SELECT * REPLACE ({each(cast, *ESTIMATES)}) FROM {relation})"


def exclude_days(relation: str, other: str) -> str:
    """Drop the rows of ``relation`` whose date appears in ``other``."""
    return f"(SELECT r.* FROM {relation} r ANTI JOIN {other} o USING (dt))"


SCHEDULE = with_numeric_estimates("""(
    SELECT 'schedule_history' AS origin, false AS is_current, * FROM schedule_history
    UNION ALL SELECT 'schedule_current', true, * FROM schedule_current)""")
EXACT_SCHEDULE = first(SCHEDULE, KEY, "is_current, seq")
FALLBACK_SCHEDULE = first(SCHEDULE, "project_id, slot_id", "is_current, seq")

OVERRIDE_CANDIDATES = with_numeric_estimates("""(
    SELECT 'adjustments' AS origin, * FROM adjustments
    UNION ALL BY NAME SELECT 'schedule_current' AS origin, * FROM schedule_current)""")
OVERRIDES = first(filter_complete_keys(OVERRIDE_CANDIDATES), KEY, "origin, seq")


def delivered(feed: str, keys: str = KEY, order: str = "seq") -> str:
    """Deduplicate ``feed`` on ``keys``, dropping incomplete keys and zero-filling null metrics."""
    zero_filled = each("coalesce({c}, 0) AS {c}", "impressions", "clicks")
    return f"(SELECT * REPLACE ({zero_filled}) FROM {first(filter_complete_keys(feed), keys, order)})"


EXPECTED_KEYS = f"""(
    SELECT * FROM (SELECT {KEY} FROM schedule_current
                   UNION SELECT dt + 1, project_id, slot_id FROM schedule_current)
    WHERE {COMPLETE_KEY} AND dt >= DATE '2018-01-01' AND dt < {RUN_DATE})"""


def complete_feed(history: str) -> str:
    """Gap-fill the deduplicated push with expected keys missing from both it and ``history``."""
    return f"""(
        SELECT {KEY}, impressions, clicks, 'feed' AS origin FROM {delivered(PUSH)}
        UNION ALL
        SELECT {KEY}, 0, 0, 'added' FROM (
            SELECT * FROM {EXPECTED_KEYS}
            EXCEPT SELECT {KEY} FROM {PUSH}
            EXCEPT SELECT {KEY} FROM {history}))"""


def finalize_attributes(relation: str) -> str:
    """Add the device type and set estimates to 0 for residual traffic."""
    estimate_template = "CASE WHEN resource_attr = '余量' THEN 0 ELSE {c} END AS {c}"
    return f"""(
        SELECT * REPLACE ({each(estimate_template, *ESTIMATES)}), {DEVICE} AS device_type
        FROM {relation})"""


def enrich_sql(feed: str) -> str:
    """Enrich ``feed`` from the exact or fallback booking, dropping unknown placements."""
    return finalize_attributes(f"""(
        SELECT r.*, coalesce(e.resource_attr, '余量') AS resource_attr,
               {each("coalesce(e.{c}, 0) AS {c}", "planned_cost", "actual_cost")},
               {each("coalesce(e.{c}, f.{c}) AS {c}", "media_type", *ESTIMATES)}
        FROM {feed} r JOIN {FALLBACK_SCHEDULE} f ON r.project_id = f.project_id AND r.slot_id = f.slot_id
        LEFT JOIN {EXACT_SCHEDULE} e
          ON r.dt = e.dt AND r.project_id = e.project_id AND r.slot_id = e.slot_id)""")


def extract(history: str) -> str:
    """Build the daily extract, given the retained ``history``."""
    default_counts = each("CAST(0 AS BIGINT) AS {c}", *COUNTS)
    return f"""(SELECT {KEY}, {ATTRIBUTES}, impressions, clicks, {default_counts}
                FROM {enrich_sql(complete_feed(history))})"""


def restate_costs_sql(history: str) -> str:
    """Restate the costs and estimates in ``history``."""
    pricing_template = """CASE WHEN o.planned_cost IS NOT NULL THEN o.{c}
                    WHEN h.project_id >= 1000 THEN 0 ELSE h.{c} END AS {c}"""
    return f"""(SELECT h.* REPLACE ({each(pricing_template, *PRICING)})
                FROM {history} h LEFT JOIN {OVERRIDES} o USING ({KEY}))"""


def third_party_totals_sql(third_party: str = "third_party") -> str:
    """Sum the ``third_party`` counts per complete key, converting zero totals to null."""
    return f"""(
        SELECT {KEY}, {each("CAST(nullif(sum({c}), 0) AS BIGINT) AS {c}", *COUNTS)},
               count(*) AS source_rows
        FROM {filter_complete_keys(third_party)} GROUP BY ALL)"""


def reconcile_third_party_sql(history: str, third_party: str = "third_party") -> str:
    """Update the third-party counts in ``history`` wherever a non-zero total is available."""
    return f"""(SELECT h.* REPLACE ({each("coalesce(t.{c}, h.{c}) AS {c}", *COUNTS)})
                FROM {history} h LEFT JOIN {third_party_totals_sql(third_party)} t USING ({KEY}))"""


def refresh_history_sql(existing: str, appended: str) -> str:
    """Union ``existing`` and ``appended``, then restate costs and reconcile third-party counts."""
    return reconcile_third_party_sql(
        restate_costs_sql(f"(FROM {existing} UNION ALL BY NAME FROM {appended})")
    )


def report(history: str) -> str:
    """Filter ``history`` to active projects and map mobile media types to a single channel."""
    return f"""(SELECT * REPLACE ({CHANNEL} AS media_type) FROM {history}
                WHERE project_id IN {ACTIVE_PROJECTS})"""


def status(day_diff: str) -> str:
    """Classify a difference in days as overlap, gap or contiguous."""
    return f"""CASE WHEN {day_diff} < 1 THEN 'overlap'
                    WHEN {day_diff} > 1 THEN 'gap' ELSE 'contiguous' END"""


RETAINED_HISTORY = exclude_days("delivery_history", PUSH)
NEW_HISTORY = refresh_history_sql(RETAINED_HISTORY, extract(RETAINED_HISTORY))
