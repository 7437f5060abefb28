"""DuckDB SQL for the queries in `slotledger.queries.models` that have a unique solution."""

from slotledger.queries import common_sql as sql


def _step(entity: str, other_entity: str, step: int) -> str:
    return f"""factors{step} AS MATERIALIZED (
        SELECT {entity}_id AS entity_id, {sql.sums("impressions", "clicks")},
               (20 + sum(clicks)) / (20 + sum(impressions * base_rate * factor)) AS factor
        FROM usable JOIN (SELECT entity_id AS {other_entity}_id, factor FROM factors{step - 1})
        USING ({other_entity}_id) GROUP BY {entity}_id)"""


_STEPS = ",\n".join(
    _step("slot", "project", step) if step % 2 else _step("project", "slot", step)
    for step in range(1, 21)
)

SLOT_PROJECT_CLICK_EFFECTS = f"""
WITH usable AS MATERIALIZED (
    SELECT project_id, slot_id, impressions, clicks, avg(clicks / impressions) OVER () AS base_rate
    FROM delivery_history
    WHERE project_id IS NOT NULL AND slot_id IS NOT NULL
      AND impressions > 0 AND clicks BETWEEN 0 AND impressions),
factors0 AS (SELECT DISTINCT project_id AS entity_id, 1 AS factor FROM usable),
{_STEPS}
SELECT 'slot' AS kind, * FROM factors19 UNION ALL SELECT 'project', * FROM factors20
"""

AGENCY_COUNT_CALIBRATION = """
WITH counted AS MATERIALIZED (FROM delivery_history WHERE agency_impressions > 0),
fits AS (
    SELECT media_type AS channel, regr_slope(ln(impressions), ln(agency_impressions)) AS slope,
           regr_intercept(ln(impressions), ln(agency_impressions)) AS intercept
    FROM counted WHERE impressions > 0 GROUP BY ALL HAVING count(DISTINCT agency_impressions) >= 10)
SELECT media_type, count(*) FILTER (impressions > 0) AS training_rows,
       count(*) FILTER (coalesce(impressions, 0) = 0) AS unmeasured_rows,
       slope, exp(intercept) AS scale_factor,
       sum(if(coalesce(impressions, 0) = 0, 1, 0) * exp(intercept + slope * ln(agency_impressions)))
       AS imputed_impressions
FROM counted LEFT JOIN fits ON media_type IS NOT DISTINCT FROM channel
GROUP BY media_type, slope, intercept
"""
