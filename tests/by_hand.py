"""Pure-Python reference implementation of the daily run, used to verify the Spark jobs."""

import re
from datetime import date, timedelta
from decimal import Decimal

from slotledger.schema import (
    COST_COLUMNS,
    THIRD_PARTY_COUNT_COLUMNS,
    ESTIMATE_COLUMNS,
    HISTORY,
    KEY,
    METRIC_COLUMNS,
)

_ZERO_PRICING = dict.fromkeys(COST_COLUMNS, Decimal(0)) | dict.fromkeys(
    ESTIMATE_COLUMNS, 0.0
)


def _key(row: dict) -> tuple:
    return tuple(row[name] for name in KEY)


def _parse_estimate(text: str | None) -> float | None:
    text = (text or "").strip(" ")
    if re.fullmatch("-+", text):
        return 0.0
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def _sort_and_parse_rows(rows: list[dict]) -> list[dict]:
    return [
        row
        | {name: _parse_estimate(row[name]) for name in ESTIMATE_COLUMNS if name in row}
        for row in sorted(rows, key=lambda row: row["seq"])
    ]


def _first_row_per_key(rows: list[dict], start: int = 0) -> dict[tuple, dict]:
    return {
        _key(row)[start:]: row
        for row in reversed(rows)
        if None not in _key(row)[start:]
    }


def compute_retained_and_extract(
    tables: dict, history: list[dict], run_date: date, replace: bool = True
) -> tuple[list[dict], list[dict]]:
    """Return the history rows that a run retains and the extract that it appends."""
    push_rows = [
        row
        for row in _sort_and_parse_rows(tables["delivery_feed"])
        if row["push_dt"] == run_date
    ]
    current_schedule = _sort_and_parse_rows(tables["schedule_current"])
    schedule = _sort_and_parse_rows(tables["schedule_history"]) + current_schedule

    overlapping_days = (
        {row["dt"] for row in push_rows} & {row["dt"] for row in history}
    ) - {None}
    retained = [
        dict(row) for row in history if not (replace and row["dt"] in overlapping_days)
    ]
    retained_keys = set(map(_key, retained))
    batch = _first_row_per_key(push_rows)
    extract = []
    for day, *placement in _first_row_per_key(current_schedule):
        for key in ((day, *placement), (day + timedelta(1), *placement)):
            if date(2018, 1, 1) <= key[0] < run_date and key not in retained_keys:
                batch.setdefault(key, {})

    schedule_by_key = _first_row_per_key(schedule)
    fallbacks = _first_row_per_key(schedule, start=1)
    for key, metrics in batch.items():
        if key[1:] not in fallbacks or (not replace and key[0] in overlapping_days):
            continue
        record = (
            fallbacks[key[1:]]
            | dict.fromkeys(COST_COLUMNS, Decimal(0))
            | {"resource_attr": "余量"}
        )
        record |= {
            name: value
            for name, value in schedule_by_key.get(key, {}).items()
            if value is not None
        }
        if record["resource_attr"] == "余量":
            record |= dict.fromkeys(ESTIMATE_COLUMNS, 0.0)
        record["device_type"] = (
            "M" if (record["media_type"] or "").startswith("无线端") else "PC"
        )
        record |= dict(zip(KEY, key)) | {
            name: metrics.get(name) or 0
            for name in METRIC_COLUMNS + THIRD_PARTY_COUNT_COLUMNS
        }
        extract.append({name: record.get(name) for name in HISTORY.names})
    return retained, extract


def simulate_daily_run(
    tables: dict, history: list[dict], run_date: date, replace: bool = True
) -> list[dict]:
    retained, extract = compute_retained_and_extract(tables, history, run_date, replace)
    result = retained + extract
    overrides = _first_row_per_key(
        _sort_and_parse_rows(tables["adjustments"])
        + _sort_and_parse_rows(tables["schedule_current"])
    )
    measurements = {key: [] for key in _first_row_per_key(tables["third_party"])}
    for row in tables["third_party"]:
        measurements.get(_key(row), []).append(row)
    for row in result:
        if (row["project_id"] or 0) >= 1000:
            row |= _ZERO_PRICING
        override = overrides.get(_key(row), {})
        if override.get("planned_cost") is not None:
            row |= {name: override[name] for name in _ZERO_PRICING}
        for name in THIRD_PARTY_COUNT_COLUMNS:
            row[name] = (
                sum(
                    measurement[name] or 0
                    for measurement in measurements.get(_key(row), [])
                )
                or row[name]
            )
    return result
