"""Test each catalog query against its reference SQL on sample and edge-case tables."""

from importlib import import_module

import pytest

from slotledger.queries.catalog import catalog

SQL_BY_QUERY = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in catalog().items()
}
# These queries do not simply return an empty result for empty input, or must create empty tables.
EMPTY_TABLE_QUERIES = [
    *("delivery_rollup", "refresh_control_totals", "extract_export", "push_continuity"),
    *("booking_conflict_groups", "slot_project_click_effects", "append_replace_days"),
    *(name for name in SQL_BY_QUERY if name.startswith("stream_")),
]
# These queries build filter predicates or directory names from dates in the data.
EXTREME_DATE_QUERIES = [
    *(
        "history_key_upsert",
        "overlap_days",
        "refresh_control_totals",
        "history_without_feed_days",
    ),
    *(
        "daily_refresh_restart",
        "redo_corrections",
        "overlay_changed_days",
        "deduplicate_history",
    ),
    *(name for name in SQL_BY_QUERY if name.startswith("stream_")),
]
CASES = [
    *(
        (name, dataset)
        for dataset in ("sample", "awkward")
        for name in SQL_BY_QUERY
        if SQL_BY_QUERY[name]
    ),
    *((name, "empty") for name in EMPTY_TABLE_QUERIES),
    *((name, "far") for name in EXTREME_DATE_QUERIES),
]


def test_only_separately_tested_queries_lack_reference_sql():
    assert {name for name in SQL_BY_QUERY if not SQL_BY_QUERY[name]} == {
        "next_day_refresh",
        "catch_up_refresh",
        "catch_up_extracts",
        "version_change_log",
        "history_timeline",
        "approx_inventory_reach",
        "approx_cpm_quantiles",
        "predict_scheduled_impressions",
        "predict_click_rate",
        "underdelivery_risk",
        "slot_segments",
        "history_in_export_order",
        "history_under_export_names",
    }
