"""Tests for audits, reports and models using small synthetic inputs and hand-computed results.

In the tables below, ``3/4`` is the date 2018-03-04 and ``KEY`` stands for the three key columns.
"""

import re
from collections.abc import Iterable

import pytest

from slotledger.queries.catalog import catalog
from slotledger.sources.tables import SCHEMAS
from tests.support import (
    assert_records_equal,
    assert_rows_equal,
    parse_records,
    write_tables,
)


def expand_csv_shorthand(text: str) -> str:
    with_iso_dates = re.sub(
        r"(\d)/(\d+)", lambda m: f"2018-{int(m[1]):02}-{int(m[2]):02}", text
    )
    return "\n".join(with_iso_dates.replace("KEY", "dt,project_id,slot_id").split())


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: str):
        rows_by_table = {
            table: parse_records(SCHEMAS[table], expand_csv_shorthand(text))
            for table, text in tables.items()
        }
        return catalog()[name](spark, write_tables(tmp_path, rows_by_table))

    return run_query


@pytest.fixture
def check(run):
    """Return a helper that asserts a query's result matches CSV rows given in output column order."""

    def assert_query_result(name: str, expected: str, **tables: str) -> None:
        result_df = run(name, **tables)
        header = ",".join(result_df.columns)
        assert_records_equal(
            result_df,
            parse_records(
                result_df.schema, expand_csv_shorthand(f"{header} {expected}")
            ),
        )

    return assert_query_result


def lines(header: str, rows: Iterable[str]) -> str:
    return " ".join([header, *rows])


PUSHES = {
    "delivery_history": "KEY 3/2,1,1 3/3,1,1 3/3,1,1 3/3,1,2 3/3,,2 ,1,1",
    "delivery_feed": """
        seq,push_dt,KEY,impressions,clicks
        1,3/5,3/3,1,1,10,    2,3/5,3/3,1,1,10,0    3,3/5,3/3,1,1,10,
        4,3/5,3/3,1,3,5,1    5,3/5,3/4,1,1,20,1    6,3/5,3/4,1,2,7,1    7,3/5,3/4,1,4,,1
        8,3/6,3/4,1,1,25,1   9,3/6,3/4,1,3,1,1     10,3/6,3/4,1,4,0,1   11,3/6,3/5,,1,1,1
        12,3/9,3/8,1,1,1,1   13,3/10,,1,1,1,1""",
}


def test_feed_continuity(check):
    expected = """3/5,3/3,3/3,3/4,0,overlap  3/6,3/4,3/4,3/5,0,overlap
                  3/9,3/5,3/8,3/8,3,gap      3/10,3/8,,,,contiguous"""
    check("feed_continuity", expected, **PUSHES)


def test_append_gate(check):
    expected = """3/5,keep,overlap,0,3,9  3/5,replace,overlap,4,5,7  3/5,cancel,overlap,0,0,6
                  3/6,continue,contiguous,0,3,9  3/9,continue,gap,0,1,7  3/9,cancel,gap,0,0,6
                  3/10,continue,contiguous,0,0,6"""
    check("append_gate", expected, **PUSHES)


def test_overlap_days(check):
    check("overlap_days", "3/5,3/3,4,4,1,1,1", **PUSHES)


def test_feed_discarded_repeats(check):
    expected = "2,3/5,3/3,1,1,10,0,1,10,,true  3,3/5,3/3,1,1,10,,1,10,,false"
    check("feed_discarded_repeats", expected, **PUSHES)


def test_feed_revisions(check):
    check("feed_revisions", "3/4,3/6,3/5,1,1,1,-1,13", **PUSHES)


def test_unmatched_deliveries(check):
    check(
        "unmatched_deliveries",
        """2,3/5,,1,1,,,incomplete_key    3,3/5,3/4,9,9,,,unknown_project
           4,3/5,3/4,1,9,,,unknown_slot   5,3/5,3/4,1,2,,,unknown_placement""",
        delivery_feed="""seq,push_dt,KEY
            1,3/5,3/4,1,1  2,3/5,,1,1  3,3/5,3/4,9,9  4,3/5,3/4,1,9  5,3/5,3/4,1,2""",
        schedule_history="seq,KEY 1,,1,1",
        schedule_current="seq,KEY 1,3/4,,2",
    )


def test_history_day_audit(check):
    check(
        "history_day_audit",
        "3/1,4,1,2,1,1,2  3/2,0,0,0,0,0,0  3/3,1,0,1,0,0,0  ,1,0,1,0,1,0",
        delivery_history="""KEY,media_type,impressions,clicks
            3/1,1,1,a,5,6  3/1,1,1,a,5,5  3/1,1,2,,-1,  3/1,,2,a,,9  3/3,1,1,a,0,0  ,1,1,,,""",
    )


def test_missing_history_keys(check):
    check(
        "missing_history_keys",
        "1,1,2/27,2/28,2,2  1,1,3/2,3/2,1,0  1,1,3/4,3/4,1,1",
        schedule_current="seq,KEY 1,2/27,1,1 2,2/28,1,1 3,2/28,1,1 4,3/1,1,1 5,3/4,1,1 6,3/1,1,",
        delivery_history="KEY 3/1,1,1 3/2,1,2",
    )


def test_orphan_corrections(check):
    check(
        "orphan_corrections",
        """adjustments,3/1,1,2,missing_day,2       adjustments,,1,2,incomplete_key,1
           third_party,3/3,9,9,not_yet_loaded,1    third_party,3/2,9,9,unknown_placement,1""",
        delivery_history="KEY 3/2,1,1 ,1,2",
        adjustments="seq,KEY 1,3/2,1,1 2,3/1,1,2 3,3/1,1,2 4,,1,2",
        third_party="KEY 3/2,1,1 3/3,9,9 3/2,9,9",
    )


def test_unmonitored_placements(check):
    check(
        "unmonitored_placements",
        "1,1,3/1,3/3,2,5,14,0  1,3,3/2,3/2,1,2,0,0",
        schedule_current="""seq,KEY,actual_cost
            2,3/1,1,1,9  1,3/1,1,1,5  3,3/3,1,1,  4,3/4,1,1,8  5,3/1,1,2,1  6,3/2,1,3,2""",
        delivery_history="KEY,impressions,clicks 3/3,1,1,0,0 ,1,1,5,5 3/2,1,2,0,1",
        third_party="KEY,agency_impressions 3/2,1,1,7 3/2,1,1,7 3/4,1,1,100",
    )


def test_booked_cost_reconciliation(check):
    check(
        "booked_cost_reconciliation",
        """1,2/1,missing,1,4,0,-4   1,3/1,agreed,2,9,9,0
           1,3/1,repeated,1,3,6,3   1,3/1,differs,1,0,5,5""",
        delivery_history="KEY,actual_cost 3/1,1,1,7 3/1,1,2,2 3/1,1,3,3 3/1,1,3,3 3/2,1,4,5",
        schedule_history="seq,KEY,actual_cost 1,2/28,1,1,4 2,3/1,1,2,99 3,3/1,1,3,3 4,3/2,1,4,5",
        schedule_current="seq,KEY,actual_cost 1,3/1,1,1,1 2,3/1,1,2,2 3,3/2,1,4, 4,3/3,1,1,8",
        adjustments="seq,KEY,planned_cost,actual_cost 1,3/1,1,1,0,7 2,3/1,1,2,,50 3,3/1,1,9,1,1",
    )


def test_schedule_conflicts(check):
    columns = "seq,KEY,media_type,actual_cost,est_clicks"
    check(
        "schedule_conflicts",
        "3/1,1,1,3,1,3,2,5,",
        schedule_history=f"{columns} 9,3/1,1,1,a,,1 8,3/2,1,1,a,1,1",
        schedule_current=f"""{columns}
            1,3/1,1,1,a,2,1  2,3/1,1,1,a,2,7  3,3/1,1,1,A,5,1  4,3/2,1,1,a,1,2""",
    )


def test_stale_fallbacks(check):
    check(
        "stale_fallbacks",
        "3/3,1,1,3/9,first,3/2,web  3/7,1,1,3/9,first,3/6,",
        schedule_history="seq,KEY,media_type 5,3/9,1,1,first",
        schedule_current="""seq,KEY,media_type
            1,3/2,1,1,web  2,3/2,1,1,first  3,3/4,1,1,first  4,3/6,1,1,""",
        delivery_history="KEY 3/1,1,1 3/2,1,1 3/3,1,1 3/3,1,1 3/5,1,1 3/7,1,1",
    )


SHARED_SLOT_BOOKINGS = """seq,KEY,actual_cost
    1,3/1,3,1,0  2,3/1,3,1,9  3,3/1,2,1,4  4,3/2,3,1,
    5,3/2,5,1,1  6,3/1,4,2,1  7,3/1,4,2,1  8,,6,1,1"""


def test_shared_slot_days(run):
    shared_slots_df = run(
        "shared_slot_days", schedule_current=SHARED_SLOT_BOOKINGS
    ).drop("dt")
    assert_rows_equal(shared_slots_df, [(1, 2, [2, 3], 1, 4), (1, 2, [3, 5], 1, 1)])


def test_booking_conflict_groups(check):
    check(
        "booking_conflict_groups",
        "2,2,3,1 3,2,3,2 5,2,3,1 4,4,1,0",
        schedule_current=SHARED_SLOT_BOOKINGS,
    )


DELIVERY = """
    KEY,media_type,device_type,resource_attr,actual_cost,est_impressions,impressions,clicks
    3/1,1,1,无线端-APP,M,paid,3,400,100,1    3/1,1,2,无线端,M,余量,1,nan,300,3
    3/7,1,1,web,m,paid,2,,50,               3/8,1,,web,,,,100,50,0
    3/1,2,1,web,PC,paid,5,0,0,0"""


def test_project_daily_report(check):
    check(
        "project_daily_report",
        "1,3/1,无线端,2,400,4,0,4,0.01,10,1  1,3/7,web,1,50,0,0,2,0,40,  1,3/8,web,0,50,0,0,0,0,0,",
        delivery_history=DELIVERY,
        projects="project_id,stop_mark,status 1,FALSE,1.4 1,,2 2,x,1 2,,3",
    )


def test_project_pacing(check):
    expected = """1,3/1,400,400,400,400,4,1    1,3/7,50,450,450,400,6,1.125
                  1,3/8,50,100,500,500,6,1     2,3/1,0,0,0,0,5,"""
    check("project_pacing", expected, delivery_history=DELIVERY)


def test_residual_traffic_share(check):
    check(
        "residual_traffic_share",
        "1,100,300,50,50,0.7,1 2,0,0,0,0,,0",
        delivery_history=DELIVERY,
    )


def test_flight_delivery(check):
    check(
        "flight_delivery",
        "1,1,3/1,3/2,2,3,20,1,4  1,1,3/4,3/4,1,0,0,0,0",
        schedule_history="seq,KEY,actual_cost 9,3/1,1,1,1",
        schedule_current="seq,KEY,actual_cost 1,3/1,1,1,50 2,3/2,1,1,2 3,3/4,1,1,",
        delivery_history="KEY,impressions 3/1,1,1,10 3/1,1,1,10 3/2,1,1,0 3/3,1,1,4 3/6,1,1,99",
    )


def test_measurement_discrepancies(check):
    check(
        "measurement_discrepancies",
        "1,1,media,1,100,89,-0.11",
        delivery_history="KEY,impressions 3/1,1,1,100 3/1,1,1,40 3/2,1,1,100 3/3,1,1,0",
        third_party="""KEY,agency_impressions,media_impressions
            3/1,1,1,60,89  3/1,1,1,60,  3/2,1,1,100,5  3/2,1,1,,-5  3/3,1,1,500,500""",
    )


def test_delivery_anomalies(check):
    full_week = [
        f"3/{day},1,1,paid,{n}"
        for day, n in enumerate([10, 98, 100, 100, 102, 140, 151], 1)
    ]
    partial_week = [row.replace(",1,1,", ",1,2,") for row in full_week[:6]]
    excluded_rows = ["3/7,1,2,余量,100", "3/2,1,1,paid,0"]
    check(
        "delivery_anomalies",
        "3/1,1,1,10,100,2,drop  3/7,1,1,151,100,2,spike",
        delivery_history=lines(
            "KEY,resource_attr,impressions", [*full_week, *partial_week, *excluded_rows]
        ),
    )


def test_agency_count_calibration(check):
    power_law_samples = [f"web,{3 * n**2},{n}" for n in range(1, 11)]
    insufficient_samples = [f",{n},{min(n, 9)}" for n in range(1, 11)]
    edge_cases = ["web,,20", "web,0,10", "web,5,0", ",0,5"]
    check(
        "agency_count_calibration",
        "web,10,2,2,3,1500  ,10,1,,,",
        delivery_history=lines(
            "media_type,impressions,agency_impressions",
            power_law_samples + insufficient_samples + edge_cases,
        ),
    )


def test_slot_project_click_effects(run):
    # The baseline CTR is 0.02, so each of the two valid rows has 20 expected clicks.
    history = (
        "project_id,slot_id,impressions,clicks 7,1,1000,10 7,2,1000,30 7,2,5,6 ,2,10,1"
    )
    assert_rows_equal(
        run("slot_project_click_effects", delivery_history=history),
        [
            ("slot", 1, 1000, 10, 0.75),
            ("slot", 2, 1000, 30, 1.25),
            ("project", 7, 2000, 40, 1.0),
        ],
    )
