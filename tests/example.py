"""Synthetic inputs and hand-computed expected results for a small daily run on 2018-03-05."""

from slotledger import schema
from tests.support import parse_records

_KEY = "dt,project_id,slot_id"
_SCHEDULE = f"seq,{_KEY},{','.join(schema.TERM_COLUMNS)}"
_HISTORY = ",".join(schema.HISTORY.names[:-1])

TABLES = {
    # Row 2 has a duplicate key, row 3 is residual traffic with a null metric, row 5 is unscheduled.
    "delivery_feed": parse_records(
        schema.FEED,
        f"""
        seq,push_dt,{_KEY},impressions,clicks
        1,2018-03-05,2018-03-03,1001,11,1050,12
        2,2018-03-05,2018-03-03,1001,11,9999,99
        3,2018-03-05,2018-03-04,1001,11,30,
        4,2018-03-05,2018-03-04,1002,21,1900,25
        5,2018-03-05,2018-03-04,7777,99,5,1
        """,
    ),
    # Row 1 is the fallback for its placement, although newer rows exist.
    "schedule_history": parse_records(
        schema.SCHEDULE,
        f"""
        {_SCHEDULE}
        1,2018-02-01,1001,11,无线端-APP,paid,90,80,900,9
        2,2018-03-02,900,31,portal,paid,50,40,500,5
        3,2018-03-01,1003,41,portal,paid,70,60,待定,7
        """,
    ),
    # Row 3 has no measurements, row 4 has a null inventory type, row 5 falls on the run date.
    "schedule_current": parse_records(
        schema.SCHEDULE,
        f"""
        {_SCHEDULE}
        1,2018-03-02,1001,11,无线端-WAP,paid,100,90,1000,10
        2,2018-03-03,1001,11,无线端-WAP,paid,110,95,1100,11
        3,2018-03-03,1001,12,portal,bonus,0,0,-,-
        4,2018-03-04,1002,21,无线端,,200,180,2000,20
        5,2018-03-05,1002,21,无线端,paid,210,190,2100,21
        """,
    ),
    "delivery_history": parse_records(
        schema.HISTORY,
        f"""
        {_HISTORY}
        2018-03-01,1003,41,portal,PC,paid,70,60,700,7,650,6,0,0,0,0
        2018-03-02,900,31,portal,PC,paid,50,40,500,5,480,4,0,0,0,0
        2018-03-02,1001,11,无线端-WAP,M,paid,100,90,1000,10,950,9,900,8,0,0
        2018-03-03,1001,11,无线端-WAP,M,paid,110,95,1100,11,400,3,0,0,0,0
        2018-03-03,1001,12,portal,PC,bonus,0,0,0,0,0,0,0,0,0,0
        """,
    ),
    # Row 1 writes a null; row 2 is not applied, but still takes precedence over the schedule row.
    "adjustments": parse_records(
        schema.ADJUSTMENTS,
        f"""
        seq,{_KEY},{",".join(schema.PRICING_COLUMNS)}
        1,2018-03-02,1001,11,120,,1200,12
        2,2018-03-03,1001,11,,1,1,1
        """,
    ),
    # Covers a zero sum, an all-null sum, values that cancel out, and a key missing from history.
    "third_party": parse_records(
        schema.THIRD_PARTY,
        f"""
        {_KEY},{",".join(schema.THIRD_PARTY_COUNT_COLUMNS)}
        2018-03-02,1001,11,500,0,,2
        2018-03-02,1001,11,450,0,,3
        2018-03-04,1002,21,1800,22,5,0
        2018-03-04,1002,21,,,-5,0
        2018-03-04,5555,1,1,1,1,1
        """,
    ),
    "projects": parse_records(
        schema.PROJECTS,
        """
        project_id,stop_mark,status
        1001,,1.4
        1001,,2
        1002,0,1
        1003,x,1
        900,,3
        """,
    ),
}

EXPECTED_EXTRACT = parse_records(
    schema.HISTORY,
    f"""
    {_HISTORY}
    2018-03-03,1001,11,无线端-WAP,M,paid,110,95,1100,11,1050,12,0,0,0,0
    2018-03-03,1001,12,portal,PC,bonus,0,0,0,0,0,0,0,0,0,0
    2018-03-04,1001,11,无线端-APP,M,余量,0,0,0,0,30,0,0,0,0,0
    2018-03-04,1001,12,portal,PC,余量,0,0,0,0,0,0,0,0,0,0
    2018-03-04,1002,21,无线端,M,余量,200,180,0,0,1900,25,0,0,0,0
    """,
)

EXPECTED_HISTORY = parse_records(
    schema.HISTORY,
    f"""
    {_HISTORY}
    2018-03-01,1003,41,portal,PC,paid,0,0,0,0,650,6,0,0,0,0
    2018-03-02,900,31,portal,PC,paid,50,40,500,5,480,4,0,0,0,0
    2018-03-02,1001,11,无线端-WAP,M,paid,120,,1200,12,950,9,950,8,0,5
    2018-03-03,1001,11,无线端-WAP,M,paid,0,0,0,0,1050,12,0,0,0,0
    2018-03-03,1001,12,portal,PC,bonus,0,0,0,0,0,0,0,0,0,0
    2018-03-04,1001,11,无线端-APP,M,余量,0,0,0,0,30,0,0,0,0,0
    2018-03-04,1001,12,portal,PC,余量,0,0,0,0,0,0,0,0,0,0
    2018-03-04,1002,21,无线端,M,余量,200,180,2000,20,1900,25,1800,22,0,0
    """,
)

EXPECTED_REPORT = [
    row | {"media_type": channel}
    for row, channel in zip(
        EXPECTED_HISTORY[2:],
        ["无线端", "无线端", "portal", "无线端", "portal", "无线端"],
        strict=True,
    )
]
