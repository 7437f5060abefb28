"""Generators for small input tables with frequent edge cases and invalid values.

All data, including the malformed CSV lines, is synthetic. Values have low cardinality so that keys
collide within and across tables, and any cell may be null.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from slotledger import schema
from slotledger.sources.tables import SCHEMAS

EXTREME_DATES = [date(1, 1, 1), date(218, 3, 4), date(1582, 10, 10), date(9999, 12, 31)]

_YEAR_BOUNDARY_DATES = [date(2017, 12, 30) + timedelta(n) for n in range(4)]
_RECENT_DATES = [date(2018, 2, 24) + timedelta(n) for n in range(14)]
_COSTS = [
    Decimal(text)
    for text in ("0.00", "-5.00", "12.34", "12.34", "100.00", "99999999999.99")
]
_ESTIMATES = [
    "100",
    "100",
    " 7 ",
    "12.5",
    "-5",
    "-",
    " -- ",
    "",
    " ",
    "1,200",
    "1e3",
    "NaN",
    "5\n",
]

_CHOICES = {
    "dt": _YEAR_BOUNDARY_DATES + _RECENT_DATES,
    "stat_dt": _RECENT_DATES,
    "push_dt": [date(2018, 3, day) for day in (2, 5, 5, 6, 8, 20)],
    "project_id": [0, 999, 1000, 1001, 1001, 1002, 2**40],
    "slot_id": [-1, 0, 1, 1, 2, 3],
    "media_type": [
        "无线端",
        "无线端-APP",
        "x无线端-",
        " 无线端",
        "无线端－APP",
        'a,"b" ',
        "",
    ],
    "device_type": ["M", "PC", "m"],
    "resource_attr": ["paid", "paid", "paid", "bonus", "余量", "余量 "],
    "impressions": [0, -3, 1000, 1010, 1020, 1030, 1040, 2**33],
    "clicks": [0, -1, 5, 20, 2000],
    "received_at": [datetime(2018, 3, 5) + timedelta(hours=3 * n) for n in range(-9, 9)]
    + [datetime(2018, 3, 4, 23, 59, 59, 999999), datetime(2018, 3, 11, 2, 30)],
    "remark": ["改期", "x" * 3000],
    "project_name": ["name"],
    "stop_mark": ["", "0", "FALSE", "False", " ", "x", "0\n"],
    "status": [Decimal(text) for text in ("1", "1.4", "1.4001", "2", "3")],
    **dict.fromkeys(schema.COST_COLUMNS, _COSTS),
    **dict.fromkeys(schema.ESTIMATE_COLUMNS, _ESTIMATES),
    **dict.fromkeys(schema.THIRD_PARTY_COUNT_COLUMNS, [0, 0, 0, 7, -7, 7, -7, 2**34]),
}

_CELLS = {
    "date": ["2018-03-03", "2018/3/4", " 2018-3-2 ", '"2018-03-01"', "2018-03-04", ""],
    "id": ["1001", "1001.0", " 999 ", '"1000"', "01002.00", ""],
    "long": ["5", "-5", "0", "1200.0", "4294967296", " ", '""'],
    "decimal": ["12.5", "0", "-3.250", "9999999999999999.99", "0012", ""],
    "text": [
        "paid",
        "余量",
        "无线端-APP",
        " 无线端 ",
        '"a,""b"""',
        "A\\",
        '"\\"',
        '""',
        "",
        "#",
    ],
    "estimate": [
        "100",
        "-",
        " -- ",
        "-5",
        "123456789012.5",
        "0.00001",
        '"1,200"',
        "待定",
        "",
    ],
}
_BAD_CELLS = [
    *(
        "2018-02-30",
        "2018-03/04",
        "3月4日",
        "0000-01-01",
        "1.5",
        "1.005",
        "1e3",
        "+5",
        "5.",
    ),
    *(
        "１２",
        "9223372036854775808",
        '"1,200"',
        'a"b',
        '"open',
        '"a" ',
        ' "a"',
        "1,2",
        "\t5",
    ),
]
_FILES = {
    "history": ["b.csv", "B.csv", "旧 +50%.csv", "old/a.csv"],
    "feed": [
        *(
            "push_3d_20180305.csv",
            "push_007d_20180305[1].csv",
            "push_3d_20180305.csv.tmp",
        ),
        *("push_1000d_20180305.csv", "PUSH_3d_20180305.csv", "push_1d_20180306.csv"),
        "push_3d_20180305 10:30.csv",
    ],
    "schedule_history": ["z.csv", "z.csv.bak"],
    "schedule_current": ["a.csv", "a/b.csv", "排期.csv", "_a.csv", "../a.csv"],
    "adjustments": ["fix.csv"],
    "third_party": ["one.csv", "two"],
}


def _generate_rows(
    rng: random.Random, table_name: str, num_rows: int, **choices: list
) -> list[dict]:
    choices = _CHOICES | choices

    def sample_value(column: str) -> object:
        return (
            rng.choice(choices[column])
            if column == "push_dt" or rng.random() > 0.08
            else None
        )

    columns = [column for column in SCHEMAS[table_name].names if column != "seq"]
    has_seq = "seq" in SCHEMAS[table_name].names
    return [
        {column: sample_value(column) for column in columns}
        | ({"seq": seq} if has_seq else {})
        for seq in rng.sample(range(-num_rows, 3 * num_rows), num_rows)
    ]


def _generate_csv_cell(rng: random.Random, column: str, type_name: str) -> str:
    if rng.random() < 0.02:
        return rng.choice(_BAD_CELLS)
    cell_type = (
        "id"
        if column.endswith("_id")
        else "estimate" if column.startswith("est_") else type_name
    )
    return rng.choice(_CELLS.get(cell_type, _CELLS["text"]))


def with_extreme_dates(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Add rows with extreme dates for a booked placement to simulate date typos."""
    placement = {"project_id": 1001, "slot_id": 1}
    keys = [placement | {"dt": day} for day in EXTREME_DATES]
    feed_keys = [
        key | {"push_dt": date(2018, 3, day)}
        for day in (5, 6)
        for key in keys[day - 5 :]
    ]
    extra_rows = {
        "delivery_feed": [key | {"seq": 20_000 + n} for n, key in enumerate(feed_keys)],
        "delivery_history": [*keys, *(key | {"slot_id": 2} for key in keys)],
        "third_party": [key | {"agency_impressions": 7} for key in keys],
    }
    return tables | {
        name: tables[name] + [tables[name][0] | row for row in rows]
        for name, rows in extra_rows.items()
    }
