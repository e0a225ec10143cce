"""Synthetic edge-case and deliberately malformed rows for tests."""

from datetime import date, datetime
from decimal import Decimal

from starload.queries.inputs import TABLES, get_table_path
from tests.support import open_in_duckdb

MAY_TIMESTAMP = "2021-05-05T12:00:00Z"
TIMESTAMPS = [
    "2021-03-14T02:30:00Z",
    "2021-12-31T23:59:59Z",
    "2021-12-31T24:00:00Z",
    "2021-06-30T23:59:60Z",
    "2021-02-29T00:00:00Z",
    "2020-2-29T0:0:0Z",
    "2021-05-05T12:00:00Z\n",
    " 2021-05-05T12:00:00Z",
    "2021-05-05t12:00:00z",
    "２０２１-05-05T12:00:00Z",
    "1910-01-01T00:00:00Z",
    "1920-01-01T00:00:00Z",
    " ",
    "",
    None,
]
TEXT_KEYS = [
    "0",
    "-0.5",
    "2.7",
    "1e0",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "\t1",
    "１",
    "",
    None,
]
STORED_KEYS = [
    "0",
    "-0.5",
    "2.7",
    "1e20",
    "9223372036854775808",
    "NaN",
    "inf",
    "-inf",
    None,
]
IDS = ["0", "9" * 18, "9" * 19, "007", "7 ", "-7", "", None]

EDGE_CASE_ROWS = {
    "hired_employees": [
        *[
            (f"900{n}", "Tam Oru", timestamp, "1", "1")
            for n, timestamp in enumerate(TIMESTAMPS)
        ],
        *[
            (f"901{n}", "Ilo Vek", MAY_TIMESTAMP, key, "1")
            for n, key in enumerate(TEXT_KEYS)
        ],
        *[
            (f"902{n}", " ilo  VEK", MAY_TIMESTAMP, "1", key)
            for n, key in enumerate(TEXT_KEYS)
        ],
        *[
            (id_, name, MAY_TIMESTAMP, "2", "2")
            for id_ in IDS
            for name in ("\U0001f600", "～", None)
        ],
        *[("9030", "Copy Of One", MAY_TIMESTAMP, "3.0", "3.0")] * 1100,
        (None, None, None, None, None),
    ],
    "warehouse_hires": [
        *[
            (f"900{n}", "Tam Oru", timestamp, 1, 1, 40)
            for n, timestamp in enumerate(TIMESTAMPS)
        ],
        *[
            (f"901{n}", "Ilo Vek", MAY_TIMESTAMP, key, 1, 41)
            for n, key in enumerate(STORED_KEYS)
        ],
        *[("9020", "Ilo Vek", MAY_TIMESTAMP, 1, key, 41) for key in STORED_KEYS],
        *[
            (id_, name, MAY_TIMESTAMP, 2, 2, 45)
            for id_ in IDS
            for name in ("\U0001f600", "～", None)
        ],
        *[("9030", "Copy Of One", MAY_TIMESTAMP, 3, 3, 46 + n % 2) for n in range(700)],
        (None, None, None, None, None, 50),
    ],
    "departments": [
        (0, "Unassigned"),
        (None, None),
        (None, None),
        (77, None),
        (77, "Annex"),
    ],
    "warehouse_departments": [
        (0, "Unassigned"),
        (-1, "Below Zero"),
        (None, "Unassigned"),
    ],
    "jobs": [
        (0, "No Job"),
        (701, " "),
        (702, "a"),
        (703, "B"),
        (704, 'Two\nlines, "quoted"\\'),
    ],
    "warehouse_jobs": [(0, "No Job"), (701, None), (701, " "), (702, "a"), (702, "a")],
    "hire_csv_lines": [
        (10**9 + n, "awkward.csv", line)
        for n, line in enumerate(
            [
                f'1,in"side,{MAY_TIMESTAMP},1,1',
                f'2,"open,{MAY_TIMESTAMP},1,1',
                f'3,"closed"early,{MAY_TIMESTAMP},1,1',
                f'4,"back\\",{MAY_TIMESTAMP},1,1',
                f'5,"""",{MAY_TIMESTAMP},"1",""',
                f'6, "spaced, quote",{MAY_TIMESTAMP},1',
                f"#7,return\rinside,{MAY_TIMESTAMP},1,NaN",
                '"id",name,datetime,department_id,job_id',
                ",,,,",
                ",,,,,",
                " ",
                '"',
            ]
        )
    ],
    "job_changes": [
        (10**9 + 1, datetime(2021, 5, 5, 12), 1, "Tied And Lost"),
        (10**9 + 2, datetime(2021, 5, 5, 12), 1, None),
        (10**9 + 3, datetime(2021, 5, 5, 12, 0, 0, 1), 1, None),
        (10**9 + 4, datetime(2021, 3, 14, 2, 30), 1, "In The Gap"),
        (10**9 + 5, datetime(2020, 1, 1), 0, "No Job"),
    ],
    "hire_arrivals": [
        *[
            (-1 - n, datetime(2021, 5, 6), "1", timestamp, "1", "1")
            for n, timestamp in enumerate(TIMESTAMPS)
        ],
        (-20, datetime(2021, 7, 30, 23, 59, 59, 999_999), "2", MAY_TIMESTAMP, "1", "1"),
        (-21, datetime(2021, 7, 31), "3", MAY_TIMESTAMP, "1", "1"),
        (-22, datetime(2020, 1, 1), None, "2201-05-05T12:00:00Z", None, None),
    ],
    "employee_profiles": [
        (
            -1,
            -(2**31),
            "NaN",
            " a,\r\n'b' \"c\"\\",
            False,
            datetime(2021, 3, 14, 2, 30),
            date(1500, 2, 28),
            Decimal("-0.50"),
            [None, ""],
            {"site": None, "room": 0},
        ),
        (2**63 - 1, *[None] * 9),
    ],
    "profile_updates": [
        *[
            (-10 - n, salary, " tRuE ", "+7")
            for n, salary in enumerate(["0.005", "-0.005", "1E2"])
        ],
        *[
            (-20, salary, "", "")
            for salary in ["99999999.994", "99999999.995", "NaN", " "]
        ],
        *[
            (-30, "1", active, grade)
            for active, grade in [("t", "1"), ("1", "1"), ("", "1.0")]
        ],
        *[(-1, "1.0", "false", "2147483647"), (-1, "1.00", "FALSE", " 2147483647")],
        *[(None, None, None, None)] * 2,
    ],
}


def write_snapshot(source_dir, output_dir):
    """Copy the tables in ``source_dir`` to ``output_dir`` with the edge-case rows appended."""
    connection = open_in_duckdb(source_dir)
    for table in TABLES:
        rows = EDGE_CASE_ROWS[table]
        connection.executemany(
            f"INSERT INTO {table} VALUES ({','.join('?' * len(rows[0]))})", rows
        )
        connection.execute(f"COPY {table} TO '{get_table_path(output_dir, table)}'")
