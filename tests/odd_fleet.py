"""Generate a small dataset with a high concentration of edge cases.

All data is synthetic, including the deliberately malformed lines.
"""

import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_table
from wakeline.sources import tables

NAN, INF = float("nan"), float("inf")
# 30 minutes before daylight saving time starts in the test session's time zone.
START = datetime(2024, 3, 10, 1, 30)
MICROSECOND = timedelta(microseconds=1)
EDGE_CASE_GAPS = [timedelta(0)] * 4 + [
    MICROSECOND,
    timedelta(seconds=1) - MICROSECOND,
    timedelta(days=1),
    timedelta(days=3),
    timedelta(days=3) - MICROSECOND,
    timedelta(days=20),
    timedelta(days=20) + MICROSECOND,
    timedelta(days=20, seconds=1),
]
EDGE_CASE_VALUES = {
    "cog": [None, NAN, 360.0, 409.5],
    "sog": [None, NAN, INF, 1023.0, 0.0],
    "rot": [None, -INF, 127.0, -127.0, 128.0, -128.0],
    "heading": [None, NAN, 511.0, 360.0],
    "navstat": [None, None, NAN, 15.0, 2.5],
    "eta_raw": [None, ""],
    "latitude": [None, NAN, 91.0, 90.0, -90.0, 0.0005, -0.0001],
    "longitude": [None, INF, 181.0, 180.0, -180.0, 0.0625],
    "port_id": [None, None, "", "nan", "unlisted"],
}
# The last two ids sort differently by code point than by UTF-16 code unit.
TRACK_LENGTHS = {
    "busy": 420,
    "Busy": 90,
    "mute": 40,
    "one": 1,
    "two": 2,
    "eight": 8,
    "eleven": 11,
    "twelve": 12,
    "just short": 33,
    "just enough": 34,
    "stuck": 60,
    "adrift": 20,
    "\uff5e": 45,
    "\U0001f6a2": 45,
}


def reports(rng: random.Random) -> list[dict]:
    rows = []
    for vessel, length in TRACK_LENGTHS.items():
        time = START
        latitude = rng.uniform(-50, 50)
        longitude = 176.0
        status = 0.0
        port = "p1"
        for _ in range(length):
            if vessel != "stuck":
                time += (
                    rng.choice(EDGE_CASE_GAPS)
                    if rng.random() < 0.2
                    else timedelta(minutes=rng.randint(10, 200))
                )
            if rng.random() < 0.15:
                status = rng.choice([0.0, 0.0, 1.0, 5.0, 5.0, 8.0])
                port = rng.choice(["p1", "p2", "p3"])
            latitude = latitude + rng.uniform(-0.1, 0.1)
            longitude = (longitude + 180 + rng.random() / 4) % 360 - 180
            row = {
                "vessel_id": vessel,
                "report_time": time,
                "cog": round(rng.uniform(0, 359), 1),
                "sog": float(rng.randint(0, 200)),
                "rot": float(rng.randint(-5, 5)),
                "heading": float(rng.randint(0, 359)),
                "navstat": status,
                "eta_raw": "03-12 08:00",
                "latitude": latitude,
                "longitude": longitude,
                "port_id": port,
            }
            row |= {
                name: rng.choice(values)
                for name, values in EDGE_CASE_VALUES.items()
                if rng.random() < 0.06
            }
            if vessel == "mute":
                row |= dict.fromkeys(["sog", "navstat", "port_id"])
            if vessel == "adrift":
                row |= {"latitude": None, "navstat": 5.0}
            if vessel == "Busy" and len(rows) % 40 != 5:
                row |= dict.fromkeys(["navstat", "port_id"])
            rows.append(row)
    rng.shuffle(rows)
    return [row | {"report_id": 2**40 + 7 * index} for index, row in enumerate(rows)]


def requests(rng: random.Random, report_rows: list[dict]) -> list[dict]:
    """Generate requests, most after the vessel's last report and a few earlier. Request ids overlap with report ids."""
    rows = []
    request_counts = {
        "busy": 70,
        "Busy": 5,
        "mute": 3,
        "one": 2,
        "eight": 4,
        "stuck": 15,
        "adrift": 2,
    }
    request_counts |= {"unheard": 3, "\uff5e": 6}
    for vessel, count in request_counts.items():
        report_times = [
            row["report_time"] for row in report_rows if row["vessel_id"] == vessel
        ] or [START]
        for _ in range(count):
            time = max(report_times) + rng.choice(
                [*EDGE_CASE_GAPS, *[timedelta(hours=hours) for hours in range(1, 30)]]
            )
            if rng.random() < 0.1:
                time = rng.choice(report_times) - rng.choice(
                    [timedelta(0), timedelta(seconds=1.5)]
                )
            rows.append(
                {"vessel_id": vessel, "request_time": time, "scaling_factor": 0.3}
            )
    rng.shuffle(rows)
    return [row | {"request_id": 2**40 + 14 * index} for index, row in enumerate(rows)]


def observed_positions(rng: random.Random) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "vessel_id": rng.choice(list(TRACK_LENGTHS)),
            "request_time": START + timedelta(hours=2 * request_id),
            "latitude": rng.uniform(-80, 80),
            "longitude": rng.uniform(-180, 180),
            "scaling_factor": rng.choice([0.3, 0.1]),
        }
        for request_id in range(60)
    ]
    overrides = [
        {"latitude": None},
        {"longitude": NAN},
        {"scaling_factor": NAN},
        {"latitude": 90.0},
        {"latitude": 0.0},
    ]
    return [
        row | override
        for row, override in itertools.zip_longest(rows, overrides, fillvalue={})
    ]


def submissions(rng: random.Random, observed_rows: list[dict]) -> list[dict]:
    valid_positions = [
        (row["request_id"], row["longitude"], row["latitude"])
        for row in observed_rows[2:]
    ]
    noisy_positions = [
        (request_id, lon + rng.random(), lat - rng.random())
        for request_id, lon, lat in valid_positions
    ]
    forecasts = {
        "near": noisy_positions,
        "twin of near": noisy_positions[::-1],
        "perfect": valid_positions,
        "opposite": [
            (request_id, lon + 180 - rng.random() / 2, -lat)
            for request_id, lon, lat in valid_positions
        ],
        "stuck/ø": [(7, 180.0, 90.0)] * 40,
        "messy": [
            *noisy_positions[:30],
            (None, 1.0, 1.0),
            (999, 0.0, 0.0),
            (8, None, 1.0),
            (9, 2.0, NAN),
            (10, 541.0, -95.0),
        ],
        "lost": [(None, None, INF), (998, None, 3.0)],
    }
    columns = list(tables.SUBMISSIONS.columns)
    return [
        dict(zip(columns, (name, *row)))
        for name, rows in forecasts.items()
        for row in rows
    ]


def _build_line_rows(files: dict[str, list[str]]) -> list[dict]:
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    return [
        {"line_id": 3 * index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(file_lines)
    ][::-1]


def build_report_files(report_rows: list[dict]) -> dict[str, list[str]]:
    fields = "report_time cog sog rot heading navstat eta_raw latitude longitude vessel_id port_id".split()

    def format_line(row: dict) -> str:
        return "|".join("" if row[name] is None else str(row[name]) for name in fields)

    header = (
        "time|cog|sog|rot|heading|navstat|etaRaw|latitude|longitude|vesselId|portId"
    )
    valid_row = dict(
        zip(fields, "2024-03-10 02:30:00|1.5|1023|-0|511||x y|NaN|181|new|".split("|"))
    )
    invalid_times = [
        "2024-02-30 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:60",
        "0000-01-01 00:00:00",
        "",
    ]
    invalid_times += [
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00.1234567",
        " 2024-03-10 02:30:00",
        "2024-03-10 02:30:00.",
    ]
    leap_day = "2024-02-29 23:59:59.5"
    invalid_numbers = [
        "1e3",
        "+1",
        ".5",
        "1.",
        " 1",
        "nan",
        "Infinity",
        "\u0663",
        "1\u2028",
        "1d",
    ]
    return {
        "a.csv": [
            header,
            format_line(valid_row),
            "",
            header,
            *map(
                format_line,
                [valid_row | {"rot": "0.0", "latitude": ""}, *report_rows[:30]],
            ),
        ],
        "b.csv": [
            text + "\r"
            for text in (
                header,
                "",
                format_line(valid_row),
                format_line(valid_row) + "\r",
                format_line(valid_row) + "|",
                "cut|line",
            )
        ],
        "c.csv": [
            format_line(valid_row | {"report_time": time, "vessel_id": ""})
            for time in [*invalid_times, leap_day]
        ],
        "d.csv": [
            format_line(valid_row | {"sog": number}) for number in invalid_numbers
        ]
        + ["\r\r", "Time|", "x" * 3000, "x" * 3000],
        "e.csv": [format_line(row | {"cog": 1.0}) for row in report_rows[20:40]]
        + [format_line(valid_row | {"eta_raw": "NaN"})] * 30,
    }


REQUEST_FILES = {
    "a.csv": [
        "ID,vesselId,time,scaling_factor",
        "7,v,2024-05-13 00:00:00,NaN",
        "007,v,2024-03-10 02:30:00.25,1\r",
        "",
    ],
    "b.csv": ["7,w,2024-05-13 00:00:00,1"] * 30
    + ["8,,2024-05-13 00:00:00,1", "8,v,2024-13-01 00:00:00,1", "8,v"],
    "c.csv": [
        f"{request_id},v,2024-05-13 00:00:00,1"
        for request_id in ("-1", "1.0", "", "9" * 18, "9" * 19, "id")
    ],
    "d.csv": [
        f"8,v,2024-05-13 00:00:00,{factor}"
        for factor in ("", "-0.3", ".3", "0.3,", "0.25")
    ],
}
_HEADER = "ID,longitude_predicted,latitude_predicted"
SUBMISSION_FILES = {
    "sound.csv": ["", _HEADER + "\r", "7,-.5,1.2e+01\r", "8,,NaN", "+9,1.,1E3"]
    + ["1,2,3"] * 40,
    "reordered.csv": ["latitude_predicted,ID,extra,longitude_predicted", "1,12.0,3,4"],
    "ragged.csv": [_HEADER, "1,2", "x,2,3,4", "1,2,north"],
    "text.csv": [_HEADER + ",", "1,2,3,note", "1,2,nan,4", "1,.,3,4"],
    "unnamed.csv": [_HEADER + ",", "1,2,3,note"],
    "misspelt.csv": ["ID,longitude_predicted, latitude_predicted", "1,2,3"],
    "headless.csv": ["1,2,3", "4,5,6"],
    "semicolons.csv": [_HEADER.replace(",", ";"), "1;2;3"],
    "no data.csv": [_HEADER],
    "blank.csv": ["", "\r"],
}


def write(data_dir: Path) -> str:
    rng = random.Random(5)
    report_rows = reports(rng)
    request_rows = requests(rng, report_rows)
    observed_rows = observed_positions(rng)
    home_ports = [
        None,
        "nan",
        "",
        "Oslo",
        "oslo ",
        "Ålesund",
        "A\u030alesund",
        "\uff5e",
        "\U0001f6a2",
    ]
    vessel_rows = [
        {
            "vessel_id": vessel,
            "shipping_line_id": rng.choice([None, "l1", "l2"]),
            "home_port": home_port,
        }
        | {
            name: rng.choice([None, NAN, 10.0, 2000.0])
            for name in ("ceu", "dwt", "gt", "nt", "breadth")
        }
        for vessel, home_port in zip(["laid up", *TRACK_LENGTHS], home_ports)
    ]
    port_rows = [
        {"port_id": "p1", "port_name": "Tromsø", "platitude": 69.6, "plongitude": 18.9},
        {"port_id": "p2", "platitude": NAN},
        {"port_id": "nan", "port_name": "Nan", "platitude": 1.0, "plongitude": 2.0},
    ]
    sample_submission_rows = [
        {"request_id": row["request_id"]} for row in request_rows[2:]
    ] + [{"request_id": 1}]
    for table, rows in [
        (tables.REPORTS, report_rows),
        (tables.REQUESTS, request_rows),
        (tables.SAMPLE_SUBMISSION, sample_submission_rows),
        (tables.OBSERVED_POSITIONS, observed_rows),
        (tables.SUBMISSIONS, submissions(rng, observed_rows)),
        (tables.VESSELS, vessel_rows + vessel_rows[1:3]),
        (tables.PORTS, port_rows),
        (tables.REPORT_LINES, _build_line_rows(build_report_files(report_rows))),
        (tables.REQUEST_LINES, _build_line_rows(REQUEST_FILES)),
        (tables.SUBMISSION_LINES, _build_line_rows(SUBMISSION_FILES)),
    ]:
        write_table(data_dir, table, rows)
    return str(data_dir)
