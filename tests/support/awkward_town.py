"""Generate an edge-case test dataset. All data, including the corrupted text, is synthetic.

Values are drawn from small pools so that ties, nulls, placeholders and boundary values often occur together.
"""

import csv
import io
import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardworks import schemas

NBSP = "\N{NO-BREAK SPACE}"

LOAD_TIMES = [
    datetime(2024, 1, 1),
    datetime(2025, 7, 15),
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 30),
]

MAPS = [
    ("2015_MAP", datetime(2018, 1, 1), datetime(2023, 6, 4, 23, 59, 59)),
    ("2023_MAP", datetime(2023, 6, 5), None),
    ("TRIAL, A", datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 13)),
    (
        "TRIAL_B",
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 23, 59, 59, 500000),
    ),
]

MAP_EDITS = [
    (datetime(2026, 9, 1), "2015_MAP", datetime(2017, 1, 1), datetime(2023, 6, 8)),
    (datetime(2026, 9, 1), "2023_MAP", datetime(2023, 6, 8), None),
    (datetime(2026, 10, 1), "2023_MAP", datetime(2023, 6, 6), datetime(2025, 1, 1)),
    (datetime(2026, 10, 1), "2025_MAP", datetime(2025, 1, 1), None),
    (datetime(2026, 11, 1), "2023_MAP", datetime(2023, 6, 8, 0, 0, 0, 250000), None),
]

CURSORS = [
    ("service_requests", "2024-03-10T02:30:00.000", datetime(2026, 1, 1)),
    ("blank_cursor", "", None),
    ("no_records", "2020-01-01T00:00:00.000", None),
]

_DAYS = [
    *(
        "1969-12-31",
        "2017-12-31",
        "2018-01-01",
        "2022-06-05",
        "2023-06-04",
        "2023-06-05",
        "2023-06-08",
    ),
    *(
        "2024-03-10",
        "2024-03-10",
        "2024-03-13",
        "2024-03-17",
        "2024-06-04",
        "2025-01-01",
        "2026-03-01",
        "2032-12-28",
    ),
]
_TIME_SUFFIXES = [
    "",
    " 00:00:00",
    "T02:30:00.000",
    " 02:30:00",
    " 10:59:00",
    " 23:59:59",
    "T23:59:59.5",
]
_CODES = [None, "", " ", "0111", "111", f"111{NBSP}"]

_GOOD_VALUES = {
    "sr_type": [
        *["Pothole"] * 12,
        " pothole ",
        "Wall graffiti",
        "Wall Graffiti",
        "Straßenlicht",
        "",
        " ",
        None,
        None,
    ],
    "sr_short_code": ["p", "P ", "", None],
    "status": [
        "Open",
        " open",
        "Completed",
        "Completed",
        f"completed{NBSP}",
        "Canceled",
        "Open\t",
        "",
        None,
    ],
    "origin": ["Web", "phone", "", None],
    "created_department": ["Desk", "", None],
    "owner_department": ["Roads", "ﬁre", '"Parks", Gardens', "", None],
    "created_hour": ["0", "2", "23", None],
    "created_day_of_week": ["1", "2", None],
    "created_month": ["3", "6", "+6", None],
    "duplicate": ["true", "Y", " 1", "False", "n", "", None],
    "legacy_record": ["t", "NO", None],
    "street_address": [
        *["1 N Elm St"] * 5,
        " 1 N Elm St",
        "1 N ELM ST",
        "2 W Öak Ave",
        "3 S Ash\\ Ln, rear",
        "",
        None,
    ],
    "zip_code": ["96401", " ", None],
    "ward": ["1", "1.0", "1.5", "2", "3e0", "-0.5", None],
    "community_area": ["1", "1", "2", "3", "0", "-1", None, None],
    "police_beat": _CODES,
    "precinct": _CODES,
    "x_coordinate": [
        "1000",
        "1000",
        "1180",
        "1300",
        "1300.5",
        "1600",
        "2640",
        "9000",
        "0",
        "1e300",
        None,
    ],
    "y_coordinate": ["1000", "1000", "1000", "1240", "1800", "2000", "-5", None],
    "latitude": ["41.6", "42.1", "42.11", " 41.8 ", None],
    "longitude": ["-87.95", "-87.5", "-87.96", None],
    "location": [" (41.8, -87.6)", None],
}

_BAD_VALUES = {
    "created_date": [
        "2023-02-30",
        "2024",
        "2024-03-10 24:00:00",
        "2024-03-10T02:30:00Z",
    ],
    "closed_date": ["pending", "2024-03-10\t"],
    "ward": ["n/a", "2147483647.5", "1d"],
    "duplicate": ["maybe"],
    "latitude": ["41,83", "NaN", "1e999"],
}

_UPLOAD_SCHEMA = pa.schema(
    {
        "sr_number": pa.string(),
        "closed_date": pa.timestamp("us"),
        "community_area": pa.int64(),
        "created_date": pa.timestamp("us"),
        "duplicate": pa.bool_(),
        "last_modified_date": pa.timestamp("us"),
        "location": pa.struct({"latitude": pa.float64(), "longitude": pa.float64()}),
        "sr_type": pa.string(),
        "status": pa.string(),
        "ward": pa.float64(),
        "zip_code": pa.int64(),
    }
)


def _request(
    rng: random.Random, n_keys: int, keyless: float = 0.0
) -> dict[str, str | None]:
    row = dict.fromkeys(schemas.REQUEST_COLUMNS) | {
        name: rng.choice(pool) for name, pool in _GOOD_VALUES.items()
    }
    number = rng.randrange(n_keys)
    row["sr_number"] = (
        None
        if rng.random() < keyless
        else rng.choice([*[f"R{number}"] * 20, f" R{number}", f"r{number}", " "])
    )
    row["parent_sr_number"] = rng.choice(
        [None, "", f"R{number - 1}", f"R{number - 1}", f"R{number + rng.randrange(3)}"]
    )
    for name in ("created_date", "last_modified_date", "closed_date"):
        days = _DAYS[:-1] if name == "last_modified_date" else _DAYS
        row[name] = (
            None
            if rng.random() < 0.12
            else rng.choice(days) + rng.choice(_TIME_SUFFIXES)
        )
    return row | {
        name: rng.choice(pool)
        for name, pool in _BAD_VALUES.items()
        if rng.random() < 0.03
    }


def _generate_api_records(rng: random.Random) -> list[tuple]:
    payloads = [
        ("service_requests", body)
        for body in (None, "{}", "[]", '{"sr_number":"R1"', '{"ward":1} x', "oops")
    ]
    payloads += [
        (
            "other",
            '{"ward":1,"ward":"2","Ward":null,"tags":[1,{"a":"b"}],"duplicate":true}',
        ),
        ("broken", "{"),
    ]
    for _ in range(300):
        dataset = rng.choice([*["service_requests"] * 6, "blank_cursor", "other"])
        request = _request(
            rng, 450, keyless=0 if dataset == "service_requests" else 0.2
        )
        fields = [
            (name, value)
            for name, value in request.items()
            if value is not None or rng.random() < 0.1
        ]
        payloads.append((dataset, json.dumps(dict(rng.sample(fields, len(fields))))))
    return [
        (record_id, *record)
        for record_id, record in zip(
            rng.sample(range(999), len(payloads)), payloads, strict=True
        )
    ]


def _format_csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for file_name, n_rows, null_key_rate in [
        ("b.csv", 120, 0),
        ("B & [c].csv", 120, 0),
        ("keyless.csv", 30, 0.3),
        ("_none.csv", 0, 0),
    ]:
        columns = ["sr_number", *rng.sample(schemas.REQUEST_COLUMNS[1:], 36)]
        header = _format_csv_line(
            [
                *(rng.choice([column, f" {column.upper()}"]) for column in columns),
                "Notes",
                "status",
            ]
        )
        lines = [header]
        for _ in range(n_rows):
            request = _request(rng, 450, null_key_rate)
            if rng.random() < 0.2:
                request["closed_date"] = rng.choice(
                    [
                        "03/10/2024 02:30:00 AM",
                        "06/04/2023 12:00:01 PM",
                        "02/30/2024 01:00:00 PM",
                    ]
                )
            line = _format_csv_line(
                [*(request[column] for column in columns), "x", "ignored"]
            )
            lines.append(
                rng.choice(
                    [
                        *[line] * 30,
                        "",
                        header,
                        f"{line},",
                        f'{line}"',
                        f'"{line}',
                        line[: len(line) // 2],
                    ]
                )
            )
        rows += [
            (file_name, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    return rng.sample(rows, len(rows))


def _generate_upload_rows(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2026, 3, 1),
        datetime(2026, 3, 1, 23, 59, 59, 500000),
    ]
    pools = {
        "sr_number": [f"R{number}" for number in range(380, 420)],
        **dict.fromkeys(
            ["closed_date", "created_date", "last_modified_date"], timestamps
        ),
        "community_area": [1, -1, 2**40, None],
        "duplicate": [True, False, None],
        "location": [{"latitude": 41.8, "longitude": None}, None],
        "sr_type": _GOOD_VALUES["sr_type"],
        "status": _GOOD_VALUES["status"],
        "ward": [1.0, 2.5, None],
        "zip_code": [96401, None],
    }
    return [
        tuple(rng.choice(pools[name]) for name in _UPLOAD_SCHEMA.names)
        for _ in range(300)
    ]


def write(data_dir: Path, seed: int = 0, empty: bool = False) -> str:
    """Write all input tables to the directory as Parquet files and return its path."""
    rng = random.Random(seed)
    raw_rows = [
        (delivery_id, rng.choice(LOAD_TIMES), *_request(rng, 400, 0.02).values())
        for delivery_id in rng.sample(range(5000), 1200)
    ]
    tables = {
        "raw_requests": (to_arrow_schema(schemas.RAW_SCHEMA), raw_rows),
        "api_records": (
            to_arrow_schema(schemas.API_RECORD_SCHEMA),
            _generate_api_records(rng),
        ),
        "export_lines": (
            to_arrow_schema(schemas.EXPORT_LINE_SCHEMA),
            _generate_export_lines(rng),
        ),
        "upload_requests": (_UPLOAD_SCHEMA, _generate_upload_rows(rng)),
        "ward_map_versions": (to_arrow_schema(schemas.WARD_MAP_SCHEMA), MAPS),
        "ward_map_edits": (to_arrow_schema(schemas.WARD_MAP_EDIT_SCHEMA), MAP_EDITS),
        "watermark_control": (to_arrow_schema(schemas.CURSOR_SCHEMA), CURSORS),
    }
    for name, (schema, rows) in tables.items():
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
