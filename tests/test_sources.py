"""Tests for source ingestion. All tokens, addresses and corrupt records are synthetic."""

import csv
import gzip
import io
import json
import random
import sqlite3
from itertools import accumulate
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.rows import at, column, list_files, create_df
from wardworks.schemas import (
    API_RECORD_SCHEMA,
    CURSOR_SCHEMA,
    EXPORT_LINE_SCHEMA,
    REQUEST_COLUMNS,
)
from wardworks.sources import cursors
from wardworks.sources.alignment import align_to_raw, read_parquet_by_name
from wardworks.sources.api import (
    ApiSource,
    TableBackedApi,
    fetch_incremental,
    land_incremental,
)
from wardworks.sources.csv_exports import (
    merge_multiline_records,
    parse_exports,
    read_lines,
)
from wardworks.sources.http_api import HttpApi
from wardworks.sources.json_records import parse_records
from wardworks.sources.seeds import read_ward_map_csv
from wardworks.sources.uploads import land_files
from wardworks.storage.tables import Table

WARD_EXTRACTION_CASES = {
    "{}": None,
    ' {\n"ward" : " 1 "\t} ': " 1 ",
    '{"Ward":"1","other":{"ward":"2"}}': None,
    '{"ward":"1","ward":null}': None,
    '{"ward":"1","ward":2}': "2",
    r'{"ward":"\"a\\\/\n: 1.50,}"}': '"a\\/\n: 1.50,}',
    '{"ward":true}': "true",
    '{"ward":12.50}': "12.50",
    '{"city":"1.0,","zip_code":7,"ward":-0}': "-0",
    '{"latitude":0.10,"ward":1E+2 }': "1E+2",
    '{"ward":123456789012345678901234567890}': "123456789012345678901234567890",
    '{"ward": {"z": 1.10, "a": [2e0, "3.0", null]}}': '{"z":1.10,"a":[2e0,"3.0",null]}',
}

INVALID_BODIES = [
    *(
        None,
        "",
        "null",
        "[]",
        '[{"ward":1}]',
        '"{}"',
        "{",
        '{"ward":"1}',
        '{"ward":{"a":1}',
        '{"ward":1,}',
        "{,}",
    ),
    *(
        '{"ward":1} x',
        '{"ward":1}}',
        '{"ward":1}{"ward":2}',
        "{}{}",
        "{'ward':1}",
        "{ward:1}",
        "{1.5:1}",
    ),
    *(
        '{"ward":NaN}',
        '{"ward":01}',
        '{"ward":01.5}',
        '{"ward":1.}',
        '{"other":"a\tb"}',
        r'{"other":"\x"}',
    ),
]


def records(spark, bodies):
    return create_df(
        spark,
        [(n, cursors.DATASET, body) for n, body in enumerate(bodies)],
        API_RECORD_SCHEMA,
    )


def test_json_parser_preserves_value_text_and_accepts_only_well_formed_objects(spark):
    parsed_df = parse_records(records(spark, [*WARD_EXTRACTION_CASES, *INVALID_BODIES]))
    expected = [(body, True, ward) for body, ward in WARD_EXTRACTION_CASES.items()] + [
        (body, False, None) for body in INVALID_BODIES
    ]
    assert_same_rows(parsed_df.select("body", "is_valid", "ward"), expected)


def test_long_values_are_not_truncated(spark):
    long_text = 'a "quoted", remark\\ ' * 20_000
    body = json.dumps(
        {"street_address": long_text, "ward": 1.5, "photos": [1.5] * 20_000}
    )
    assert parse_records(records(spark, [body])).first().street_address == long_text
    lines = [
        ("a.csv", 1, "street_address"),
        ("a.csv", 2, '"' + long_text.replace('"', '""') + '"'),
    ]
    assert (
        parse_exports(create_df(spark, lines, EXPORT_LINE_SCHEMA))
        .accepted()
        .first()
        .street_address
        == long_text
    )


def test_each_csv_line_is_accepted_or_rejected_with_reason(spark):
    header = 'Notes,"WARD", sr_number ,closed_date,ward'
    accepted = {
        'x,1.5," a,""b""\\",,junk': ("1.5", ' a,"b"\\', None),
        ',"",R2,03/04/2025 05:05:09 PM,': (None, "R2", "2025-03-04 17:05:09"),
    }
    rejected = {
        "": ("empty", None),
        **dict.fromkeys(
            ["x,1,R,", "x,1,R,,,", 'x,1,"R,,', 'x,1,"R"x,,', 'x,1,R"x,,', 'x,1, "R",,'],
            ("shape", None),
        ),
        "x,one,R,,": ("value", "ward"),
        "x,one,R,02/30/2025 01:00:00 AM,": ("value", "closed_date"),
        header: ("value", "closed_date"),
    }
    lines = [
        ("a.csv", n, line)
        for n, line in enumerate([header, *accepted, *rejected], start=5)
    ]
    exports = parse_exports(create_df(spark, lines, EXPORT_LINE_SCHEMA))
    assert_same_rows(
        exports.accepted().select("ward", "sr_number", "closed_date"), accepted.values()
    )
    assert {
        row.line_text: (row.reason, row.bad_column)
        for row in exports.rejected().collect()
    } == rejected
    assert_same_rows(exports.undeclared_columns(), [("a.csv", "Notes")])


def test_header_drift_reports_missing_duplicate_and_undeclared_columns(spark):
    header = [name.upper() for name in REQUEST_COLUMNS if name != "ward"] + [
        "status",
        "Remark",
    ]
    lines = [",".join(header), "A" + "," * (len(header) - 1), "too,short"]
    exports = parse_exports(
        create_df(
            spark,
            [("f", n, line) for n, line in enumerate(lines, 1)],
            EXPORT_LINE_SCHEMA,
        )
    )
    findings = [("ward", "missing"), ("status", "repeated"), ("remark", "undeclared")]
    assert_same_rows(
        exports.header_drift(), [("f", *finding, 1) for finding in findings]
    )


def test_cursor_advances_only_for_strictly_newer_records(spark, tmp_path):
    control_table = Table(spark, tmp_path)
    last_updated_at = at("2026-01-01")
    now = at("2027-01-01")
    control_table.replace(
        create_df(
            spark,
            [("idle", "5", last_updated_at), ("busy", "5", last_updated_at)],
            CURSOR_SCHEMA,
        )
    )
    source_rows = [
        ("idle", "5"),
        ("busy", "5"),
        ("busy", "6"),
        ("busy", "7"),
        ("new", "3"),
        ("new", "4"),
    ]
    records_df = create_df(
        spark, source_rows, "dataset_name string, created_date string"
    )
    assert_same_rows(
        cursors.advance_cursors(control_table, records_df, now, default="3").drop(
            "updated_at"
        ),
        [
            ("idle", "5", 0, "5", "kept"),
            ("busy", "5", 2, "7", "updated"),
            ("new", "3", 1, "4", "inserted"),
        ],
    )
    assert_same_rows(
        control_table.read(),
        [("idle", "5", last_updated_at), ("busy", "7", now), ("new", "4", now)],
    )


def test_lines_are_numbered_across_splits_part_files_and_line_endings(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    lines = [f"línea {n}" if n % 50 else "" for n in range(1, 400)]
    (tmp_path / "one [1] é%.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    (tmp_path / "two.csv").mkdir()
    (tmp_path / "two.csv/part-1").write_text(
        "\n".join(lines[:120]) + "\n", encoding="utf-8"
    )
    (tmp_path / "two.csv/part-2.gz").write_bytes(
        gzip.compress("\n".join(lines[120:]).encode())
    )
    files = {path.name: str(path) for path in tmp_path.iterdir()}
    assert_same_rows(
        read_lines(session, files),
        [(name, n, line) for name in files for n, line in enumerate(lines, 1)],
    )


def test_land_files_dispatches_on_file_format(spark, tmp_path):
    csv_contents = {
        "good.csv": "sr_number,ward\nR1,1\n ,2\nR3,x\n",
        "keyless.csv": "ward\n1\n",
        "bare.csv": "ward\n",
        "void.csv": "",
    }
    for name, text in csv_contents.items():
        (tmp_path / name).write_text(text)
    create_df(spark, [("R9",)], "SR_NUMBER string").write.parquet(
        str(tmp_path / "upload.CSV")
    )
    files = {name: tmp_path / name for name in [*csv_contents, "upload.CSV"]}

    upload = land_files(spark, files, tmp_path / "landing", "today")
    expected = [
        ("good.csv", "csv", 2, 0, "ok"),
        ("keyless.csv", "csv", 1, 1, "null_keys"),
        ("bare.csv", "csv", 0, 0, "empty"),
        ("void.csv", "csv", 0, 0, "empty"),
        ("upload.CSV", "parquet", 1, 0, "ok"),
    ]
    assert_same_rows(upload.inventory, expected)
    assert_same_rows(
        Table(spark, tmp_path / "landing/csv_quarantine").read(),
        [("good.csv", 4, "value", "ward", "R3,x")],
    )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        land_files(
            spark,
            [tmp_path / "good.csv", tmp_path / "absent.csv"],
            tmp_path / "landing",
            "tomorrow",
        )


def test_batches_are_aligned_by_column_name_regardless_of_type(spark, tmp_path):
    typed_df = create_df(
        spark,
        [(12.0, True, {"latitude": 41.5})],
        "WARD double, duplicate boolean, location struct<latitude double>",
    )
    typed_df.write.parquet(str(tmp_path / "a"))
    create_df(spark, [("R1", " 7")], "sr_number string, ward string").write.parquet(
        str(tmp_path / "b")
    )
    aligned_df = read_parquet_by_name(spark, [str(tmp_path / name) for name in "ab"])
    assert aligned_df.dtypes == [(name, "string") for name in REQUEST_COLUMNS]
    assert_same_rows(
        aligned_df.select("sr_number", "ward", "duplicate", "location"),
        [(None, "12.0", "true", '{"latitude":41.5}'), ("R1", " 7", None, None)],
    )
    with pytest.raises(ValueError, match="photo.url"):
        align_to_raw(typed_df.toDF("ward", "Ward", "photo.url"), strict=True)


def test_mixed_schema_parquet_directory_is_read_without_data_loss(spark, tmp_path):
    files = {
        "a.parquet": {"sr_number": ["A"], "status": ["Open"]},
        "b [100%].parquet": {"WARD": ["7"], "SR_NUMBER": ["B"]},
        "c.parquet": {"sr_number": [3], "ward": [7.5]},
        "more/d.parquet": {"sr_number": ["D"], "status": ["Canceled"]},
        "status=Completed/e.parquet": {"sr_number": [5], "ward": [1.0]},
    }
    for name, columns in files.items():
        (tmp_path / "ward=9" / name).parent.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / "ward=9" / name)
    assert_same_rows(
        read_parquet_by_name(spark, [str(tmp_path / "ward=9")]).select(
            "sr_number", "status", "ward"
        ),
        [
            ("A", "Open", None),
            ("B", None, "7"),
            ("3", None, "7.5"),
            ("D", "Canceled", None),
            ("5", "Completed", "1.0"),
        ],
    )


def test_multiline_records_are_reassembled_across_splits(spark, tmp_path):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    tokens = ["a", ",", '"', "\n", "\r\n"]
    records = [
        (
            f"R{n}",
            *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2)),
        )
        for n in range(400)
    ]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("sr_number", "street_address", "location"), *records]
        )
        file.write('cut,"off\nplain,a,b\nquoted,"a,b",c\nlast,"a\nb",c\n')
    landed_df = land_files(
        session,
        [str(tmp_path / "export.csv")],
        str(tmp_path / "landing"),
        "x",
        multiline=True,
    ).rows
    valid_trailing_records = [
        ("plain", "a", "b"),
        ("quoted", "a,b", "c"),
        ("last", "a\nb", "c"),
    ]
    assert_same_rows(
        landed_df.select("sr_number", "street_address", "location"),
        records + valid_trailing_records,
    )


@pytest.mark.parametrize("block_lines", [1, 3, 100])
def test_multiline_merge_is_independent_of_block_boundaries(spark, block_lines):
    # Synthetic input: a record over the line limit and an unclosed quote, each between valid records.
    records = [
        "a,b",
        '1,"x\ny\nz"',
        '2,"long',
        "b",
        "c",
        "d",
        'e"',
        '"3\n","\n"',
        '4,"cut',
        '5,"a,b"',
        '6,"\n"',
    ]
    numbered_lines = list(enumerate("\n".join(records).split("\n"), 1))
    lines_df = create_df(
        spark,
        [(name, *line) for name in "fg" for line in numbered_lines],
        EXPORT_LINE_SCHEMA,
    )
    start_lines = accumulate(
        (record.count("\n") + 1 for record in records[:-1]), initial=1
    )
    expected = [
        (name, *record)
        for record in zip(start_lines, records, strict=True)
        for name in "fg"
    ]
    assert_same_rows(merge_multiline_records(lines_df, 3, block_lines), expected)


def test_multiline_merge_shuffles_text_once_without_materializing_it(spark, tmp_path):
    create_df(
        spark, [("f", 1, '"a'), ("f", 2, 'b"')], EXPORT_LINE_SCHEMA
    ).write.parquet(str(tmp_path / "lines"))
    plan = get_executed_plan(
        merge_multiline_records(spark.read.parquet(str(tmp_path / "lines")))
    )
    assert "FileScan parquet" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_read_ward_map_csv_enforces_schema(spark, tmp_path):
    path = tmp_path / "maps.csv"
    path.write_text(
        "map_version,effective_from,effective_to\nA,2015-05-18,9999-12-31 23:59:59\nB,2021-03-14 02:30:00,\n"
    )
    assert read_ward_map_csv(spark, path) == [
        ("A", at("2015-05-18"), at("9999-12-31 23:59:59")),
        ("B", at("2021-03-14 02:30"), None),
    ]
    for invalid_csv in (
        "map_version,effective_from,effective_to\nA,soon,\n",
        "map_version,effective_to,effective_from\nA,2020-01-01,\n",
    ):
        path.write_text(invalid_csv)
        with pytest.raises(Exception, match="maps.csv"):
            read_ward_map_csv(spark, path)


def test_cursor_falls_back_to_default_and_is_stored_per_dataset(spark, tmp_path):
    control_table = Table(spark, tmp_path)
    assert (
        cursors.read_cursor(control_table.read_if_exists(), "a")
        == cursors.DEFAULT_CURSOR
    )
    for dataset, cursor in [("a", "1"), ("blank", ""), ("a", "2")]:
        cursors.upsert_cursor(control_table, dataset, cursor, at("2027-01-01"))
    assert [
        cursors.read_cursor(control_table.read(), name, "start")
        for name in ("a", "blank", "A")
    ] == [
        "2",
        "start",
        "start",
    ]
    assert control_table.read().count() == 2


class RecordingApi(TableBackedApi):
    def __init__(self, records_df):
        super().__init__(records_df)
        self.asked = []

    def fetch(self, spark, pages):
        self.asked.append(pages)
        return super().fetch(spark, pages)


@pytest.mark.parametrize(
    ("new_records", "waves"), [(0, 1), (1, 1), (2, 2), (3, 2), (19, 3)]
)
def test_pagination_stops_at_first_partial_page_without_data_loss(
    spark, tmp_path, new_records, waves
):
    created_dates = ["1", "2", None, *["3"] * new_records]
    api = RecordingApi(
        records(
            spark,
            [
                json.dumps({"sr_number": "R", "created_date": date})
                for date in created_dates
            ],
        )
    )
    landed_df = land_incremental(
        spark, ApiSource(api, "made-up-token", page_size=2), "2", tmp_path, "today"
    )
    assert_same_rows(
        landed_df.select("record_id", "fetch_position", "page_offset"),
        [(n + 3, n + 1, n - n % 2) for n in range(new_records)],
    )
    assert len(api.asked) == waves
    assert {
        (page.token, page.timeout_seconds) for batch in api.asked for page in batch
    } == {("made-up-token", 60)}
    assert "made-up-token" not in repr(api.asked)
    assert bool(list_files(tmp_path)) == bool(new_records)


def test_executors_fetch_http_pages_with_token_and_timeout(spark):
    def fake_urlopen(request, timeout):
        url = urlsplit(request.full_url)
        query = {name: value for name, (value,) in parse_qs(url.query).items()}
        if (url.path, request.get_header("X-app-token"), timeout) != (
            "/data/service_requests.json",
            "made-up-token",
            60,
        ):
            raise PermissionError(request.full_url)
        record_ids = range(11)[int(query["$offset"]) :][: int(query["$limit"])]
        page = [
            {"sr_number": f"R{n}", "status": query["$where"], "origin": query["$order"]}
            for n in record_ids
        ]
        return io.BytesIO(json.dumps(page, indent=1).encode())

    source = ApiSource(
        HttpApi("https://portal.invalid/data", connections=3, opener=fake_urlopen),
        "made-up-token",
        page_size=3,
    )
    fetched_df, count = fetch_incremental(spark, source, "it's")
    assert count == 11
    assert column(fetched_df, "sr_number", "fetch_position") == [
        f"R{n}" for n in range(11)
    ]
    assert_same_rows(
        fetched_df.select("status", "origin").distinct(),
        [("created_date > 'it''s'", "created_date,sr_number,:id")],
    )


@pytest.mark.parametrize(
    "now", [None, at("2026-01-21")], ids=["one range", "several ranges"]
)
def test_source_update_during_pagination_does_not_skip_records(spark, tmp_path, now):
    first_page_marker = tmp_path / "served"

    def fake_urlopen(request, timeout):
        params = parse_qs(urlsplit(request.full_url).query)
        query = {name: value.replace(":id", "id") for name, (value,) in params.items()}
        rows = enumerate(
            [9 if first_page_marker.exists() else 1, 2, 2, 2, 2, 6], start=1
        )
        database = sqlite3.connect(":memory:")
        database.execute("CREATE TABLE records (id, last_modified_date, created_date)")
        database.executemany(
            "INSERT INTO records VALUES ('R' || ?, printf('2026-01-%02d', ?), NULL)",
            rows,
        )
        rows = database.execute(
            f"SELECT * FROM records WHERE {query['$where']} ORDER BY {query['$order']} "
            f"LIMIT {query['$limit']} OFFSET {query.get('$offset', 0)}"
        ).fetchall()
        if rows and rows[0][0] == "R1":
            first_page_marker.touch()
        page = [
            {":id": key, "sr_number": key, "last_modified_date": modified_date}
            for key, modified_date, _ in rows
        ]
        return io.BytesIO(json.dumps(page).encode())

    api = HttpApi("https://portal.invalid", opener=fake_urlopen)
    source = ApiSource(
        api, "made-up-token", cursor_column="last_modified_date", page_size=3
    )
    fetched_df, count = fetch_incremental(spark, source, "2025-12-28", now)
    assert (column(fetched_df, "sr_number"), count) == (
        ["R1", "R1", "R2", "R3", "R4", "R5", "R6"],
        7,
    )


def test_table_backed_api_paginates_through_tied_modification_times(spark):
    bodies = [
        json.dumps({"sr_number": "A", "created_date": f"2026-09-0{1 + n % 2}"})
        for n in range(7)
    ]
    api = TableBackedApi(
        create_df(
            spark,
            [(n, cursors.DATASET, body) for n, body in enumerate(bodies)],
            API_RECORD_SCHEMA,
        )
    )
    source = ApiSource(
        api, "made-up-token", cursor_column="last_modified_date", page_size=3
    )
    fetched_df, _ = fetch_incremental(
        spark, source, cursors.DEFAULT_CURSOR, at("2027-01-01")
    )
    assert column(fetched_df, "record_id", "record_id") == list(range(7))


def test_truncated_page_raises_instead_of_ending_extract(spark):
    api = HttpApi(
        "https://portal.invalid",
        opener=lambda request, timeout: io.BytesIO(b'[{"sr_number":"R1"},'),
    )
    with pytest.raises(Exception, match="not a complete JSON array"):
        fetch_incremental(spark, ApiSource(api, "made-up-token"), "0")
