"""Fuzz tests comparing the Spark parsing expressions with Python's parsers on deliberately corrupted input."""

import csv
import json
import math
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql.functions import col

from tests.support.compare import assert_same_rows
from tests.support.rows import create_df
from wardworks.functions import parsing
from wardworks.functions.text import SPACES
from wardworks.schemas import EXPORT_LINE_SCHEMA
from wardworks.sources.csv_exports import parse_exports
from wardworks.sources.json_records import parse_records


def mutate_strings(seed_inputs, alphabet, count=8000):
    """Return distinct variants of the seed inputs with up to three characters inserted, replaced or removed."""
    rng, texts = random.Random(11), set()
    for _ in range(count):
        text = rng.choice(seed_inputs)
        for _ in range(rng.randrange(1, 4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice([*alphabet, "", ""])
                + text[index + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


def assert_parses_like(spark, texts, spark_parser, python_parser):
    parsed_df = create_df(spark, [(text,) for text in texts], "text string").select(
        "text", spark_parser(col("text"))
    )
    assert_same_rows(
        parsed_df, [(text, python_parser(text.strip(SPACES))) for text in texts]
    )


def test_numeric_parsing_matches_python(spark):
    def parse_decimal(text):
        try:
            return Decimal(text) if set(text) <= set("0123456789+-.eE") else None
        except InvalidOperation:
            return None

    def parse_double(text):
        return (
            float(text)
            if parse_decimal(text) is not None and math.isfinite(float(text))
            else None
        )

    def parse_int(text):
        rounded = (
            None
            if parse_double(text) is None
            else int(parse_decimal(text).to_integral_value(ROUND_HALF_UP))
        )
        return rounded if rounded is not None and -(2**31) <= rounded < 2**31 else None

    texts = mutate_strings(
        ["7", "-12.5", "2147483647.49", "+1.5e3", ".5E-1"],
        "0159+-.eEdfx,_ \t\n\N{NO-BREAK SPACE}",
    )
    assert_parses_like(spark, texts, parsing.parse_double, parse_double)
    assert_parses_like(spark, texts, parsing.parse_int, parse_int)


def test_timestamp_parsing_matches_python(spark):
    formats = {
        "9999-99-99",
        "9999-99-99 99:99:99",
        *("9999-99-99 99:99:99." + "9" * digits for digits in range(1, 7)),
    }

    def parse_timestamp(text):
        if (
            re.sub("[0-9]", "9", text).replace("T", " ") not in formats
            or text[11:13] == "24"
        ):
            return None
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None

    seed_inputs = ["2024-02-29", "0001-12-31 23:59:59", "2024-03-10T02:30:00.12345"]
    assert_parses_like(
        spark,
        mutate_strings(seed_inputs, "0123469-:.TZ \t\N{EM SPACE}"),
        parsing.parse_timestamp,
        parse_timestamp,
    )


def test_json_parsing_matches_python(spark):
    def parse_json(text):
        try:
            value = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
        except ValueError:
            return False, None
        return (True, value.get("ward")) if isinstance(value, dict) else (False, None)

    seed_inputs = [
        '{"ward":-10.50e+1}',
        r'{"a":[0,{"b":null}],"ward":"x\"}\\","c":1.0}',
        ' { "ward" : 7 , "d":{} }',
        "{}",
    ]
    texts = [
        text
        for text in mutate_strings(seed_inputs, "{}[]\",:\\0.-e \t'")
        if isinstance(parse_json(text)[1], str | None)
    ]
    parsed_df = parse_records(
        create_df(spark, [(text,) for text in texts], "body string"), ["ward"]
    )
    assert_same_rows(parsed_df, [(text, *parse_json(text)) for text in texts])


def test_csv_parsing_matches_python(spark):
    def parse_csv_line(line):
        """Return the line's values if it has three fields and round-trips with optional quoting, otherwise None."""
        values = next(csv.reader([line]), [])
        quoting_variants = [
            ['"' + value.replace('"', '""') + '"', *([] if '"' in value else [value])]
            for value in values
        ]
        pattern = ",".join(
            f"({'|'.join(map(re.escape, variants))})" for variants in quoting_variants
        )
        return (
            [value or None for value in values]
            if len(values) == 3 and re.fullmatch(pattern, line)
            else None
        )

    texts = mutate_strings(['a,"b,""c""",', '"",,"\\"', " a , é ,c"], '",\\ x')
    lines = [
        ("a.csv", line_no, text)
        for line_no, text in enumerate(["status,origin,city", *texts])
    ]
    accepted_df = parse_exports(create_df(spark, lines, EXPORT_LINE_SCHEMA)).accepted()
    expected = [
        (line_no, *parse_csv_line(text))
        for _, line_no, text in lines[1:]
        if parse_csv_line(text)
    ]
    assert_same_rows(
        accepted_df.select("line_no", "status", "origin", "city"), expected
    )
