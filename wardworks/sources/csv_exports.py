"""Read bulk CSV exports using each file's own header. Each line is one record unless `merge_multiline_records` is used.

Spark's CSV reader applies one column order to all files and silently repairs malformed quoting. This module splits
lines with a column expression instead, so files with different layouts load in one pass and every rejected line has
a reason. Processing is per line, so one large file parallelizes across the cluster like many small ones.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    inline,
    length,
    lit,
    lower,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from wardworks.functions.logic import holds, present
from wardworks.functions.parsing import twelve_hour_to_iso
from wardworks.functions.text import trim_spaces
from wardworks.models.staging import first_unparsable_column
from wardworks.operators.frames import (
    literal_rows,
    repartition_if_needed,
    with_column_once,
)
from wardworks.operators.joins import broadcast_if_small, hint_by_size
from wardworks.schemas import REQUEST_COLUMNS, TYPED_COLUMNS
from wardworks.storage import paths
from wardworks.storage.scratch import checkpoint, materialize

MAX_RECORD_LINES = 10_000
BLOCK_LINES = 10_000

_BLOCK_KEYS = ["file_name", "block"]
_NEXT_FIELD_PATTERN = r'\G((?:"(?>[^"]*)")++|(?>[^",]*)),'
_URI_SCHEME_PATTERN = r"^(\w+):/+"


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _pieces(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN))


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text` into a `fields` array. Empty values become null; malformed quoting yields a null array."""
    line = col("line_text")
    raw_fields = col("_pieces")
    has_valid_quoting = array_join(raw_fields, ",") == line
    split_df = lines_df.withColumn("_pieces", _pieces(line))
    return split_df.withColumn(
        "fields", when(has_valid_quoting, transform(raw_fields, _unquote_field))
    ).drop("_pieces")


@dataclass(frozen=True)
class ParsedExports:
    """Parsed CSV exports: the file headers, and each data line with its values or rejection reason."""

    headers: DataFrame
    lines: DataFrame

    def accepted(self) -> DataFrame:
        """Return the valid lines as `file_name`, `line_no` and the declared columns."""
        return self.lines.filter(col("reason").isNull()).select(
            "file_name", "line_no", *REQUEST_COLUMNS
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines. `reason` is 'empty', 'shape' or 'value' (with the column named in `bad_column`)."""
        rejected_df = self.lines.filter(col("reason").isNotNull())
        return rejected_df.select(
            "file_name", "line_no", "reason", "bad_column", "line_text"
        )

    def undeclared_columns(self) -> DataFrame:
        """Return each file's header names that match no declared column. Their values are dropped."""
        header_columns_df = self.headers.select(
            "file_name", explode("names").alias("column_name")
        )
        return header_columns_df.filter(
            ~lower("column_name").isin(*REQUEST_COLUMNS)
        ).distinct()

    def header_drift(self) -> DataFrame:
        """Report each file's 'missing', 'repeated' and 'undeclared' columns, with the number of rows still loaded."""
        header_names = transform("names", lambda name: coalesce(lower(name), lit("")))
        occurrences = size(
            F.filter(header_names, lambda name: name == col("column_name"))
        )
        drift_type = (
            when(~col("column_name").isin(*REQUEST_COLUMNS), "undeclared")
            .when(occurrences == 0, "missing")
            .when(occurrences > 1, "repeated")
        )
        row_counts_df = (
            self.accepted().groupBy("file_name").agg(count("*").alias("loaded_rows"))
        )
        return (
            self.headers.withColumn(
                "column_name",
                explode(array_union(header_names, lit(list(REQUEST_COLUMNS)))),
            )
            .select("file_name", "column_name", drift_type.alias("finding"))
            .filter(present("finding"))
            .join(row_counts_df, "file_name", "left")
            .fillna(0)
        )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("line_text"),
    )
    headers_df = _with_fields(first_lines_df).select(
        "file_name", "header_no", transform("fields", trim_spaces).alias("names")
    )
    lower_names = transform("names", lambda name: lower(name))
    indexes = transform(
        lit(list(REQUEST_COLUMNS)),
        lambda name: array_position(lower_names, name).cast("int") - 1,
    )
    return headers_df.withColumns({"width": size("names"), "indexes": indexes})


def parse_exports(lines_df: DataFrame) -> ParsedExports:
    """Parse `(file_name, line_no, line_text)` rows, treating the first line of each file as its header.

    Header names are matched to the declared columns case-insensitively and in any order. Values are left unchanged,
    except that 12-hour timestamps are converted to ISO format.
    """
    headers_df = checkpoint(_parse_headers(lines_df))
    data_df = (
        repartition_if_needed(lines_df, "file_name", "line_no")
        .join(hint_by_size(headers_df), "file_name")
        .filter("line_no > header_no")
    )
    field_exprs = [
        f"get(fields, indexes[{index}]) AS {name}"
        for index, name in enumerate(REQUEST_COLUMNS)
    ]
    timestamp_cols = {
        name: twelve_hour_to_iso(col(name))
        for name, dtype in TYPED_COLUMNS.items()
        if dtype == "timestamp"
    }
    parsed_df = (
        _with_fields(data_df).selectExpr("*", *field_exprs).withColumns(timestamp_cols)
    )

    field_count_matches = holds(array_size("fields") == col("width"))
    checks = struct(
        field_count_matches.alias("fits"),
        when(field_count_matches, first_unparsable_column()).alias("bad_column"),
    )
    reason = (
        when(col("line_text") == "", "empty")
        .when(~col("findings.fits"), "shape")
        .when(present("findings.bad_column"), "value")
    )
    validated_df = with_column_once(parsed_df, "findings", checks).select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        "findings.bad_column",
        "line_text",
        *REQUEST_COLUMNS,
    )
    return ParsedExports(headers_df, validated_df)


def merge_multiline_records(
    lines_df: DataFrame,
    max_record_lines: int = MAX_RECORD_LINES,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Merge lines that end inside a quoted field with the following lines. Each record keeps its first line number.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state before each line can
    therefore be derived from running totals, so no task has to scan a file from the start. A line that cannot
    continue the open field terminates it. Lines that do not form a valid record, or whose record would exceed
    `max_record_lines`, stay unmerged and are validated individually, so a stray quote invalidates only its own line.

    The text is shuffled once, in blocks of lines whose boundaries are first aligned to record starts.
    """

    def has_valid_quoting(text: Column) -> Column:
        return array_join(_pieces(text), ",") == text

    text = col("line_text")
    line_no = col("line_no")
    file_keys = ["file_name"]
    opens, stays_open = (
        has_valid_quoting(concat(lit(prefix), text, lit('"'))).cast("long")
        for prefix in ("", '"')
    )
    lines_df = lines_df.withColumns(
        {
            "opens": opens,
            "stays_open": stays_open,
            "block": floor(line_no / block_lines),
        }
    )

    before_first_start = ~holds(line_no >= col("first_start"))
    is_continuation = before_first_start & (
        line_no - col("open_start") < max_record_lines
    )
    target_block = when(
        is_continuation, floor(col("open_start") / block_lines)
    ).otherwise(col("block"))
    quote_flags = {
        name: when(before_first_start & ~is_continuation, 0).otherwise(col(name))
        for name in ("opens", "stays_open")
    }
    lines_df = lines_df.join(
        broadcast_if_small(_compute_block_boundaries(lines_df)), _BLOCK_KEYS
    ).withColumns({"block": target_block, **quote_flags})

    record_start = when(_quote_state_before(0) == 0, line_no)
    lines_df = _with_quote_totals(lines_df, _BLOCK_KEYS).withColumn(
        "start", F.max(record_start).over(_preceding_rows_window(_BLOCK_KEYS))
    )
    record_key = coalesce(
        record_start,
        when(line_no - col("start") < max_record_lines, col("start")),
        line_no,
    )
    grouped_df = lines_df.groupBy(*_BLOCK_KEYS, record_key).agg(
        sort_array(collect_list(struct(line_no, text))).alias("lines")
    )
    merged_record = col("lines")[0].withField(
        "line_text", array_join("lines.line_text", "\n")
    )
    is_valid = has_valid_quoting(_strip_carriage_return(merged_record["line_text"]))
    records_df = grouped_df.select(
        *file_keys, inline(when(is_valid, array(merged_record)).otherwise(col("lines")))
    )
    return records_df.withColumn("line_text", _strip_carriage_return(text))


def _preceding_rows_window(partition_cols: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_quote_totals(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add `swaps`, the count of earlier quote state toggles in the partition, and the `parity` at the last reset."""
    toggle_count = coalesce(
        F.sum(expr("bigint(opens > stays_open)")).over(
            _preceding_rows_window(partition_cols)
        ),
        lit(0),
    )
    state_reset = when(
        expr("opens = stays_open"),
        struct("line_no", expr("swaps + opens").alias("parity")),
    )
    return df.withColumn("swaps", toggle_count).withColumn(
        "parity",
        F.max(state_reset).over(_preceding_rows_window(partition_cols))["parity"],
    )


def _quote_state_before(initial_state: int) -> Column:
    """Return 1 if the row starts inside quotes, else 0, given the `initial_state` of its window partition."""
    return (col("swaps") + coalesce("parity", lit(initial_state))) % 2


def _compute_block_boundaries(lines_df: DataFrame) -> DataFrame:
    """Find each block's first record start, if any (`first_start`), and the last start before the block (`open_start`).

    Each block is aggregated for both possible initial quote states, then treated as one state transition, like a line.
    """
    agg_exprs = []
    for initial_state, flag_name in enumerate(("opens", "stays_open")):
        is_start = _quote_state_before(initial_state) == 0
        starts = when(is_start, col("line_no"))
        end_state = when(is_start, col("opens")).otherwise(col("stays_open"))
        bounds = struct(F.min(starts).alias("first"), F.max(starts).alias("last"))
        agg_exprs += [
            max_by(end_state, "line_no").alias(flag_name),
            bounds.alias(f"starts_{initial_state}"),
        ]
    blocks_df = (
        _with_quote_totals(lines_df, _BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS)
        .agg(F.min("line_no").alias("line_no"), *agg_exprs)
    )
    starts = when(_quote_state_before(0) == 0, col("starts_0")).otherwise(
        col("starts_1")
    )
    open_start = (
        F.max(starts["last"])
        .over(_preceding_rows_window(["file_name"]))
        .alias("open_start")
    )
    return _with_quote_totals(blocks_df, ["file_name"]).select(
        *_BLOCK_KEYS, starts["first"].alias("first_start"), open_start
    )


def _strip_carriage_return(line: Column) -> Column:
    return rtrim(line, lit("\r"))


def read_lines(
    spark: SparkSession, files: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read UTF-8 text files, given as a name-to-path mapping, into `(file_name, line_no, line_text)` rows.

    A path may also be a directory holding the part files of one export, ordered by name. Files are read in
    parallel splits, and each split's line numbers are offset by the line counts of the preceding splits. With
    `multiline`, line breaks inside quoted fields are preserved unchanged within the record.
    """
    reader = spark.read.options(lineSep="\n", recursiveFileLookup="true")
    text_df = reader.text([paths.literal(path) for path in set(files.values())])
    lines_df = materialize(
        text_df.select(
            regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "$1:/").alias(
                "piece"
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("read_no"),
            (col("value") if multiline else _strip_carriage_return(col("value"))).alias(
                "line_text"
            ),
        ),
        compression="zstd",
    )
    uris = [
        (name, re.sub(_URI_SCHEME_PATTERN, r"\1:/", paths.to_uri(spark, path)))
        for name, path in files.items()
    ]
    file_and_parent_uris = array("piece", regexp_replace("piece", "/[^/]*$", ""))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("piece", "split")
    )
    split_offsets_df = (
        lines_df.groupBy("piece", "split")
        .agg(count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .withColumn("uri", explode(file_and_parent_uris))
        .join(literal_rows(spark, uris, "file_name string, uri string"), "uri")
        .select(
            "piece",
            "split",
            "file_name",
            (cumulative_lines - col("last_read_no")).alias("shift"),
        )
    )
    numbered_df = lines_df.join(
        broadcast_if_small(split_offsets_df), ["piece", "split"]
    )
    numbered_df = numbered_df.select(
        "file_name", (col("read_no") + col("shift")).alias("line_no"), "line_text"
    )
    return (
        materialize(merge_multiline_records(numbered_df), compression="zstd")
        if multiline
        else numbered_df
    )


def write_lines(lines_df: DataFrame, output_dir: str) -> dict[str, str]:
    """Restore archived `(file_name, line_no, line_text)` rows to files in a new directory; the inverse of `read_lines`.

    Returns a path ending in '.csv' for each name. Large exports are written in parallel as multiple part files.
    """
    export_name = concat(md5("file_name"), lit(".csv")).alias("export")
    partitioned_df = lines_df.select(
        export_name, "line_no", "line_text"
    ).repartitionByRange("export", "line_no")
    partitioned_df.sortWithinPartitions("export", "line_no").drop(
        "line_no"
    ).write.partitionBy("export").text(output_dir)
    name_pairs = (
        lines_df.select("file_name")
        .distinct()
        .select("file_name", export_name)
        .collect()
    )
    return {name: f"{output_dir}/export={export}" for name, export in name_pairs}
