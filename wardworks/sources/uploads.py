"""Land uploaded files: CSV is converted to Parquet, and anything else is read as Parquet in place."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardworks.functions.logic import present
from wardworks.operators.frames import literal_rows, run_concurrently, union_all
from wardworks.quality import gate
from wardworks.sources.alignment import read_parquet_by_name
from wardworks.sources.csv_exports import ParsedExports, parse_exports, read_lines
from wardworks.storage import paths
from wardworks.storage.scratch import materialize, scratch_space
from wardworks.storage.tables import append_batch

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Upload:
    """The result of landing a set of files.

    Attributes:
        rows: The landed rows, with `source_name`, `line_no` (null for Parquet) and the declared columns.
        inventory: One row per file, with its format, landed counts and quality gate outcome.
    """

    rows: DataFrame
    inventory: DataFrame


def get_paths_by_name(files: Mapping[str, str] | Iterable[str]) -> dict[str, str]:
    """Normalize `files` to a name-to-path mapping. Unnamed files use their path as the name."""
    pairs = (
        files.items()
        if isinstance(files, Mapping)
        else ((path, path) for path in files)
    )
    return {str(name): str(path) for name, path in pairs}


def file_format(path: str) -> str:
    """Return 'csv' if the path ends in '.csv' (case-sensitive), otherwise 'parquet'."""
    return "csv" if path.rstrip("/").endswith(".csv") else "parquet"


def land_accepted(exports: ParsedExports, landing_dir: str, label: str) -> DataFrame:
    """Land the valid lines as Parquet, log their count, record undeclared columns, and return the landed rows."""
    report_path = f"{landing_dir}/csv_undeclared_columns"
    landed_df, _ = run_concurrently(
        exports.lines.sparkSession,
        lambda: append_batch(exports.accepted(), f"{landing_dir}/csv_rows", label),
        lambda: append_batch(exports.undeclared_columns(), report_path, label),
    )
    _log.info(
        "Landed %d CSV rows; undeclared columns are named in %s",
        landed_df.count(),
        report_path,
    )
    return landed_df


def quarantine_rejected(
    exports: ParsedExports, landing_dir: str, label: str
) -> DataFrame:
    """Quarantine the rejected lines with their reasons, log their count, and return the quarantined rows."""
    rejected_df = append_batch(
        exports.rejected(), f"{landing_dir}/csv_quarantine", label
    )
    _log.info(
        "Skipped %d CSV records; they are in %s/csv_quarantine",
        rejected_df.count(),
        landing_dir,
    )
    return rejected_df


def _convert_exports(lines_df: DataFrame, landing_dir: str, label: str) -> DataFrame:
    spark, exports = lines_df.sparkSession, parse_exports(lines_df)
    validated_df = exports.lines.withColumn(
        "line_text", when(present("reason"), col("line_text"))
    )
    with scratch_space(spark, "lines") as scratch_dir:
        exports = replace(exports, lines=materialize(validated_df, scratch_dir))
        landed_df, _ = run_concurrently(
            spark,
            lambda: land_accepted(exports, landing_dir, label),
            lambda: quarantine_rejected(exports, landing_dir, label),
        )
    return landed_df.withColumnRenamed("file_name", "source_name")


def land_files(
    spark: SparkSession,
    files: Mapping[str, str] | Iterable[str],
    landing_dir: str,
    label: str,
    multiline: bool = False,
) -> Upload:
    """Land files given as paths or a name-to-path mapping. Converted CSV is stored in `landing_dir` under `label`."""
    paths_by_name = get_paths_by_name(files)
    if not paths_by_name:
        raise ValueError("No files to load")
    missing_paths = [
        path for path in paths_by_name.values() if not paths.exists(spark, path)
    ]
    if missing_paths:
        raise FileNotFoundError(f"No such input: {', '.join(missing_paths)}")

    csv_files = {
        name: path for name, path in paths_by_name.items() if file_format(path) == "csv"
    }
    batches = [
        read_parquet_by_name(spark, [path]).select(
            lit(name).alias("source_name"), lit(None).cast("long").alias("line_no"), "*"
        )
        for name, path in paths_by_name.items()
        if name not in csv_files
    ]
    if csv_files:
        batches.append(
            _convert_exports(
                read_lines(spark, csv_files, multiline), landing_dir, label
            )
        )
    landed_df = union_all(batches)

    file_formats = [(name, file_format(path)) for name, path in paths_by_name.items()]
    inventory_df = (
        literal_rows(spark, file_formats, "source_name string, file_format string")
        .join(gate.key_counts(landed_df, "source_name"), "source_name", "left")
        .fillna(0)
        .select("source_name", "file_format", "row_count", "null_keys", gate.outcome())
    )
    return Upload(landed_df, inventory_df)
