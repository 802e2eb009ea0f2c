"""Parquet tables whose writes are safe to retry after a failure.

Each write goes to a new numbered directory and is committed once Spark adds the `_SUCCESS` marker:

    raw_requests/000001-part-20270101T000000.000000-build
    raw_requests/000002-part-20270102T000000.000000-api
    raw_requests/000003-full

A table consists of its latest `full` snapshot, if any, plus all later `part` directories. Nothing is overwritten or
deleted, so a job can read a table while writing its next version, and failed writes are invisible to readers. An
optional label makes a write idempotent: it is skipped if the label is already committed. Concurrent writers to the
same table are not supported.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from wardworks.operators.dedup import latest_per_key
from wardworks.operators.frames import union_all
from wardworks.operators.joins import join_null_safe, join_sparse
from wardworks.storage import paths

# At level 1, Zstandard is nearly as fast as Snappy and produces much smaller files.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_LABEL_PATTERN = re.compile(r"[\w.-]*", re.ASCII)
_WRITE_DIR_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>full|fold|part)(?:-(?P<label>.+))?"
)

type _Save = Callable[[DataFrameWriter, str], None]


def build_parquet_options(df: DataFrame, keys: Collection[str] = ()) -> dict[str, str]:
    """Return Parquet write options that enable compression and disable statistics for string columns not in `keys`.

    Min/max statistics on unsorted strings do not help data skipping, but cost two comparisons per value.
    """
    string_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in keys
    )
    disabled = [
        "parquet.size.statistics.enabled",
        *(f"parquet.column.statistics.enabled#{name}" for name in string_cols),
    ]
    return COMPRESSION_OPTIONS | dict.fromkeys(disabled, "false")


def format_time_label(run_time: datetime) -> str:
    """Format a run time as a label that sorts chronologically."""
    return f"{run_time:%Y%m%dT%H%M%S.%f}"


@dataclass(frozen=True, order=True)
class _Write:
    number: int
    kind: str
    label: str
    path: str


class Table:
    """A Parquet table that supports appends and full replacement."""

    keys: Sequence[str] = ()

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._schema: StructType | None = None
        self._known_finished: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._finished())

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return [write.label for write in self._finished() if write.label]

    def folders(self) -> list[str]:
        """Return the table's active data directories, oldest first."""
        writes = self._writes()
        snapshot_index = max(
            (index for index, write in enumerate(writes) if write.kind == "full"),
            default=0,
        )
        return [write.path for write in writes[snapshot_index:]]

    def folders_by_label(self) -> dict[str, str]:
        """Return the active directories keyed by write label, or by write number if unlabelled."""
        active_dirs = set(self.folders())
        return {
            write.label or str(write.number): write.path
            for write in self._finished()
            if write.path in active_dirs
        }

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded or abandoned writes, which a retention policy may expire."""
        active_dirs = self.folders()
        all_dirs = [write.path for write in self._started()]
        return [
            path
            for path in all_dirs[: all_dirs.index(active_dirs[-1])]
            if path not in active_dirs
        ]

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self.scan(self.folders())

    def read_if_exists(self) -> DataFrame | None:
        """Read the table, or return None if it has no committed writes."""
        return self.read() if self.exists() else None

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows written under the given label."""
        return self.scan([self._labelled_folder(label)])

    def scan(self, data_dirs: Sequence[str]) -> DataFrame:
        """Read the given data directories as written, without merging upserts."""
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*map(paths.literal, data_dirs))
        self._schema = self._schema or df.schema
        return df

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows, creating the table if it does not exist."""
        self._write(df, "part", label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with `df`."""
        self._write(df, "full", label)

    def _started(self) -> list[_Write]:
        matches = filter(
            None,
            map(_WRITE_DIR_PATTERN.fullmatch, paths.children(self.spark, self.path)),
        )
        return sorted(
            _Write(
                int(match["number"]),
                match["kind"],
                match["label"] or "",
                f"{self.path}/{match[0]}",
            )
            for match in matches
        )

    def _finished(self) -> list[_Write]:
        writes = self._started()
        unconfirmed_dirs = {write.path for write in writes} - self._known_finished
        self._known_finished.update(
            path
            for path in unconfirmed_dirs
            if paths.exists(self.spark, f"{path}/_SUCCESS")
        )
        return [write for write in writes if write.path in self._known_finished]

    def _writes(self) -> list[_Write]:
        writes = self._finished()
        if not writes:
            raise FileNotFoundError(f"No table at {self.path}")
        return writes

    def _labelled_folder(self, label: str) -> str:
        for write in self._finished():
            if write.label == label:
                return write.path
        raise FileNotFoundError(f"No write labelled {label!r} at {self.path}")

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        save: _Save = DataFrameWriter.parquet,
    ) -> None:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        if label and label in self.labels():
            return
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        save(
            writer.options(**build_parquet_options(df, self.keys)),
            self._next_folder(kind, label),
        )
        self._schema = df.schema

    def _next_folder(self, kind: str, label: str) -> str:
        next_number = max((write.number for write in self._started()), default=0) + 1
        return f"{self.path}/" + "-".join(
            filter(None, [f"{next_number:06d}", kind, label])
        )


class KeyedTable(Table):
    """A merge-on-read table in which each write replaces all earlier rows with the same key.

    An upsert writes only the changed rows as a delta, so its cost depends on the batch size, not the table size.
    Once `max_parts` deltas have accumulated, they are compacted into a new full snapshot.
    A table without keys is append-only.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_parts: int = 16
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Read the table with all upserts applied."""
        return self._upserted(lambda df: df)

    def read_matching(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Read the rows whose `key`, one of the table's key columns, appears in the already materialized `keys_df`.

        Filtering before the merge avoids shuffling the rest of the table to join it with large deltas.
        """
        if key not in self.keys:
            raise ValueError(f"{key} is not among the keys of {self.path}")
        return self._upserted(
            lambda df: join_sparse(df, keys_df.select(key), [key], "left_semi")
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df`, replacing stored rows with matching keys and inserting the rest."""
        self.append(df, label)
        if len(self.layers()[1]) >= self.max_parts:
            self.compact()

    def compact(self) -> None:
        """Compact the base data and all deltas into a new full snapshot."""
        self.replace(self.read())

    def layers(self) -> tuple[dict[str, str], list[str]]:
        """Return the base directories, each mapped to a SQL predicate for its active rows, and the later deltas."""
        base_dir, *delta_dirs = self.folders()
        return {base_dir: "true"}, delta_dirs

    def _upserted(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        base_predicates, delta_dirs = self.layers()
        base_df = prefilter(self._folded(base_predicates))
        if not (delta_dirs and self.keys):
            return (
                base_df.unionByName(prefilter(self.scan(delta_dirs)))
                if delta_dirs
                else base_df
            )
        delta_df = prefilter(
            union_all(
                self.scan([path]).withColumn("_part", lit(i))
                for i, path in enumerate(delta_dirs)
            )
        )
        latest_df = (
            latest_per_key(delta_df, self.keys, ["_part"], keep_ties=True)
            if delta_dirs[1:]
            else delta_df
        )
        # Take the keys from the scan, whose size Spark knows, so they are broadcast only when small enough.
        unchanged_df = join_null_safe(
            base_df, delta_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.drop("_part"))

    def _folded(self, base_predicates: Mapping[str, str]) -> DataFrame:
        return union_all(
            self.scan([path]).filter(predicate)
            for path, predicate in base_predicates.items()
        )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` and read it back."""
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


def append_batch(df: DataFrame, path: str, label: str) -> DataFrame:
    """Append a batch to the table at `path` and read the batch back. A label already in use gets a numeric suffix."""
    table = Table(df.sparkSession, path)
    existing_labels = table.labels()
    label = f"{label}-{len(existing_labels) + 1}" if label in existing_labels else label
    table.append(df, label)
    return table.read_labelled(label)
