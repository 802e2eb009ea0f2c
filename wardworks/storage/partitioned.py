"""Keyed tables partitioned by time period, so that queries and updates can skip unrelated partitions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wardworks.operators.frames import distinct_values, union_all
from wardworks.operators.joins import join_null_safe, join_sparse
from wardworks.storage import paths
from wardworks.storage.tables import KeyedTable


@dataclass(frozen=True)
class Partitioning:
    """A table's derived integer partition column (0 where `value` is null) and the sort order within each file."""

    name: str
    value: Column
    order: Sequence[str] = ()


class PartitionedTable(KeyedTable):
    """A keyed table whose first write and compactions create base (`fold`) directories, with a subdirectory per partition.

    A base directory replaces only the partitions it contains. The layout does not depend on table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partitioning: Partitioning,
        max_parts: int = 16,
    ) -> None:
        super().__init__(spark, path, keys, max_parts)
        self.partitioning = partitioning
        self._partitions_of: dict[str, list[str]] = {}

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert `rows` by key, replacing matching rows in any partition and inserting the rest."""
        if self.exists():
            super().upsert(self._partitioned(rows), label)
        else:
            self._fold(self._partitioned(rows), [0], label)

    def compact(self) -> None:
        """Merge all upsert deltas into the partitions they affect."""
        empty_df = self.read().limit(0)
        self.restate(empty_df, empty_df)

    def restate(
        self,
        keys_df: DataFrame,
        rows: DataFrame,
        label: str = "",
        within: Collection[int] | None = None,
    ) -> None:
        """Delete all rows matching `keys_df` and insert `rows`, rewriting the affected partitions.

        Callers that never upsert and already know the affected partitions can pass them as `within` to skip the lookup.
        """
        if not self.exists():
            self.upsert(rows, label)
            return
        keys_df = keys_df.select(*self.keys)
        rows = self._partitioned(rows)
        affected_partitions = sorted(
            self._touched(keys_df, rows) if within is None else within
        ) or [0]
        existing_df = self.read().filter(
            col(self.partitioning.name).isin(affected_partitions)
        )
        retained_df = (
            join_null_safe(existing_df, keys_df, self.keys, "left_anti")
            if self.keys
            else existing_df
        )
        self._fold(retained_df.unionByName(rows), affected_partitions, label)

    def restate_matching(
        self, keys_df: DataFrame, key: str, rows: DataFrame, label: str = ""
    ) -> None:
        """`restate` the rows found by `read_matching`. Other rows in their partitions are copied without a shuffle."""
        rows = self._partitioned(rows)
        partition_col = col(self.partitioning.name)
        matched_df = self.read_matching(keys_df, key).select(partition_col)
        affected_partitions = self._touched(
            rows.limit(0), matched_df.union(rows.select(partition_col))
        ) or [0]
        existing_df = self.read().filter(partition_col.isin(affected_partitions))
        retained_df = join_sparse(
            existing_df, keys_df.select(key), [key], "left_anti"
        ).select(*existing_df.columns)
        self._fold(retained_df.unionByName(rows), affected_partitions, label)

    def layers(self) -> tuple[dict[str, str], list[str]]:
        """Return the active base directories mapped to their partition filters, and the later upsert delta directories."""
        base_by_partition, delta_dirs = {}, []
        for write in self._writes():
            if write.kind == "part":
                delta_dirs.append(write.path)
            else:
                base_by_partition, delta_dirs = (
                    base_by_partition
                    | dict.fromkeys(self._partitions_in(write.path), write.path),
                    [],
                )
        partitions_by_base = {
            base_dir: [
                value
                for value in base_by_partition
                if base_by_partition[value] == base_dir
            ]
            for base_dir in sorted(set(base_by_partition.values()))
        }
        return {
            base_dir: f"{self.partitioning.name} IN ({', '.join(values)})"
            for base_dir, values in partitions_by_base.items()
        }, delta_dirs

    def folders(self) -> list[str]:
        """Return the directories in the table's current snapshot, oldest first."""
        base_filters, delta_dirs = self.layers()
        return [*base_filters, *delta_dirs]

    def _partitions_in(self, base_dir: str) -> list[str]:
        if base_dir not in self._partitions_of:
            names = paths.children(self.spark, base_dir)
            self._partitions_of[base_dir] = [
                name.partition("=")[2] for name in names if "=" in name
            ]
        return self._partitions_of[base_dir]

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self.partitioning.name,
            coalesce(self.partitioning.value, lit(0)).cast("int"),
        )

    def _touched(self, keys_df: DataFrame, rows: DataFrame) -> list[int]:
        base_filters, delta_dirs = self.layers()
        delta_dfs = [self.scan(delta_dirs)] if delta_dirs else []
        source_dfs = [rows, *delta_dfs]
        if self.keys:
            changed_keys_df = union_all(
                df.select(*self.keys) for df in (keys_df, *delta_dfs)
            )
            source_dfs.append(
                join_null_safe(
                    self._folded(base_filters), changed_keys_df, self.keys, "left_semi"
                )
            )
        partition_col = col(self.partitioning.name)
        return distinct_values(
            union_all(df.select(partition_col) for df in source_dfs), partition_col
        )

    def _fold(
        self, rows: DataFrame, replaced_partitions: Sequence[int], label: str
    ) -> None:
        sorted_df = rows.sortWithinPartitions(
            self.partitioning.name, *self.partitioning.order
        )
        self._write(
            sorted_df,
            "fold",
            label,
            partial(self._save_fold, rows.limit(0), replaced_partitions),
        )

    def _save_fold(
        self,
        empty_df: DataFrame,
        replaced_partitions: Sequence[int],
        writer: DataFrameWriter,
        base_dir: str,
    ) -> None:
        # Empty partitions still need a subdirectory, and one empty file preserves the schema if all are empty.
        column_name = self.partitioning.name
        empty_df.drop(column_name).write.parquet(
            f"{base_dir}/{column_name}={replaced_partitions[0]}"
        )
        for value in replaced_partitions[1:]:
            paths.write_bytes(
                self.spark, f"{base_dir}/{column_name}={value}/_REPLACED", b""
            )
        writer.mode("append").partitionBy(column_name).parquet(base_dir)
