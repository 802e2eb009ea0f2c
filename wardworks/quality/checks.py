"""Declarative data quality checks on named tables.

Each table is scanned once regardless of the number of checks: every row is exploded into records for all of its
table's checks, and a single aggregation counts the records from all tables. Counts are partially aggregated
before the shuffle, so a heavily skewed value costs no more than a rare one.
"""

from collections.abc import Container, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    get,
    lit,
    struct,
    when,
)

from wardworks.functions.logic import holds, present
from wardworks.operators.frames import literal_array, literal_rows, union_all
from wardworks.operators.joins import broadcast_if_small

ERROR = "error"
WARN = "warn"
PASS = "pass"


@dataclass(frozen=True)
class Check:
    """A column-level check. Create one with `not_null`, `unique`, `within_bounds`, `satisfies` or `refers_to`."""

    table: str
    column: str
    kind: str
    severity: str
    predicate: str | None = None
    parent: tuple[str, str] | None = None

    def fails(self) -> Column:
        """Return whether a row fails a predicate-based check. A null predicate result passes."""
        return holds(~expr(self.predicate))


def satisfies(
    table: str, column: str, kind: str, predicate: str, severity: str = ERROR
) -> Check:
    """Create a check that counts rows for which a SQL predicate is false."""
    return Check(table, column, kind, severity, predicate=predicate)


def not_null(table: str, column: str, severity: str = ERROR) -> Check:
    """Create a check that counts rows where the column is null."""
    return satisfies(table, column, "not_null", f"`{column}` IS NOT NULL", severity)


def within_bounds(
    table: str, column: str, low: float, high: float, severity: str = ERROR
) -> Check:
    """Create a check that counts values outside an inclusive range."""
    return satisfies(
        table,
        column,
        "bounds",
        f"`{column}` >= {low!r}D AND `{column}` <= {high!r}D",
        severity,
    )


def unique(table: str, column: str, severity: str = ERROR) -> Check:
    """Create a check that counts distinct non-null values occurring more than once."""
    return Check(table, column, "unique", severity)


def refers_to(
    table: str,
    column: str,
    parent_table: str,
    parent_column: str,
    severity: str = ERROR,
) -> Check:
    """Create a foreign key check that counts rows whose non-null value is missing from the parent column."""
    return Check(
        table, column, "relationships", severity, parent=(parent_table, parent_column)
    )


def outcome(failures: Column, severity: Column) -> Column:
    """Return 'pass' if there are no failures, otherwise the severity."""
    return when(failures == 0, PASS).otherwise(severity)


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    precomputed: Mapping[Check, int] | None = None,
) -> DataFrame:
    """Return one row per check with its failure count and outcome. A failing check does not stop the others.

    Checks with a failure count in `precomputed` are reported without being run.
    """
    spark, precomputed = next(iter(tables.values())).sparkSession, precomputed or {}
    is_unique_check = col("check").isin(
        [check_id for check_id, check in enumerate(checks) if check.kind == "unique"]
    )
    row_count = col("rows")
    failures = (
        when(is_unique_check, (row_count > 1).cast("long"))
        .when(col("parent_rows") == 0, row_count)
        .alias("failures")
    )
    initial_counts = literal_rows(
        spark,
        enumerate(precomputed.get(check, 0) for check in checks),
        "check int, failures long",
    )
    check_metadata = literal_array(
        [(check.table, check.column, check.kind, check.severity) for check in checks],
        "table_name string, column_name string, check_kind string, severity string",
    )
    return (
        _aggregate_check_counts(tables, checks, precomputed)
        .select("check", failures)
        .unionByName(initial_counts)
        .groupBy("check")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("declared", get(check_metadata, "check"))
        .select(
            "declared.*",
            "failures",
            outcome(col("failures"), col("declared.severity")).alias("outcome"),
        )
    )


def has_errors(report: DataFrame) -> bool:
    """Return whether any error-severity check failed."""
    return not report.filter(col("outcome") == ERROR).isEmpty()


def failing_rows(df: DataFrame, rules: Mapping[str, Check]) -> DataFrame:
    """Return each row once per rule it violates, with `rule_name` and `severity` added."""
    violations = array(
        *(
            when(
                rule.fails(),
                struct(
                    lit(name).alias("rule_name"), lit(rule.severity).alias("severity")
                ),
            )
            for name, rule in rules.items()
        )
    )
    return (
        df.withColumn("_rule", explode(violations))
        .filter(present("_rule"))
        .select(*df.columns, "_rule.*")
    )


def find_broken_references(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], row_key: str
) -> DataFrame:
    """Return `row_key`, `column_name` and `missing_value` for each failure of one table's `refers_to` checks."""
    (table,) = {check.table for check in checks}
    missing_keys = (
        _aggregate_check_counts(tables, checks)
        .filter(col("parent_rows") == 0)
        .select("check", "value")
    )
    record_exprs = [
        _value_record_sql(check_id, check.column)
        for check_id, check in enumerate(checks)
    ]
    column_name = get(lit([check.column for check in checks]), "check")
    return (
        tables[table]
        .select(row_key, _explode_check_records(record_exprs))
        .join(broadcast_if_small(missing_keys), ["check", "value"], "left_semi")
        .select(
            row_key,
            column_name.alias("column_name"),
            col("value").alias("missing_value"),
        )
    )


def _check_record_sql(
    check_id: int, condition: str, value: str = "NULL", is_parent: bool = False
) -> str:
    fields = f"{check_id} AS check, cast({value} AS STRING) AS value, {is_parent} AS is_parent"
    return f"CASE WHEN {condition} THEN struct({fields}) END"


def _value_record_sql(check_id: int, column: str, is_parent: bool = False) -> str:
    return _check_record_sql(
        check_id, f"`{column}` IS NOT NULL", f"`{column}`", is_parent
    )


def _explode_check_records(record_exprs: Sequence[str]) -> Column:
    return expr(f"inline(array({', '.join(record_exprs)}))")


def _aggregate_check_counts(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    skipped: Container[Check] = (),
) -> DataFrame:
    """Count occurrences per check and value in the checked table (`rows`) and its parent (`parent_rows`)."""
    exprs_by_table: dict[str, list[str]] = {}
    for check_id, check in enumerate(checks):
        if check in skipped:
            continue
        record_expr = (
            _check_record_sql(check_id, f"NOT ({check.predicate})")
            if check.predicate
            else _value_record_sql(check_id, check.column)
        )
        exprs_by_table.setdefault(check.table, []).append(record_expr)
        if check.parent:
            table, column = check.parent
            exprs_by_table.setdefault(table, []).append(
                _value_record_sql(check_id, column, is_parent=True)
            )
    return (
        union_all(
            tables[table].select(_explode_check_records(exprs))
            for table, exprs in exprs_by_table.items()
        )
        .filter(present("check"))
        .groupBy("check", "value")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            count_if("is_parent").alias("parent_rows"),
        )
    )
