"""Publish results as named views and tables for SQL and reporting tools."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from wardworks.storage import paths
from wardworks.storage.tables import KeyedTable, Table


def publish_views(models: Mapping[str, DataFrame]) -> None:
    """Register each model as a temporary view, replacing any view of the same name."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def publish_lasting_view(
    table: Table, project: Callable[[DataFrame], DataFrame], name: str
) -> None:
    """Create a persistent view that applies `project`, a single `select`, to the table's current snapshot.

    The view is plain SQL over the table's Parquet directories, so it can be queried without this package.
    """
    plan = project(table.read())._jdf.queryExecution().analyzed()
    select_exprs = (
        plan.projectList().apply(index).sql()
        for index in range(plan.projectList().size())
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(select_exprs)} FROM ({_build_snapshot_sql(table)})"
    )


def _build_snapshot_sql(table: Table) -> str:
    root = paths.literal(paths.qualify_path(table.spark, table.path)).replace("`", "``")

    def format_relation(directories: Sequence[str]) -> str:
        return f"parquet.`{root}/{{{','.join(directory.rpartition('/')[2] for directory in directories)}}}`"

    if not isinstance(table, KeyedTable):
        return f"SELECT * FROM {format_relation(table.folders())}"
    base_filters, delta_dirs = table.layers()
    columns = ", ".join(f"`{column}`" for column in table.read().columns)
    base_sql = " UNION ALL ".join(
        f"SELECT {columns} FROM {format_relation([base_dir])} WHERE {predicate}"
        for base_dir, predicate in base_filters.items()
    )
    if not delta_dirs:
        return base_sql
    delta_sql = " UNION ALL ".join(
        f"SELECT {columns}, {index} AS part FROM {format_relation([delta_dir])}"
        for index, delta_dir in enumerate(delta_dirs)
    )
    join_condition = " AND ".join(
        f"stored.{key} <=> changed.{key}" for key in table.keys
    )
    return f"""
        SELECT stored.* FROM ({base_sql}) stored LEFT ANTI JOIN {format_relation(delta_dirs)} changed ON {join_condition}
        UNION ALL
        SELECT {columns}
        FROM (SELECT *, rank() OVER (PARTITION BY {", ".join(table.keys)} ORDER BY part DESC) AS age FROM ({delta_sql}))
        WHERE age = 1"""


def publish_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write `df` under `path` and register it as the external table `name`, replacing any existing one.

    The name may be schema-qualified. It points to the new data only after the write completes. Managed
    tables and views are not replaced, because dropping a managed table would delete its files.
    """
    spark = df.sparkSession
    table_exists = spark.catalog.tableExists(name)
    if table_exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    table = Table(spark, path)
    table.replace(df)
    if table_exists:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    elif "." in name:
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)",
            {"name": name.rpartition(".")[0]},
        )
    return spark.catalog.createTable(
        name, path=table.folders()[0], source="parquet", schema=df.schema
    )
