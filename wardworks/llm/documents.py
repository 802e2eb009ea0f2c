"""Column conventions and helpers shared by all operators on document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from wardworks.operators.joins import join_sparse
from wardworks.storage.scratch import checkpoint


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def document_key() -> Column:
    """Build the composite key `document`, which sorts by `doc_id`. A text hash disambiguates null or duplicate ids."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("document")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `document` key and nest the input in a `row` struct to avoid collisions with intermediate columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` against the `document` keys in `excluded_docs`."""
    excluded_keys = checkpoint(excluded_docs.select("document").distinct())
    return join_sparse(
        keyed_rows(docs), excluded_keys, ["document"], "left_anti"
    ).select("row.*")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns with the same names."""
    nested_df = docs.select(struct("*").alias("row"), struct_col.alias("result"))
    field_names = {name.lower() for name in nested_df.schema["result"].dataType.names}
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in field_names
    ]
    return nested_df.select(*passthrough_cols, "result.*")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
