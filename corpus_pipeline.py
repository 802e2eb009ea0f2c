"""Turn raw documents into token ids: quality filtering, line and near-duplicate removal, decontamination, encoding.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so losing an executor
recomputes at most one stage. Every stage except the last preserves its input columns. All stages accept nulls in
any column, duplicate rows, extra columns and empty tables; see the underlying operators for details.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from wardworks.inputs import read_table
from wardworks.llm.bpe import BytePairCodec
from wardworks.llm.compression_quality import CompressionClassifier
from wardworks.llm.decontamination import drop_contaminated
from wardworks.llm.documents import in_fold
from wardworks.llm.line_dedup import drop_repeated_lines
from wardworks.llm.presplit import tokenizer_path
from wardworks.llm.queries import QUALITY_THRESHOLD, TOKENIZER
from wardworks.llm.simhash import drop_near_duplicates
from wardworks.session import create_session
from wardworks.storage import paths
from wardworks.storage.scratch import release_memory, create_scratch_dir

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_cleanup(stage: Stage) -> Stage:
    """Release memory after a stage so large temporary allocations for models and lookups do not accumulate."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        result = stage(spark, docs, sf_dir)
        release_memory(spark)
        return result

    return wrapper


@_with_memory_cleanup
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier. Null and empty texts are kept."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(5, 0))
    return CompressionClassifier.fit(docs, labels).keep(docs, QUALITY_THRESHOLD)


@_with_memory_cleanup
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and update `n_chars`. Drop documents with only duplicate lines."""
    deduped = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


@_with_memory_cleanup
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each SimHash group.

    Texts with no words share a group, as do duplicate rows.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@_with_memory_cleanup
def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the entire item if it is shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_memory_cleanup
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding token `ids`, their `decoded` text and `n_tokens` (0 for null or empty text)."""
    encoded = BytePairCodec.load(spark, tokenizer_path(TOKENIZER)).round_trip(docs)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result under `output_dir` or a scratch directory."""
    base_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(paths.literal(f"{base_dir}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "data",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(create_session("corpus-pipeline"), arguments.data, arguments.output)
