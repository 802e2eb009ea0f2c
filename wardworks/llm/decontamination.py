"""Detect benchmark contamination in training documents using a persisted positional inverted index.

The index is partitioned by document, with one `Segment` per Parquet row. Building and searching it need no shuffle,
and the posting list of a frequent word is spread across all segments. Benchmarks are broadcast in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    collect_set,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from wardworks.llm.arrays import (
    EncodedSequences,
    make_translation_table,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)
from wardworks.llm.documents import document_key, sanitize_text, exclude_documents
from wardworks.llm.postings import Segment
from wardworks.llm.workers import map_slices
from wardworks.operators.frames import union_all
from wardworks.operators.joins import broadcast_if_small, measure_size_bytes
from wardworks.storage import paths
from wardworks.storage.scratch import materialize, scratch_space
from wardworks.storage.shipping import ship_package

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16 << 20

# A word is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z is lowercased.
_WORD_TRANSLATION_TABLE = make_translation_table(
    lower_case=True,
    separators=bytes(code for code in range(128) if not chr(code).isalnum()),
)

_SEGMENT_FIELDS = "doc_sizes array<long>, terms array<binary>, list_sizes array<long>, positions binary"
_MATCH_FIELDS = "item_start long, start long, end long, exact boolean"

# Rows are megabytes in size, so the Parquet writer must check its buffered size after every row.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted document index that can be built once and searched with any number of benchmarks.

    Null and empty texts have no words. A benchmark has `item_id` and `text` columns. Items are deduplicated and split
    into sliding windows of `window_words` words; a shorter item forms a single window.
    """

    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> Self:
        """Index every word of every document and write the index to a new directory."""
        texts = docs.select(document_key(), sanitize_text())
        documents_field = StructField(
            "documents", ArrayType(texts.schema["document"].dataType.toNullable())
        )
        segments = map_slices(
            texts,
            _build_index_segments,
            StructType([documents_field, *StructType.fromDDL(_SEGMENT_FIELDS)]),
        )
        segments.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an existing index from `path`."""
        return cls(spark.read.parquet(paths.literal(path)))

    def matches(
        self,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = BENCHMARK_BLOCK_BYTES,
    ) -> DataFrame:
        """Return one row per window match: `document`, `item_id`, `item_start` and the word span [`start`, `end`).

        Up to `slop` extra words may appear between the window's words; `exact` is true if there are none. The
        benchmark is measured and broadcast in blocks of about `block_bytes`, each requiring one scan of the index.
        """
        spark = self.segments.sparkSession
        ship_package(spark)
        items = benchmark.select("item_id", sanitize_text()).distinct()
        document_field = StructField(
            "document", self.segments.schema["documents"].dataType.elementType
        )
        schema = StructType(
            [
                document_field,
                items.schema["item_id"],
                *StructType.fromDDL(_MATCH_FIELDS),
            ]
        ).toNullable()

        block_matches = []
        num_blocks = max(1, math.ceil(measure_size_bytes(items) / block_bytes))
        for block_index in range(num_blocks):
            block_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_index
            )
            windows_broadcast = spark.sparkContext.broadcast(
                _BenchmarkWindows.of(block_items.toArrow(), window_words)
            )
            block_matches.append(
                materialize(
                    self.segments.mapInArrow(
                        partial(_search_segments, windows_broadcast, slop), schema
                    )
                )
            )
            windows_broadcast.destroy()
        return union_all(block_matches)

    def report(self, matches: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit` (words covered by matches) and matched `item_ids` for each indexed row.

        Items with a null id count towards `n_hit` but are omitted from `item_ids`.
        """
        hits = matches.groupBy("document").agg(
            _count_covered_positions(collect_set(struct("start", "end"))).alias(
                "n_hit"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        documents = self.segments.select(
            inline(arrays_zip("documents", "doc_sizes"))
        ).toDF("document", "n_words")
        return documents.join(broadcast_if_small(hits), "document", "left").select(
            "document.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    with scratch_space(docs.sparkSession, "postings") as scratch_dir:
        matches = PositionalIndex.build(docs, f"{scratch_dir}/index").matches(
            benchmark, window_words, slop
        )
    return exclude_documents(docs, matches)


@dataclass(frozen=True)
class _BenchmarkWindows:
    """A tokenized benchmark block, with the item index, start offset and length of each window."""

    item_ids: pa.Array
    words: EncodedSequences
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> Self:
        words = split_words(block["text"].combine_chunks(), _WORD_TRANSLATION_TABLE)
        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, window_words)
        window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        items = parent_indices(sizes_to_offsets(window_counts))
        return cls(
            block["item_id"].combine_chunks(),
            words,
            items,
            concat_ranges(words.offsets[:-1], window_counts),
            lengths[items],
        )

    def phrases(self, terms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield window indices and their term id matrix per window length, skipping windows with words not in `terms`."""
        vocab_term_ids = (
            pc.index_in(self.words.vocabulary, value_set=terms).fill_null(-1).to_numpy()
        )
        term_ids = vocab_term_ids.astype(np.int64)[self.words.codes]
        oov_cumsum = sizes_to_offsets(term_ids < 0)
        candidates = np.flatnonzero(
            oov_cumsum[self.starts + self.lengths] == oov_cumsum[self.starts]
        )
        for length in np.unique(self.lengths[candidates]):
            windows = candidates[self.lengths[candidates] == length]
            yield windows, term_ids[self.starts[windows, None] + np.arange(length)]


def _build_index_segments(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in slices:
        segment = Segment.invert(split_words(docs["text"], _WORD_TRANSLATION_TABLE))
        columns = {
            "documents": docs["document"],
            "doc_sizes": np.diff(segment.doc_offsets),
            "terms": segment.terms,
            "list_sizes": np.diff(segment.list_offsets),
        }
        row = {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in columns.items()
        }
        yield pa.record_batch({**row, "positions": [segment.packed_positions()]})


def _search_segments(
    shared: Broadcast[_BenchmarkWindows], slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = shared.value
    for batch in batches:
        for row in batch.to_struct_array():
            segment = Segment.unpack(
                row["terms"].values.cast(pa.binary()),
                row["list_sizes"].values.to_numpy(),
                row["positions"].as_py(),
                row["doc_sizes"].values.to_numpy(),
            )
            for windows, phrases in block.phrases(segment.terms):
                for phrase_indices, doc_indices, start, end in segment.search(
                    phrases, slop
                ):
                    window_indices = windows[phrase_indices]
                    item_indices = block.items[window_indices]
                    yield pa.record_batch(
                        {
                            "document": row["documents"].values.take(doc_indices),
                            "item_id": block.item_ids.take(item_indices),
                            "item_start": block.starts[window_indices]
                            - block.words.offsets[item_indices],
                            "start": start,
                            "end": end,
                            "exact": end - start == phrases.shape[1],
                        }
                    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def make_accumulator(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_accumulator(
            acc["total"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(sort_array(spans), make_accumulator(lit(0), lit(0)), merge_span)[
        "total"
    ]
