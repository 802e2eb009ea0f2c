"""Size-limited samples of labelled texts for training classifiers."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from wardworks.llm.documents import sanitize_text
from wardworks.operators.frames import literal_rows, union_all
from wardworks.storage.scratch import checkpoint


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of texts and bytes of text to sample from each of the two classes."""

    texts: int = 2_000
    bytes: int = 8 << 20


class LabelledSample(NamedTuple):
    """Full texts in random order, with their labels and weights (the inverse of their class's sampling rate)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_column: str, limit: SampleLimit
) -> LabelledSample:
    """Draw a stratified sample of the documents labelled 0 or 1, selected deterministically by text hash.

    Duplicate texts count once and take their majority label. Ties, null ids, other labels, and null or empty texts
    are excluded. Selection uses only hashes and sizes, and only the selected texts are fetched.
    """
    valid_labels = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    texts = docs.select("doc_id", sanitize_text()).withColumn("hash", xxhash64("text"))
    votes = texts.select("doc_id", "hash", octet_length("text").alias("size")).join(
        valid_labels, "doc_id"
    )
    votes = votes.groupBy("hash").agg(
        F.max("size").alias("size"), avg("label").alias("share")
    )
    eligible = votes.filter((col("share") != 0.5) & col("size").between(1, limit.bytes))
    candidates = checkpoint(
        eligible.select("hash", "size", F.round("share").cast("int").alias("label"))
    )

    top_per_class = union_all(
        candidates.filter(col("label") == label).orderBy("hash").limit(limit.texts)
        for label in (0, 1)
    )
    selected = []
    remaining_bytes = [limit.bytes, limit.bytes]
    for text_hash, size, label in sorted(top_per_class.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append((text_hash, label))
    selected_df = broadcast(
        literal_rows(docs.sparkSession, selected, "hash long, label long")
    )
    sample = (
        texts.join(selected_df, "hash")
        .select("hash", "text", "label")
        .distinct()
        .toArrow()
        .sort_by("hash")
    )

    sample_labels = sample["label"].to_numpy()
    class_counts = dict(candidates.groupBy("label").count().collect())
    weights = np.array([class_counts.get(label, 0) for label in (0, 1)]) / np.bincount(
        sample_labels, minlength=2
    ).clip(1)
    return LabelledSample(
        sample["text"].combine_chunks(), sample_labels, weights[sample_labels]
    )
