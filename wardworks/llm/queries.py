"""Text processing queries over a data directory with the tables `documents`, `labels`, `benchmark` and `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from wardworks.inputs import read_table
from wardworks.llm.bpe import BytePairCodec
from wardworks.llm.compression_quality import CompressionClassifier
from wardworks.llm.decontamination import PositionalIndex
from wardworks.llm.documents import in_fold
from wardworks.llm.html_extraction import extract_main_text
from wardworks.llm.line_dedup import dedup_lines
from wardworks.llm.lm_scoring import score_documents
from wardworks.llm.presplit import tokenizer_path
from wardworks.llm.quality_rules import fit_line_model, apply_quality_rules
from wardworks.llm.simhash import near_duplicate_groups
from wardworks.llm.token_store import TokenStore
from wardworks.llm.toxicity import SubwordClassifier
from wardworks.storage.scratch import create_scratch_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in ten-word benchmark passages, and which items they match."""
    index_dir = f"{create_scratch_dir(spark, 'postings')}/index"
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"), index_dir)
    report = index.report(index.matches(read_table(spark, data_dir, "benchmark")))
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from each document, and report the source of each removed line."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, read them back by key, and return their offsets, lengths and checksums."""
    store_dir = create_scratch_dir(spark, "tokens")
    tokenizer_file = tokenizer_path(TOKENIZER, tokenizer_dir)
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"), store_dir, tokenizer_file, END_ID
    )
    return store.read_all(spark, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = BytePairCodec.load(spark, tokenizer_path(TOKENIZER, tokenizer_dir))
    return codec.round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, without the surrounding boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under context tree weighting and unigram models, holding out 10%."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(10, 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability with a compression classifier, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = CompressionClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(model.score(docs), held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a subword classifier, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = SubwordClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predictions(model.score(docs), held_out, TOXICITY_THRESHOLD)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, content share and `kept` flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(
        docs, fit_line_model(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
