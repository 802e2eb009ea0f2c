"""Test the pipeline on synthetic documents with known defects, and every query on empty tables."""

import hashlib
import random
import weakref
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import article, documents, junk, edge_case_rows, random_sentence
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df
from wardworks.llm import queries
from wardworks.llm.presplit import read_tokenizer, tokenizer_path
from wardworks.operators import joins


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.from_str(read_tokenizer(spark, tokenizer_path(queries.TOKENIZER)))


def write_data_dir(spark, data_dir, docs=(), labels=(), benchmark=()):
    tables = {
        "documents": documents(spark, docs).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": create_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_df(spark, benchmark, "item_id long, text string"),
        "pages": create_df(spark, [], "page_id long, url string, html string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_LIMIT_BYTES, -1], ids=["small lookups", "large lookups"]
)
def test_each_stage_drops_exactly_the_expected_documents(
    spark, tmp_path, tokenizer, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    rng = random.Random(11)
    question = random_sentence(rng, 15)
    clean, bad = (
        {n: generate_text(rng) for n in range(start, start + 40)}
        for generate_text, start in ((article, 100), (junk, 200))
    )
    injected = {
        300: clean[100],
        301: clean[101].replace("\n", " "),
        302: f"{article(rng)} {question}",
    }
    unique_text = article(rng)
    docs = [
        *clean.items(),
        *bad.items(),
        *injected.items(),
        (303, f"{clean[102]}\n{unique_text}"),
        *edge_case_rows()[:-1],
    ]
    labels = [(n, int(n in clean), None) for n in clean | bad]
    data_dir = write_data_dir(
        spark, tmp_path, docs, labels, [(1, question), (None, None)]
    )
    result = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    remaining_ids = [doc_id for doc_id, _ in docs]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [bad, [300], [301, 1, 2, 3, 5], [302], []], strict=True
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "out" / name)).select("doc_id"),
            zip(remaining_ids),
        )
    assert {
        row.doc_id: row.text for row in result if (row.doc_id or 0) >= 100
    } == clean | {303: unique_text}
    for row in result:
        assert (row.n_chars, row["a.b"]) == (row.text and len(row.text), 8)
        assert (row.ids, row.n_tokens) == (
            ids := tokenizer.encode(row.text or "").ids,
            len(ids),
        )


def test_last_stage_decoded_text_matches_reference_tokenizer(spark, tokenizer):
    _, stage = corpus_pipeline.STAGES[-1]
    encoded = [
        (doc_id, tokenizer.encode(text or "").ids) for doc_id, text in edge_case_rows()
    ]
    expected = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_same_rows(
        stage(spark, documents(spark, edge_case_rows()), "").select(
            "doc_id", "decoded"
        ),
        expected,
    )


def test_token_digests_match_reference_tokenizer(spark, tmp_path, tokenizer):
    docs = sorted(
        {
            doc_id: text for doc_id, text in edge_case_rows() if doc_id is not None
        }.items()
    )
    data_dir = write_data_dir(spark, tmp_path, docs)
    encoded = {n: tokenizer.encode(text or "").ids for n, text in docs}

    def compute_digests(ids):
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (hashlib.sha256(text.encode()).hexdigest() for text in texts)

    with_offsets = zip(
        encoded.items(),
        accumulate((len(ids) + 1 for ids in encoded.values()), initial=0),
        strict=False,
    )
    expected = [
        (n, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        for (n, ids), offset in with_offsets
    ]
    assert_same_rows(queries.stored_token_ids(spark, data_dir), expected)
    assert_same_rows(
        queries.bpe_round_trip(spark, data_dir),
        [(n, len(ids), *compute_digests(ids)) for n, ids in encoded.items()],
    )


def test_queries_return_empty_results_for_empty_tables(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path)
    all_queries = [
        corpus_pipeline.run,
        queries.benchmark_contamination,
        queries.stored_token_ids,
        queries.bpe_round_trip,
        queries.quality_scores,
        queries.deduplicated_lines,
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.page_main_text,
        queries.language_model_scores,
        queries.quality_rule_verdicts,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, data_dir).collect(), all_queries)
        ) == [[]] * len(all_queries)


def test_stage_does_not_retain_model_on_driver(spark, monkeypatch):
    codec_refs = []
    original_load = corpus_pipeline.BytePairCodec.load

    def spy_load(*args):
        codec = original_load(*args)
        codec_refs.append(weakref.ref(codec))
        return codec

    monkeypatch.setattr(corpus_pipeline.BytePairCodec, "load", spy_load)
    encoded = corpus_pipeline.encode(spark, documents(spark, [(1, "A few words.")]), "")
    assert [ref() for ref in codec_refs] == [None]
    assert encoded.first().n_tokens > 0
