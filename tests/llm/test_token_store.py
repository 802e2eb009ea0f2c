"""Test the binary token store and its perfect hash index."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df
from wardworks.llm.perfect_hash import bucket_indices, find_pilots, slot_indices
from wardworks.llm.presplit import read_tokenizer, tokenizer_path
from wardworks.llm.token_store import TokenStore

ROWS = [(n, f"Text number {n}.") for n in range(400, 100, -3)] + edge_case_rows()
END_ID = 70_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "odd name 100%"
    TokenStore.write(
        documents(spark, ROWS),
        str(path),
        tokenizer_path("byte_bpe_50k.json"),
        END_ID,
        keys_per_part=40,
    )
    return path


@pytest.fixture(scope="module")
def encoded(spark):
    tokenizer = Tokenizer.from_str(
        read_tokenizer(spark, tokenizer_path("byte_bpe_50k.json"))
    )
    return [
        (doc_id, [*tokenizer.encode(text or "").ids, END_ID]) for doc_id, text in ROWS
    ]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 17, 30_000])
def test_perfect_hash_is_minimal_and_collision_free(n_keys):
    hashes = np.random.default_rng(n_keys).integers(
        2**64, size=(n_keys, 2), dtype=np.uint64
    )
    slots = slot_indices(
        hashes, find_pilots(hashes)[bucket_indices(hashes, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


def test_shards_contain_exactly_the_encoded_rows_in_key_order(spark, folder, encoded):
    rows = sorted(
        TokenStore.open(str(folder)).read_all(spark).collect(),
        key=lambda row: row.start,
    )
    assert_same_rows([(row.doc_id, row.ids) for row in rows], encoded)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(n for n, _ in ROWS if n is not None),
    ]
    raw_tokens = np.concatenate(
        [np.fromfile(shard, "<u4") for shard in sorted(folder.glob("shard-*.bin"))]
    ).tolist()
    assert raw_tokens == [token for row in rows for token in row.ids]
    assert all(
        raw_tokens[row.start : row.start + row.n_tokens] == row.ids for row in rows
    )


def test_lookup_returns_documents_only_for_known_keys(spark, folder, encoded):
    store = TokenStore.open(str(folder))
    tokens_by_key = {n: ids for n, ids in encoded if n not in (None, 6)}
    assert {key: store.get(key).tolist() for key in tokens_by_key} == tokens_by_key
    assert (6, store.get(6).tolist()) in encoded
    assert [key for key in range(1000, 1500) if store.get(key) is not None] == []
    fetched_df = store.fetch(
        create_df(spark, [(400,), (400,), (2,), (399,), (None,)], "doc_id long")
    )
    assert_same_rows(
        fetched_df.select("doc_id", "ids"), [(400, tokens_by_key[400]), (2, [END_ID])]
    )


def test_ignores_files_from_failed_task_attempts(folder, encoded):
    # Simulate the truncated file left behind when an executor is lost mid-write.
    (folder / "index-000000-lost.bin").write_bytes(b"cut off")
    assert TokenStore.open(str(folder)).get(400).tolist() == encoded[0][1]
