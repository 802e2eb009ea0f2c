"""Test the tokenization automaton against the tokenizers library and a naive BPE implementation."""

import json
import random
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import article, documents, edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df
from wardworks.llm.bpe import BytePairCodec
from wardworks.llm.bpe_automaton import Token, TokenAutomaton
from wardworks.llm.presplit import CachingEncoder, read_tokenizer, tokenizer_path

WORD_END = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def load_reference_tokenizer(spark, name):
    return Tokenizer.from_str(read_tokenizer(spark, tokenizer_path(name)))


def apply_merges_in_order(word, merges):
    ids = list(word)
    for left, right, merged in merges:
        pos = 0
        while pos < len(ids):
            if ids[pos : pos + 2] == [left, right]:
                ids[pos : pos + 2] = [merged]
            pos += 1
    return ids


@pytest.mark.parametrize("seed", range(8))
def test_automaton_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = {byte: Token(bytes([byte]), False) for byte in range(256)}
    merges = []
    while len(merges) < 14:
        left, right = rng.choices([*b"abab", *range(256, len(tokens))], k=2)
        token = Token(tokens[left].spelling + tokens[right].spelling, False)
        if token not in tokens.values():
            merges.append((left, right, len(tokens)))
            tokens[len(tokens)] = token
    words = [bytes(word) for size in range(9) for word in product(b"ab", repeat=size)]
    words += [b"a" * 301, bytes(rng.choices(b"ab", k=400))]
    encoded = TokenAutomaton(tokens, merges).encode(pa.array(words))
    assert encoded.to_pylist() == [
        apply_merges_in_order(word, merges) for word in words
    ]


@pytest.mark.parametrize("name", [WORD_END, BYTE_LEVEL])
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, name):
    rng = random.Random(5)
    code_points = [
        *range(0x460),
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3100),
        0x4E00,
        0xAC00,
        0x1F600,
        0x1FAE8,
    ]
    changed_by_nfc = map(chr, (0x301, 0x1100, 0x1161, 0x212B))
    fragments = [
        *map(chr, range(0x180)),
        *" \n'st" * 20,
        *changed_by_nfc,
        "<|endoftext|>",
    ]
    texts = [f"a{c}b 1{c}! {c} {c}{c}  {c}" for c in map(chr, code_points)]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(300)] + [
        article(rng),
        "<|ENDOFTEXT|>",
        "!" * 999,
    ]

    codec = BytePairCodec.load(spark, tokenizer_path(name))
    reference = load_reference_tokenizer(spark, name)
    expected_ids = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    for encoder in (
        CachingEncoder(codec.encode_texts),
        CachingEncoder(codec.encode_texts, cache_bytes=1),
    ):
        encoder(pa.array(texts[::2]))
        ids = encoder(pa.array(texts))
        assert ids.to_pylist() == expected_ids
    assert codec.decode_ids(ids).to_pylist() == reference.decode_batch(
        expected_ids, skip_special_tokens=False
    )


def test_byte_level_round_trip_restores_edge_case_documents(spark):
    codec = BytePairCodec.load(spark, tokenizer_path(BYTE_LEVEL))
    decoded = codec.decode(codec.encode(documents(spark, edge_case_rows())))
    assert_same_rows(
        decoded.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in edge_case_rows()],
    )


def test_decode_skips_invalid_token_ids(spark):
    ids_df = create_df(
        spark,
        [(None,), ([],), ([64, None, -1, 99_999, 65],), ([127],)],
        "ids array<int>",
    )
    decoded = BytePairCodec.load(spark, tokenizer_path(BYTE_LEVEL)).decode(ids_df)
    assert_same_rows(decoded.select("decoded"), [("",), ("",), ("ab",), ("�",)])


def test_rejects_unsupported_tokenizers(spark):
    spec = json.loads(read_tokenizer(spark, tokenizer_path(BYTE_LEVEL)))
    with pytest.raises(ValueError, match="can be compiled"):
        BytePairCodec(json.dumps(spec | {"normalizer": {"type": "NFKC"}}))
    tokens = {byte: Token(bytes([byte]), False) for byte in range(256)} | {
        256: Token(b"aa", False)
    }
    with pytest.raises(ValueError, match="made once"):
        TokenAutomaton(tokens, [(97, 97, 256)] * 2)
