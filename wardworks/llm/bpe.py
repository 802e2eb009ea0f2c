"""Shuffle-free byte-pair encoding and decoding of DataFrames using a compiled `TokenAutomaton`."""

import json
from functools import partial
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from wardworks.llm.arrays import (
    factorize,
    to_numpy_mask,
    to_list_array,
    sizes_to_offsets,
    sums,
)
from wardworks.llm.bpe_automaton import Token, TokenAutomaton
from wardworks.llm.documents import sanitize_text, with_struct_fields
from wardworks.llm.presplit import (
    ID_LISTS,
    CachingEncoder,
    PreSplitter,
    read_tokenizer,
    concat_id_lists,
    spelled_bytes,
)
from wardworks.llm.workers import apply_to_column


class BytePairCodec:
    """A compiled word-end or byte-level BPE tokenizer whose output matches the `tokenizers` library.

    Special tokens found in the text are mapped to their ids, but none are added. The lookup tables are broadcast.
    Their size depends only on the vocabulary: about 30 MB for 50,000 tokens.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        self._splitter = PreSplitter.of(spec)
        unsupported_options = "dropout", "continuing_subword_prefix", "ignore_merges"
        is_standard_bpe = model["type"] == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        if not (self._splitter and is_standard_bpe and decoder in (None, "ByteLevel")):
            raise ValueError(
                "Only word-end and byte-level BPE tokenizers can be compiled"
            )

        self._markers = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._markers, key=len, reverse=True)
        self._marker_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        stems = {
            token: token.removesuffix(suffix)
            for token in vocab
            if token not in self._markers
        }
        tokens = {
            vocab[token]: Token(spelled_bytes(stem), stem != token)
            for token, stem in stems.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.automaton = TokenAutomaton(
            tokens,
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )

        # Without a decoder, the `tokenizers` library joins the raw vocabulary strings with spaces.
        to_bytes, self._separator = (
            (spelled_bytes, b"") if decoder else (str.encode, b" ")
        )
        id_to_bytes = {vocab[token]: to_bytes(token) for token in stems} | {
            i: token.encode() for token, i in self._markers.items()
        }
        self._labels = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load and compile a `tokenizer.json` file."""
        return cls(read_tokenizer(spark, path))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an `ids` column of token ids. Null or empty text produces an empty array."""
        ids = apply_to_column(
            docs.sparkSession,
            CachingEncoder(self.encode_texts),
            sanitize_text(),
            "array<int>",
        )
        return docs.withColumn("ids", ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `ids` into a `decoded` column. Null arrays are treated as empty; null and unknown ids are skipped."""
        ids = coalesce(col("ids").cast("array<long>"), array())
        return df.withColumn(
            "decoded", apply_to_column(df.sparkSession, self.decode_ids, ids, "string")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode the documents in a single Python UDF pass."""
        round_trip_fn = partial(self._round_trip, CachingEncoder(self.encode_texts))
        schema = "ids array<int>, decoded string"
        return with_struct_fields(
            docs,
            apply_to_column(docs.sparkSession, round_trip_fn, sanitize_text(), schema),
        )

    def encode_texts(self, texts: list[str]) -> pa.ListArray:
        """Encode a batch of texts into lists of token ids."""
        words_per_text = list(map(self._words, texts))
        codes, words = factorize(
            pa.array(list(chain.from_iterable(words_per_text)), pa.binary())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._markers.values()], ID_LISTS
        )
        special_indices = pc.index_in(
            words,
            value_set=pa.array(map(_escape_special_token, self._markers), pa.binary()),
        )
        lookup_indices = pc.coalesce(
            special_indices.cast(pa.int64()), len(special_ids) + np.arange(len(words))
        )
        ids = pa.concat_arrays([special_ids, self.automaton.encode(words)]).take(
            lookup_indices.take(codes)
        )
        return concat_id_lists(
            ids, sizes_to_offsets(np.fromiter(map(len, words_per_text), np.int64))
        )

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into strings, replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._labels) - 1
        token_bytes = self._labels.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        known_tokens = to_list_array(
            token_bytes.drop_null(),
            sizes_to_offsets(sums(to_numpy_mask(token_bytes.is_valid()), offsets)),
        )
        texts = pc.binary_join(known_tokens, pa.scalar(self._separator)).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _words(self, text: str) -> list[str | bytes]:
        if not self._marker_pattern.search(text):
            return self._splitter.words(text)
        parts = self._marker_pattern.split(text)
        return [
            word
            for part in parts
            for word in (
                [_escape_special_token(part)]
                if part in self._markers
                else self._words(part)
            )
        ]

    def _round_trip(self, encoder: CachingEncoder, texts: pa.Array) -> pa.StructArray:
        ids = encoder(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode_ids(ids)], ["ids", "decoded"]
        )


def _escape_special_token(marker: str) -> bytes:
    """Prefix a special token with 0xFF, which never occurs in UTF-8, so it cannot collide with a regular word."""
    return b"\xff" + marker.encode()
