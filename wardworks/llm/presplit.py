"""Pre-tokenization as defined by a tokenizer file, with caching so each distinct chunk is encoded only once."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardworks.llm.arrays import (
    EncodedSequences,
    factorize,
    to_list_array,
    sizes_to_offsets,
    sums,
    unpack,
)
from wardworks.storage import paths

CACHE_BYTES = 64 << 20
ID_LISTS = pa.list_(pa.int32())

# Split patterns for end-of-word and byte-level tokenizers. Neither attaches trailing whitespace to a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin, Cyrillic, common punctuation, kana, Han and Hangul: characters unchanged by NFC and classified the same in
# all Unicode versions. Other text falls back to the tokenizers library, whose Unicode tables may differ from Python's.
_STABLE_CHARS_PATTERN = regex.compile(
    r"[\x00-\u024F\u0400-\u045F\u2010-\u2027\u3001\u3002\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]*"
)

# Byte-level vocabularies map printable bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the local `TOKENIZER_DIR`."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Return a tokenizer file's JSON with truncation and padding disabled. Executors need no access to the file."""
    return json.dumps(
        json.loads(paths.read_bytes(spark, path))
        | {"truncation": None, "padding": None}
    )


def spelled_bytes(spelling: str) -> bytes:
    """Decode a byte-level vocabulary string to its raw bytes."""
    return spelling.translate(_UNPRINTABLE).encode("latin-1")


@dataclass(frozen=True)
class PreSplitter:
    """The tokenizer steps that run before BPE merges: normalization and pre-tokenization."""

    pattern: regex.Pattern
    lower_case: bool
    steps: Tokenizer

    @classmethod
    def of(cls, spec: dict) -> Self | None:
        """Build the splitter for an end-of-word or byte-level tokenizer, or return None if it is unsupported."""
        normalizers = _steps(spec["normalizer"], "normalizers")
        supported = {"type": "NFC"}, {"type": "Lowercase"}
        match _steps(spec["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                pattern = _BYTE_LEVEL_PATTERN
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                pattern == _WORD_PATTERN
            ):
                supported += (
                    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                )
            case _:
                return None
        if any(step not in supported for step in normalizers) or not all(
            map(_is_plain_added_token, spec["added_tokens"])
        ):
            return None
        without_merges = spec | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(without_merges))
        return cls(
            regex.compile(pattern), {"type": "Lowercase"} in normalizers, tokenizer
        )

    def words(self, text: str) -> list[str]:
        """Split a text into words. The text must not contain special tokens."""
        if _STABLE_CHARS_PATTERN.fullmatch(text):
            return self.pattern.findall(text.lower() if self.lower_case else text)
        if self.steps.normalizer is not None:
            text = self.steps.normalizer.normalize_str(text)
        return [
            spelled_bytes(word).decode()
            for word, _ in self.steps.pre_tokenizer.pre_tokenize_str(text)
        ]


class CachingEncoder:
    """Encodes texts in chunks that end where whitespace begins, caching up to `cache_bytes` of chunks and ids.

    For any tokenizer that has a `PreSplitter`, this produces the same ids as encoding the whole text.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.ListArray],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode = encode
        self._cache_bytes = cache_bytes
        self._stretches = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._stretches.nbytes + self._ids.nbytes > self._cache_bytes:
            self._stretches, self._ids = self._stretches[:0], self._ids[:0]
        codes, distinct_chunks, offsets = _stretches(texts)
        cached_codes = (
            pc.index_in(self._stretches, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[cached_codes[cached_codes >= 0]] = np.flatnonzero(
            cached_codes >= 0
        )

        cache_misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._stretches) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._encode(cache_misses.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        self._stretches = pa.concat_arrays([self._stretches, cache_misses])
        return concat_id_lists(self._ids.take(cache_indices[codes]), offsets)


def concat_id_lists(ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the id lists between each pair of consecutive offsets."""
    return to_list_array(
        ids.flatten(),
        sizes_to_offsets(sums(pc.list_value_length(ids).to_numpy(), offsets)),
    )


def _stretches(texts: pa.Array) -> EncodedSequences:
    data, offsets = unpack(texts)
    # It is safe to split after visible ASCII or a two-byte character from U+00C0 up, as these are never whitespace.
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_whitespace[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return EncodedSequences(*factorize(chunks), np.searchsorted(boundaries, offsets))


def _steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _is_plain_added_token(token: dict) -> bool:
    options = "single_word", "lstrip", "rstrip", "normalized"
    return token["content"].split() == [token["content"]] and not any(
        token[option] for option in options
    )
