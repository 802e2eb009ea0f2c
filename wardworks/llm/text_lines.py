"""Line-level metrics for a batch of texts, used by the quality rules."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardworks.llm.arrays import (
    factorize,
    to_numpy_mask,
    sizes_to_offsets,
    parent_indices,
    split_words,
    sums,
)

REPEAT_WINDOW_WORDS = 3

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SENTENCE_END_PATTERN = r"[.?!…。？！][\"'”’)\]]*$"

# Phrases that indicate legal notices and website boilerplate.
_NOTICE_PATTERN = (
    r"(?i)©|copyright|rights reserved|licen[sc]e|cookie|privacy policy|terms of (use|service)|javascript"
    r"|subscribe|sign (in|up)|log ?in|click here|read more|follow us|share this|powered by|skip to"
)
_NOTICE_WORDS = 20
_FULL_LINE_WORDS = 12


class TextLines:
    """The non-blank, `\\n`-separated lines of a batch of texts. The lines of text t start at `offsets[t]`."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
        line_offsets = line_lists.offsets.to_numpy()
        self._codes, vocabulary, word_offsets = split_words(line_lists.values)
        self._vocabulary = vocabulary.cast(pa.string())
        has_word = np.diff(word_offsets) > 0
        self._lines = line_lists.values.filter(has_word)
        self.offsets = sizes_to_offsets(sums(has_word, line_offsets))
        self.line_numbers = (
            np.flatnonzero(has_word) - line_offsets[parent_indices(self.offsets)]
        )
        self.words = np.diff(word_offsets)[has_word]
        self._word_offsets = sizes_to_offsets(self.words)

    @cached_property
    def chars(self) -> np.ndarray:
        """The number of code points in each line, excluding word separators."""
        return self._total(pc.utf8_length(self._vocabulary))

    @cached_property
    def symbols(self) -> np.ndarray:
        """The number of symbol characters (`#*$%&|<>`) in each line."""
        return self._total(pc.count_substring_regex(self._vocabulary, _SYMBOL_PATTERN))

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        codes, _ = factorize(
            parent_indices(self.offsets) << 32 | factorize(self._lines)[0]
        )
        return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """The number of words in each line covered by a trigram that occurs more than once in the same text."""
        text_ids = parent_indices(self._word_offsets[self.offsets])
        n_windows = max(len(text_ids) - REPEAT_WINDOW_WORDS + 1, 0)
        keys = text_ids[:n_windows]
        for position in range(REPEAT_WINDOW_WORDS):
            if keys.max(initial=0) >= np.iinfo(np.int64).max // (
                len(self._vocabulary) + 1
            ):
                keys, _ = factorize(keys)
            keys = (
                keys * len(self._vocabulary)
                + self._codes[position : position + n_windows]
            )
        starts = np.flatnonzero(
            text_ids[:n_windows] == text_ids[len(text_ids) - n_windows :]
        )
        codes, _ = factorize(keys[starts])
        is_repeated = np.zeros(len(text_ids), bool)
        is_repeated[
            starts[np.bincount(codes)[codes] > 1, None] + np.arange(REPEAT_WINDOW_WORDS)
        ] = True
        return sums(is_repeated, self._word_offsets)

    def features(self) -> dict[str, np.ndarray]:
        """Return the per-line features for the line classifier, each in the range [0, 1]."""

        def match_ratio(pattern: str) -> np.ndarray:
            return (
                self._total(pc.match_substring_regex(self._vocabulary, pattern))
                / self.words
            )

        is_notice = self.words <= _NOTICE_WORDS
        is_notice[is_notice] = to_numpy_mask(
            pc.match_substring_regex(self._lines.filter(is_notice), _NOTICE_PATTERN)
        )
        last_words = self._vocabulary.take(self._codes[self._word_offsets[1:] - 1])
        return {
            "bias": np.ones(len(self.words)),
            "length": np.minimum(self.words / _FULL_LINE_WORDS, 1),
            "ends_sentence": to_numpy_mask(
                pc.match_substring_regex(last_words, _SENTENCE_END_PATTERN)
            ),
            "words_with_symbols": match_ratio(_SYMBOL_PATTERN),
            "words_without_letters": match_ratio(r"^\PL*$"),
            "words_in_capitals": self._total(pc.utf8_is_upper(self._vocabulary))
            / self.words,
            "exclaimed_words": match_ratio("!$"),
            "stuttered_words": sums(
                np.diff(self._codes, prepend=-1) == 0, self._word_offsets
            )
            / self.words,
            "repeated_words": self.repeated_words / self.words,
            "is_duplicate": self.is_duplicate,
            "is_notice": is_notice,
        }

    def _total(self, vocab_values: pa.Array) -> np.ndarray:
        return sums(
            vocab_values.to_numpy(zero_copy_only=False)[self._codes], self._word_offsets
        )
