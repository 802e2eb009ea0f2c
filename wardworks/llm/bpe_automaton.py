"""A deterministic finite automaton (DFA) that accepts exactly the token sequences byte-pair encoding can produce.

Construction starts from a single state that accepts any bytes. Each merge of u and v then applies a gadget: it adds
an arc uv parallel to every path u, v, and a new state after u with no outgoing arc for v (Berglund, Martens and
van der Merwe, 2024). Every word has exactly one path, so encoding needs no merge ranks or priority queue.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardworks.llm.arrays import to_list_array, sizes_to_offsets, sums, unpack

# Words up to this length are vectorized, one byte per step. The few longer words are faster in a scalar loop.
_LOCKSTEP_BYTES = 128
_PAGE_SHIFT = 9
_PAGE_BITS = 1 << _PAGE_SHIFT
_START_STATE = 0
_INNER_ROOT, _FINAL_ROOT = 1, 2


class Token(NamedTuple):
    """A token's bytes and whether it can only occur at the end of a word."""

    spelling: bytes
    ends_word: bool


class TokenAutomaton:
    """Transition tables for the BPE automaton. `merges` lists (left, right, merged) token ids in priority order.

    All arcs for a token lead to the same state, `target[token]`, so each state is stored as a paged bitmap of the
    tokens with no outgoing arc. A new state shares all but a few pages with the state it was copied from.
    """

    def __init__(
        self, tokens: Mapping[int, Token], merges: Sequence[tuple[int, int, int]]
    ):
        alphabet = [
            token for token, (token_bytes, _) in tokens.items() if len(token_bytes) == 1
        ]
        has_word_end_tokens = any(ends_word for _, ends_word in tokens.values())
        if len(alphabet) != 256 * (1 + has_word_end_tokens):
            raise ValueError("The vocabulary must hold every single byte")
        defined_ids = set(alphabet)
        for left, right, merged in merges:
            if (
                left not in defined_ids
                or right not in defined_ids
                or merged in defined_ids
            ):
                raise ValueError(
                    f"Token {merged} must be made once, from tokens that are made before it"
                )
            defined_ids.add(merged)

        sentinel_id = max(tokens) + 1
        self.length = np.zeros(sentinel_id + 1, np.int32)
        self.length[list(tokens)] = [
            len(token_bytes) for token_bytes, _ in tokens.values()
        ]
        self.target, self.column, self.rows, self.pages = _apply_gadgets(
            alphabet, merges, sentinel_id
        )
        self.trie, self.token_at = _build_suffix_trie(
            {token: tokens[token] for token in defined_ids}, sentinel_id
        )
        self.final_root = _FINAL_ROOT if has_word_end_tokens else _INNER_ROOT

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        column = self.column[tokens]
        page = self.rows[states, column >> _PAGE_SHIFT]
        return (
            self.pages[page, (column & (_PAGE_BITS - 1)) >> 3] >> (column & 7)
        ) & 1 == 0

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word into token ids.

        Each prefix of a word also has exactly one path. Its last arc is the only token that ends at that position
        and has an arc from the state of the preceding prefix. Backtracking through these arcs gives the word's path.
        """
        data, offsets = unpack(words)
        starts, sizes = offsets[:-1], np.diff(offsets)
        last_arc = np.zeros(len(data), np.int32)
        on_path = np.zeros(len(data), bool)
        is_short = sizes <= _LOCKSTEP_BYTES
        self._walk_together(
            data, starts[is_short], offsets[1:][is_short], last_arc, on_path
        )
        for word_slice in map(slice, starts[~is_short], offsets[1:][~is_short]):
            self._walk_alone(
                data[word_slice].tobytes(), last_arc[word_slice], on_path[word_slice]
            )
        return to_list_array(
            last_arc[on_path], sizes_to_offsets(sums(on_path, offsets))
        )

    def _walk_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        last_arc: np.ndarray,
        on_path: np.ndarray,
    ) -> None:
        state_before = np.full(len(data), _START_STATE, np.int32)
        cursors = starts[starts < stops]
        word_ends = stops[starts < stops]
        while len(cursors):
            has_next = cursors + 1 < word_ends
            node = np.where(has_next, _INNER_ROOT, self.final_root)
            first = cursors
            last = cursors
            while len(last):
                byte = data[first]
                node = self.trie[self.trie[node, byte >> 4], byte & 15]
                last_arc[last] = token = self.token_at[node]
                unmatched = np.flatnonzero(~self.has_arc(state_before[first], token))
                node = node[unmatched]
                first = first[unmatched] - 1
                last = last[unmatched]
            cursors = cursors[has_next] + 1
            word_ends = word_ends[has_next]
            state_before[cursors] = self.target[last_arc[cursors - 1]]

        while len(stops):
            starts, stops = starts[starts < stops], stops[starts < stops]
            on_path[stops - 1] = True
            stops = stops - self.length[last_arc[stops - 1]]

    def _walk_alone(
        self, word: bytes, last_arc: np.ndarray, on_path: np.ndarray
    ) -> None:
        tables = (
            self.trie,
            self.token_at,
            self.column,
            self.rows,
            self.pages,
            self.target,
            self.length,
            last_arc,
        )
        trie, token_at, column, rows, pages, target, length, arcs = map(
            memoryview, tables
        )
        state_before = [_START_STATE]
        for last in range(len(word)):
            node = self.final_root if last + 1 == len(word) else _INNER_ROOT
            for first in range(last, -1, -1):
                node = trie[trie[node, word[first] >> 4], word[first] & 15]
                page, bit = divmod(column[token_at[node]], _PAGE_BITS)
                if (
                    not pages[rows[state_before[first], page], bit >> 3] >> (bit & 7)
                    & 1
                ):
                    break
            arcs[last] = token_at[node]
            state_before.append(target[arcs[last]])

        stop = len(word)
        while stop:
            on_path[stop - 1] = True
            stop -= length[arcs[stop - 1]]


def _apply_gadgets(
    alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]], sentinel_id: int
) -> tuple[np.ndarray, ...]:
    """Build each token's target state and bitmap column, each state's row of page indices, and the bitmap pages.

    A merged token inherits the arcs its left token has at the time of the merge. Each token is therefore assigned a
    column range covering itself and the tokens later derived from it, and removing its arc masks the whole range.
    """
    width = [1] * (sentinel_id + 1)
    for left, _, merged in reversed(merges):
        width[left] += width[merged]
    column = [0] * len(width)
    range_end = [0] * len(width)
    num_columns = 0
    for token in [sentinel_id, *alphabet]:
        column[token], num_columns = num_columns, num_columns + width[token]
        range_end[token] = num_columns

    pages = [0, (1 << _PAGE_BITS) - 1]
    rows = np.zeros((len(merges) + 1, num_columns // _PAGE_BITS + 1), np.int32)

    def remove_arc(state: int, token: int) -> None:
        low = column[token]
        high = range_end[token]
        row = rows[state]
        first_page = low // _PAGE_BITS
        last_page = (high - 1) // _PAGE_BITS
        row[first_page + 1 : last_page] = 1
        for page_index in {first_page, last_page}:
            begin = max(low - page_index * _PAGE_BITS, 0)
            end = min(high - page_index * _PAGE_BITS, _PAGE_BITS)
            pages.append(pages[row[page_index]] | (1 << end) - (1 << begin))
            row[page_index] = len(pages) - 1

    remove_arc(_START_STATE, sentinel_id)
    target = [_START_STATE] * len(width)
    for new_state, (left, right, merged) in enumerate(merges, start=1):
        rows[new_state] = rows[target[left]]
        remove_arc(new_state, right)
        target[merged], target[left] = target[right], new_state
        range_end[merged] = range_end[left]
        column[merged] = range_end[left] = range_end[left] - width[merged]

    reachable_states, target = np.unique(target, return_inverse=True)
    used_pages, rows = np.unique(rows[reachable_states], return_inverse=True)
    bitmap = b"".join(
        pages[page].to_bytes(_PAGE_BITS // 8, "little") for page in used_pages
    )
    tables = (
        np.asarray(table, np.int32)
        for table in (target, column, rows.reshape(len(reachable_states), -1))
    )
    return *tables, np.frombuffer(bitmap, np.uint8).reshape(len(used_pages), -1)


def _build_suffix_trie(
    tokens: Mapping[int, Token], sentinel_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of reversed token bytes, one nibble per edge, and an array of the token id at each node."""
    children, node_to_token = {}, {}
    for token, (token_bytes, ends_word) in tokens.items():
        node = _FINAL_ROOT if ends_word else _INNER_ROOT
        for byte in reversed(token_bytes):
            node = children.setdefault(
                node << 4 | byte >> 4, len(children) + _FINAL_ROOT + 1
            )
            node = children.setdefault(
                node << 4 | byte & 15, len(children) + _FINAL_ROOT + 1
            )
        node_to_token[node] = token
    trie = np.zeros((len(children) + _FINAL_ROOT + 1, 16), np.int32)
    trie.flat[list(children)] = list(children.values())
    token_at = np.full(len(trie), sentinel_id, np.int32)
    token_at[list(node_to_token)] = list(node_to_token.values())
    return trie, token_at
