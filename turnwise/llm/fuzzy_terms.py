"""Fuzzy-match words to terms by intersecting each word's Levenshtein automaton with a trie of terms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from turnwise.llm.arrays import offsets_to_segment_ids, concat_ranges

# A word two characters longer than this still fits a 32-bit mask with one bit per prefix.
MAX_TERM_LENGTH = 28

_WORDS_PER_BATCH = 512


def allowed_edits(term: str, max_edits: int) -> int:
    """Return the term's edit distance limit. To limit false positives, one edit needs five letters and two need nine."""
    return min(max_edits, 2, (len(term) - 1) // 4)


class TermTrie:
    """A trie of distinct terms, with nodes numbered in breadth-first order so that siblings are adjacent."""

    def __init__(self, terms: Sequence[str], max_edits: int):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {term[:end] for term in terms for end in range(1, len(term) + 1)}
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        parents = [node_ids[prefix[:-1]] for prefix in prefixes[1:]]
        self._children = np.searchsorted(parents, np.arange(len(prefixes) + 1)) + 1
        self._alphabet, self._letters = np.unique(
            [ord(prefix[-1:] or " ") for prefix in prefixes], return_inverse=True
        )
        self._edits = np.array(
            [allowed_edits(term, max_edits) for term in terms], np.int64
        )
        self._terms = np.full(len(prefixes), -1)
        # For each edit limit and node, a bitmask of the word lengths that could match a term in the node's subtree.
        self._reach = np.zeros(
            (self._edits.max(initial=0) + 1, len(prefixes)), np.uint32
        )
        for term_id, (term, edits) in enumerate(zip(terms, self._edits.tolist())):
            path = [node_ids[term[:end]] for end in range(len(term) + 1)]
            self._terms[path[-1]] = term_id
            self._reach[edits, path] |= (2 << 2 * edits) - 1 << len(term) - edits

    def _positions(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each word and alphabet letter, return a bitmask of the word's prefixes that end in that letter."""
        letters = np.minimum(
            np.searchsorted(self._alphabet, codes), len(self._alphabet) - 1
        )
        prefix_lengths = concat_ranges(1, np.diff(offsets))
        is_valid = (self._alphabet[letters] == codes) & (prefix_lengths < 32)
        position_masks = np.zeros((len(offsets) - 1) * len(self._alphabet), np.uint32)
        flat_idx = offsets_to_segment_ids(offsets) * len(self._alphabet) + letters
        np.add.at(
            position_masks,
            flat_idx[is_valid],
            (1 << prefix_lengths[is_valid]).astype(np.uint32),
        )
        return position_masks

    def _intersect(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Traverse the trie with all words' automata at once, pruning branches that can no longer match.

        The simulation is bit-parallel (Wu and Manber, 1992): bit i of `states[e]` is set when the word's
        first i letters are within e edits of the node's prefix. `swaps` tracks pending transpositions.
        """
        position_masks = self._positions(codes, offsets)
        n_levels = len(self._reach)
        accept_masks = (1 << np.minimum(np.diff(offsets), 31)).astype(np.uint32)
        best_matches = np.full(len(accept_masks), n_levels * len(self._edits))
        words = np.flatnonzero(np.bitwise_or.reduce(self._reach[:, 0]) & accept_masks)
        nodes = np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(n_levels)
        ]
        swaps = [np.zeros(len(words), np.uint32)] * (n_levels - 1)
        while len(words):
            fan_out = self._children[nodes + 1] - self._children[nodes]
            nodes, words = concat_ranges(self._children[nodes], fan_out), words.repeat(
                fan_out
            )
            prev_states = [state.repeat(fan_out) for state in states]
            char_mask, length_mask = (
                position_masks[words * len(self._alphabet) + self._letters[nodes]],
                accept_masks[words],
            )
            states = [prev_states[0] << 1 & char_mask]
            for prev_lower, prev_same, swap in zip(prev_states, prev_states[1:], swaps):
                states.append(
                    prev_same << 1 & char_mask
                    | prev_lower
                    | (prev_lower | states[-1]) << 1
                    | swap.repeat(fan_out) & char_mask << 1
                )
            can_match = [
                (state != 0) & (reach[nodes] & length_mask != 0)
                for state, reach in zip(states, self._reach)
            ]
            active = np.flatnonzero(np.logical_or.reduce(can_match))
            nodes, words, states = (
                nodes[active],
                words[active],
                [state[active] for state in states],
            )
            swaps = [
                prev_lower[active] << 2 & char_mask[active]
                for prev_lower in prev_states[:-1]
            ]
            terminals = np.flatnonzero(self._terms[nodes] >= 0)
            terms, edits = self._terms[nodes[terminals]], sum(
                state[terminals] & accept_masks[words[terminals]] == 0
                for state in states
            )
            is_match = edits <= self._edits[terms]
            np.minimum.at(
                best_matches,
                words[terminals[is_match]],
                (edits * len(self._edits) + terms)[is_match],
            )
        return best_matches

    def match(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (-1 if none) and the edit distance.

        A term only matches within its own edit limit, and ties go to the first term. An edit is an
        insertion, deletion, substitution or transposition of adjacent letters.
        """
        best_matches = np.empty(len(offsets) - 1, np.int64)
        for start in range(0, len(best_matches), _WORDS_PER_BATCH):
            batch_offsets = offsets[start : start + _WORDS_PER_BATCH + 1]
            best_matches[start : start + _WORDS_PER_BATCH] = self._intersect(
                codes[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )
        edits, terms = np.divmod(best_matches, max(1, len(self._edits)))
        return (
            np.where(best_matches < len(self._reach) * len(self._edits), terms, -1),
            edits,
        )
