"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999).

The most frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass
replaces all pairs near the top frequency at once, so it takes only a few vectorized operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsieve.llm.arrays import ID_TYPE

# Storing a rule and its length costs four symbols, so a pair must occur five times to save space.
_MIN_PAIR_COUNT = 5

# Each pass lowers the pair frequency threshold by this factor.
_FREQUENCY_BAND = 6

# Once the threshold reaches _MIN_PAIR_COUNT, stop if a pass saves at most this fraction of symbols.
_MIN_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of token ids and the rules needed to expand it.

    Symbols below ``len(terminals)`` map to token ids in ``terminals``; the rest refer to ``rules``.
    A rule is a pair of earlier symbols, and ``lengths`` holds how many ids each rule expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Replace pairs with rules in descending frequency until the savings become negligible."""
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used).astype(ID_TYPE)
        sequence = (np.cumsum(is_used) - 1).astype(_symbol_dtype(len(terminals)))[ids]
        rules = np.zeros((0, 2), np.int64)
        lengths = np.ones(len(terminals), np.uint32)
        min_count, n_replaced = len(ids), len(ids)
        while min_count > _MIN_PAIR_COUNT or n_replaced > _MIN_GAIN * len(sequence):
            keys = _pair_keys(sequence, len(lengths))
            pairs, min_count = _find_frequent_pairs(keys, min_count)
            positions, ranks = _find_replacements(keys, pairs)
            is_new_rule = np.bincount(ranks, minlength=len(pairs)) > 1
            positions = positions[is_new_rule[ranks]]
            ranks = ranks[is_new_rule[ranks]]
            new_rules = np.column_stack(
                np.divmod(pairs[is_new_rule].astype(np.int64), len(lengths))
            )
            sequence = sequence.astype(
                _symbol_dtype(len(lengths) + len(new_rules)), copy=False
            )
            sequence[positions] = (len(lengths) - 1 + np.cumsum(is_new_rule))[ranks]
            sequence = np.delete(sequence, positions + 1)
            n_replaced = len(positions)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
            )
        return cls(
            terminals, rules.astype(sequence.dtype), lengths[len(terminals) :], sequence
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only the rules that cover that range."""
        first = np.searchsorted(self._bounds, start, side="right") - 1
        last = np.searchsorted(self._bounds, stop)
        symbols = self.sequence[first:last]
        base_offset = self._bounds[first]
        positions = self._bounds[first:last] - base_offset
        decoded = np.empty(self._bounds[last] - base_offset, self.sequence.dtype)
        n_terminals = len(self.terminals)
        while len(symbols):
            decoded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= n_terminals)
            left, right = self.rules.take(
                symbols[nonterminal_idx] - n_terminals, axis=0
            ).T
            symbols = np.concatenate([left, right])
            positions = positions[nonterminal_idx]
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths[left]]
            )
        return self.terminals[decoded[start - base_offset : stop - base_offset]]

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.concatenate([[0], self._symbol_lengths[self.sequence].cumsum()])


def _symbol_dtype(n_symbols: int) -> type:
    return np.uint16 if n_symbols < 2**16 else np.uint32


def _pair_keys(sequence: np.ndarray, n_symbols: int) -> np.ndarray:
    upcast = sequence.astype(np.uint32 if n_symbols < 2**16 else np.uint64)
    return upcast[:-1] * n_symbols + upcast[1:]


def _find_frequent_pairs(
    keys: np.ndarray, prev_min_count: int
) -> tuple[np.ndarray, int]:
    """Return the pairs for one pass, most frequent first, and the frequency threshold used."""
    pairs, counts = np.unique(keys, return_counts=True)
    min_count = max(
        _MIN_PAIR_COUNT, min(prev_min_count, counts.max(initial=0)) // _FREQUENCY_BAND
    )
    frequent_idx = np.flatnonzero(counts >= min_count)
    return (
        pairs[frequent_idx[np.argsort(-counts[frequent_idx], kind="stable")]],
        min_count,
    )


def _find_replacements(
    keys: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and pair ranks of non-overlapping replacements.

    When two pairs overlap, the more frequent one takes priority. In a run of one repeated symbol,
    every second pair is replaced.
    """
    ranks = (
        pc.index_in(pa.array(keys), pa.array(pairs)).fill_null(len(pairs)).to_numpy()
    )
    padded = np.pad(ranks, 1, constant_values=len(pairs))
    positions = np.flatnonzero(
        (ranks < len(pairs)) & (ranks <= padded[:-2]) & (ranks <= padded[2:])
    )
    run_starts = np.maximum.accumulate(positions * (np.diff(positions, prepend=-2) > 1))
    positions = positions[(positions - run_starts) & 1 == 0]
    return positions, ranks[positions]
