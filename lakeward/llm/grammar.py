"""Re-Pair compression of one shard's token ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces many
different pairs at once; where two occurrences overlap, the more frequent pair takes priority.
"""

from dataclasses import dataclass

import numpy as np

from lakeward.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, find_runs
from lakeward.llm.tokens import ID_TYPE

# Stop once a pass shortens the sequence by less than this fraction.
_MIN_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed sequence.

    Symbol ``s`` is the token id ``alphabet[s]`` if ``s < len(alphabet)``. Otherwise it expands to
    the pair ``rules[s - len(alphabet)]``.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(num_terminals, np.int64), self.rule_lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        first = offsets.searchsorted(start, "right") - 1
        last = offsets.searchsorted(stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        expanded = np.empty(offsets[last] - offsets[first], symbols.dtype)
        left_children, right_children = np.ascontiguousarray(self.rules.T)
        while len(symbols):
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= num_terminals)
            rule_ids = symbols[nonterminals].astype(np.intp) - num_terminals
            positions = positions[nonterminals]
            left_symbols = left_children[rule_ids]
            symbols = np.concatenate([left_symbols, right_children[rule_ids]])
            positions = np.concatenate([positions, positions + lengths[left_symbols]])
        return self.alphabet[expanded[start - offsets[first] : stop - offsets[first]]]

    def to_columns(self) -> dict[str, bytes]:
        """Serialize fields as little-endian integers. Symbols use 2 bytes if all fit, else 4."""
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.rules))
        return {
            "alphabet": self.alphabet.astype(ID_TYPE).tobytes(),
            "rules": self.rules.astype(symbol_dtype).tobytes(),
            "rule_lengths": self.rule_lengths.astype(ID_TYPE).tobytes(),
            "sequence": self.sequence.astype(symbol_dtype).tobytes(),
        }

    @classmethod
    def from_columns(cls, columns: dict) -> "Grammar":
        alphabet = np.frombuffer(columns["alphabet"], ID_TYPE)
        lengths = np.frombuffer(columns["rule_lengths"], ID_TYPE)
        symbol_dtype = _symbol_dtype(len(alphabet) + len(lengths))
        rules = np.frombuffer(columns["rules"], symbol_dtype).reshape(-1, 2)
        return cls(
            alphabet, rules, lengths, np.frombuffer(columns["sequence"], symbol_dtype)
        )


def compress(token_ids: np.ndarray, min_count: int) -> Grammar:
    """Compress ``token_ids`` to a grammar whose rules each replace at least ``min_count`` pairs."""
    is_present = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(token_ids)
    rules = [np.empty((0, 2), np.uint32)]
    lengths = np.ones(len(alphabet), np.int64)
    while len(sequence) > min_count:
        positions, rule_ids, pairs = _select_pairs_to_replace(
            sequence, len(lengths), min_count
        )
        sequence[positions] = len(lengths) + rule_ids
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence[np.flatnonzero(keep_mask)]
        rules.append(pairs)
        lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
        if len(positions) < _MIN_GAIN * len(sequence):
            break
    return Grammar(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)


def _select_pairs_to_replace(
    sequence: np.ndarray, num_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return non-overlapping pair positions, the new rule index for each, and the new rules."""
    pairs = (
        sequence[:-1].astype(np.uint32 if num_symbols < 2**16 else np.uint64)
        * num_symbols
    )
    pairs += sequence[1:]
    sorted_pairs = np.sort(pairs)
    lag = min_count - 1
    repeats = sorted_pairs[
        np.flatnonzero(sorted_pairs[lag:] == sorted_pairs[: len(sorted_pairs) - lag])
    ]
    starts, excess_counts = find_runs(repeats)
    # Break ties randomly: if ranks rose along a repeated passage, only one pair would be selected.
    tie_break = np.random.default_rng(num_symbols).random(len(starts))
    frequent_pairs = repeats[starts[(excess_counts + tie_break).argsort()]]
    rank = _lookup_pair_indices(frequent_pairs, pairs)

    # All pairs in a run of one symbol have the same rank, so prioritize alternate positions.
    priority = np.full(len(pairs) + 2, -1, np.int32)
    priority[1:-1] = 2 * rank
    priority[1:-1:2] += 1
    positions = np.flatnonzero(
        (rank >= 0) & (priority[1:-1] > np.maximum(priority[:-2], priority[2:]))
    )
    candidate_ranks = rank.take(positions)
    meets_min_count = (
        np.bincount(candidate_ranks, minlength=len(frequent_pairs)) >= min_count
    )
    selected = np.flatnonzero(meets_min_count.take(candidate_ranks))
    rules = np.stack(np.divmod(frequent_pairs[meets_min_count], num_symbols), axis=1)
    return (
        positions[selected],
        (np.cumsum(meets_min_count) - 1).take(candidate_ranks[selected]),
        rules.astype(np.uint32),
    )


def _lookup_pair_indices(frequent_pairs: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the index of each pair in ``frequent_pairs``, or -1 if it is not found.

    Uses a hash table with one pair per slot. On a collision, the later pair overwrites the earlier
    one, which is deferred to the next pass.
    """
    num_bits = (16 * len(frequent_pairs) + 1).bit_length()

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return keys * HASH_MULTIPLIER.astype(keys.dtype) >> 8 * keys.itemsize - num_bits

    hash_table = np.zeros(2**num_bits, np.int32)
    hash_table[hash_to_slots(frequent_pairs)] = np.arange(1, len(frequent_pairs) + 1)
    entries = hash_table.take(hash_to_slots(pairs))
    return entries * (np.insert(frequent_pairs, 0, 0).take(entries) == pairs) - 1


def _symbol_dtype(num_symbols: int) -> np.dtype:
    return np.dtype("<u2") if num_symbols < 2**16 else ID_TYPE
