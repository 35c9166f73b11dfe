"""A run-length index over a single task's passages, with streaming matching statistics.

The Burrows-Wheeler transform (BWT) of a repetitive text has few, long runs of equal symbols. The index
stores a few integers per run instead of the text or its suffix array (Gagie, Navarro and Prezza,
2020). A backward traversal yields each position's best match, and needs a new sample only
when it reaches the first row of a run (Bannai, Gagie and I, 2020).
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.texts import TextBuffer, lengths_to_offsets, flag_run_starts


class Matches(NamedTuple):
    """The ``source`` and ``length`` of each position's longest match among lexicographically smaller suffixes.

    Every occurrence of a substring therefore points to another, except the one with the smallest suffix.
    """

    source: np.ndarray
    length: np.ndarray


class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform of multiple strings, sampled at run boundaries.

    Positions index into the concatenated strings, each followed by a unique terminator.
    """

    def __init__(self, strings: TextBuffer):
        n_strings = len(strings.offsets) - 1
        self.starts = strings.offsets[:-1] + np.arange(n_strings)
        self.ends = strings.offsets[1:] + np.arange(n_strings)
        symbols = np.insert(
            strings.data.astype(np.int32) + n_strings,
            strings.offsets[1:],
            np.arange(n_strings),
        )
        self.size = len(symbols)

        prev_positions = build_suffix_array(symbols) - 1
        prev_positions[prev_positions < 0] = self.size - 1
        bwt = symbols[prev_positions]
        is_run_start = flag_run_starts(bwt)
        self._first_rows = np.flatnonzero(is_run_start)
        self.n_runs = len(self._first_rows)
        run_lengths = np.diff(self._first_rows, append=self.size)
        self._start_bits = np.packbits(
            np.pad(is_run_start, (0, -self.size % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._start_bits))

        # LF mapping: a backward step maps the runs, sorted by symbol, to consecutive rows.
        run_heads = bwt[self._first_rows].astype(np.min_scalar_type(n_strings + 255))
        by_symbol = np.argsort(run_heads, kind="stable")
        self._shifts = np.empty(self.n_runs, np.int64)
        self._shifts[by_symbol] = (
            lengths_to_offsets(run_lengths[by_symbol])[:-1]
            - self._first_rows[by_symbol]
        )

        # A run's first row therefore maps directly after the last row of the previous run in symbol order.
        end_samples = prev_positions[self._first_rows + run_lengths - 1]
        self._sources = np.empty(self.n_runs, np.int64)
        self._sources[by_symbol] = np.roll(end_samples[by_symbol], 1)
        self._lengths = _common_prefix_lengths(
            symbols, prev_positions[self._first_rows], self._sources
        )

    def matching_statistics(self) -> Matches:
        """Compute matches by traversing all strings backwards together, one symbol per string per step."""
        matches = Matches(np.zeros(self.size, np.int32), np.zeros(self.size, np.int32))
        # Terminators sort first, so string i starts at row i, directly after the terminator of string i - 1.
        rows = np.argsort(self.starts - self.ends, kind="stable")
        positions = self.ends[rows]
        sources = self.ends[rows - 1]
        lengths = np.zeros(len(rows), np.int64)
        string_lengths = (self.ends - self.starts)[rows]
        for n_active in np.searchsorted(
            -string_lengths, -np.arange(string_lengths[0])
        ).tolist():
            rows = rows[:n_active]
            runs = self._runs_of(rows)
            is_run_start = rows == self._first_rows[runs]
            sources = np.where(
                is_run_start, self._sources[runs], sources[:n_active] - 1
            )
            lengths = np.where(
                is_run_start, self._lengths[runs], lengths[:n_active] + 1
            )
            rows = rows + self._shifts[runs]
            positions = positions[:n_active] - 1
            matches.source[positions], matches.length[positions] = sources, lengths
        return matches

    def _runs_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        prefix_bits = self._start_bits[word_indices] << (~rows & 63).view(np.uint64)
        return self._runs_before[word_indices] + np.bitwise_count(prefix_bits) - 1


def flag_repeated_substrings(matches: Matches, min_length: int) -> np.ndarray:
    """Flag positions whose substring of ``min_length`` symbols also occurs at an earlier position."""
    positions = np.arange(len(matches.source), dtype=np.int32)
    match_positions = np.flatnonzero(matches.length >= min_length).astype(np.int32)
    # Matches of at least min_length chain all occurrences of a substring; pointer doubling finds each chain's end.
    chain_end = positions.copy()
    chain_end[match_positions] = matches.source[match_positions]
    active = match_positions
    while len(active):
        parents = chain_end[active]
        chain_end[active] = grandparents = chain_end[parents]
        active = active[grandparents != parents]
    earliest = positions.copy()
    np.minimum.at(earliest, chain_end[match_positions], match_positions)
    return earliest[chain_end] < positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique.

    As many ranks as fit are packed into one integer with the position, so each iteration is a single plain sort.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size)
    ranks = symbols.astype(np.int32)
    n_ranks = int(symbols.max()) + 1
    prefix_length = 1
    while True:
        rank_bits = n_ranks.bit_length()
        n_packed = max((63 - position_bits) // rank_bits, 2)
        keys = ranks.astype(np.int64)
        for offset in range(prefix_length, n_packed * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        if n_packed * rank_bits + position_bits <= 63:
            keys <<= position_bits
            keys |= positions
            keys.sort()
            order = keys & (2**position_bits - 1)
            keys >>= position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_ranks = np.cumsum(flag_run_starts(keys), dtype=np.int32)
        n_ranks = int(sorted_ranks[-1])
        prefix_length = prefix_length * n_packed
        if n_ranks == size:
            return order
        ranks[order] = sorted_ranks


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length of each suffix pair. Unique terminators bound every comparison."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(left != right)
    left = left[active_pairs]
    right = right[active_pairs]
    prefix_length = 0
    while len(active_pairs):
        matching = np.flatnonzero(
            symbols[prefix_length:][left] == symbols[prefix_length:][right]
        )
        active_pairs = active_pairs[matching]
        left = left[matching]
        right = right[matching]
        prefix_length += 1
        lengths[active_pairs] = prefix_length
    return lengths
