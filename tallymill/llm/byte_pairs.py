"""Batched byte-level BPE using forced-boundary splitting. Runs on the executors.

Two bytes that are not adjacent in any vocabulary token can never be merged, so a text can be split
between them without changing its encoding. Combined with the pre-tokenisation boundaries, this yields
short fragments. Each distinct fragment in a batch is encoded once, and the results are concatenated.
"""

import heapq
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.texts import (
    TextBuffer,
    texts_to_arrow,
    lengths_to_offsets,
    offsets_to_group_ids,
    flag_run_starts,
    texts_from_arrow,
)

OTHER, LETTER, NUMBER, SPACE = range(4)

# Contraction suffixes, each of which forms a separate word together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_FRAGMENT_BATCH_SIZE = 2**19
_LONG_FRAGMENT_THRESHOLD = 48


class ByteCodec:
    """Byte-level BPE encoder and decoder for a single vocabulary.

    The merge with rank i combines the two ids packed in ``merge_pairs[i]`` into ``merge_results[i]``.
    ``character_classes`` maps each code point to its character class.
    """

    def __init__(
        self,
        token_bytes: pa.Array,
        byte_ids: np.ndarray,
        merge_pairs: np.ndarray,
        merge_results: np.ndarray,
        special_ids: dict[bytes, int],
        character_classes: np.ndarray,
    ):
        self._token_bytes = token_bytes
        self._byte_ids = byte_ids
        self._special_ids = special_ids
        self._merges = pd.Index(merge_pairs)
        self._merge_results = merge_results
        self._classes = character_classes
        self._no_merge = len(merge_pairs)
        longest_first = sorted(special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")

        tokens = texts_from_arrow(token_bytes.take(merge_results))
        same_token = ~flag_run_starts(offsets_to_group_ids(tokens.offsets))[1:]
        self._never_joined = np.ones(2**16, bool)
        self._never_joined[_pack_byte_pairs(tokens.data)[same_token]] = False

    def encode(self, texts: TextBuffer) -> pa.ListArray:
        """Encode each text as token ids. The texts must be valid UTF-8."""
        boundaries = np.flatnonzero(self.certain_cuts(texts))
        fragments = texts_to_arrow(TextBuffer(texts.data, boundaries))
        ids = [np.empty(0, np.int32)]
        n_ids = [np.empty(0, np.int32)]
        for batch_start in range(0, len(fragments), _FRAGMENT_BATCH_SIZE):
            dict_array = fragments.slice(
                batch_start, _FRAGMENT_BATCH_SIZE
            ).dictionary_encode()
            encoded = self._encode_fragments(dict_array.dictionary).take(
                dict_array.indices
            )
            ids.append(encoded.flatten().to_numpy())
            n_ids.append(encoded.value_lengths().to_numpy())
        offsets = lengths_to_offsets(np.concatenate(n_ids))[
            np.searchsorted(boundaries, texts.offsets)
        ]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(ids))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = texts_from_arrow(
            self._token_bytes.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self._token_bytes)))
            )
        )
        boundaries = tokens.offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        raw = memoryview(tokens.data)
        return pa.array(
            [
                str(raw[start:end], "utf-8", "replace")
                for start, end in pairwise(boundaries)
            ],
            pa.string(),
        )

    def certain_cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return a mask of the byte offsets that are guaranteed token boundaries, including the end of the data."""
        raw, special_spans = texts.data.tobytes(), []
        if self._special.search(raw):
            matches_by_text = (
                self._special.finditer(raw, start, end)
                for start, end in pairwise(texts.offsets.tolist())
            )
            special_spans = [
                match.span() for matches in matches_by_text for match in matches
            ]
        hard_boundaries = np.zeros(len(raw) + 1, bool)
        hard_boundaries[texts.offsets] = hard_boundaries[
            np.array(special_spans, np.int64)
        ] = True
        is_boundary = _find_word_starts(
            texts.data, self._classes_of(texts.data), hard_boundaries
        )
        is_boundary[1:-1] |= self._never_joined.take(_pack_byte_pairs(texts.data))
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return is_boundary

    def _classes_of(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256].tobytes()), np.uint8
        )
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_idx]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii_idx] = self._classes[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return classes

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        data, offsets = texts_from_arrow(fragments)
        symbols = self._byte_ids[data]
        fragment_ids = offsets_to_group_ids(offsets).astype(np.int32)
        is_special = pc.is_in(
            fragments, pa.array(list(self._special_ids), fragments.type)
        )
        is_special_or_long = is_special.to_numpy(zero_copy_only=False) | (
            np.diff(offsets) > _LONG_FRAGMENT_THRESHOLD
        )
        batch_mask = ~is_special_or_long[fragment_ids]
        parts = self._merge_side_by_side(symbols[batch_mask], fragment_ids[batch_mask])
        for fragment_id in np.flatnonzero(is_special_or_long):
            special_id = self._special_ids.get(fragments[fragment_id].as_py())
            fragment_symbols = symbols[offsets[fragment_id] : offsets[fragment_id + 1]]
            ids = (
                self._merge_by_heap(fragment_symbols.tolist())
                if special_id is None
                else [special_id]
            )
            parts.append(
                (np.array(ids, np.int32), np.full(len(ids), fragment_id, np.int32))
            )
        ids, fragment_ids = map(np.concatenate, zip(*parts))
        offsets = lengths_to_offsets(np.bincount(fragment_ids)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, ids[np.argsort(fragment_ids, kind="stable")]
        )

    def _merge_side_by_side(
        self, symbols: np.ndarray, fragment_ids: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Apply each short fragment's lowest-rank merge per vectorised step, until it has no merges left."""
        finished, unknown_rank = [], -1
        ranks = np.full(len(symbols), unknown_rank, np.int64)
        while len(symbols):
            stale_idx = np.flatnonzero(ranks == unknown_rank)
            next_idx = np.minimum(stale_idx + 1, len(symbols) - 1)
            pair_ranks = self._merges.get_indexer(
                symbols[stale_idx].astype(np.int64) << 32 | symbols[next_idx]
            )
            is_valid = (
                (pair_ranks >= 0)
                & (fragment_ids[stale_idx] == fragment_ids[next_idx])
                & (next_idx > stale_idx)
            )
            ranks[stale_idx] = np.where(is_valid, pair_ranks, self._no_merge)

            fragment_starts = np.flatnonzero(flag_run_starts(fragment_ids))
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), fragment_starts
            )
            has_merge = best_merges >> 32 != self._no_merge
            is_active = np.repeat(
                has_merge, np.diff(fragment_starts, append=len(ranks))
            )
            finished.append((symbols[~is_active], fragment_ids[~is_active]))

            merge_idx = best_merges[has_merge] & 0xFFFFFFFF
            symbols[merge_idx] = self._merge_results[ranks[merge_idx]]
            ranks[merge_idx] = ranks[merge_idx - 1] = unknown_rank
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            fragment_ids = fragment_ids[active_idx]
            ranks = ranks[active_idx]
        return finished

    def _merge_by_heap(self, symbols: list[int | None]) -> list[int]:
        """Merge one long fragment in O(n log n), using a linked list and a heap of candidate merges."""
        next_idx = list(range(1, len(symbols) + 1))
        prev_idx = list(range(-1, len(symbols)))

        def get_merge_rank(left: int) -> int | None:
            if left < 0 or symbols[left] is None or next_idx[left] == len(symbols):
                return None
            pair = symbols[left] << 32 | symbols[next_idx[left]]
            return self._merges.get_loc(pair) if pair in self._merges else None

        heap = sorted(
            (rank, left)
            for left in range(len(symbols))
            if (rank := get_merge_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_merge_rank(left) == rank:
                right = next_idx[left]
                symbols[left], symbols[right] = int(self._merge_results[rank]), None
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for changed_idx in (prev_idx[left], left):
                    if (rank := get_merge_rank(changed_idx)) is not None:
                        heapq.heappush(heap, (rank, changed_idx))
        return [symbol for symbol in symbols if symbol is not None]


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _find_word_starts(
    data: np.ndarray, classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts for byte-level BPE pre-tokenisation. No word crosses ``hard_boundaries``.

    A word is a contraction or a run of one character class. A whitespace run before a word excludes its last
    character, which prefixes that word if it is a space (U+0020) and is a separate word otherwise.
    """
    starts = hard_boundaries.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]
    after_space = (
        np.flatnonzero((classes[:-1] == SPACE) & starts[1:-1] & ~hard_boundaries[1:-1])
        + 1
    )
    last_space = after_space - 1
    starts[after_space[data[last_space] == ord(" ")]] = False
    while (is_continuation_byte := data[last_space] >> 6 == 2).any():
        last_space -= is_continuation_byte
    starts[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in CONTRACTIONS:
        match_idx = apostrophes
        for offset, byte in enumerate(suffix, 1):
            match_idx = match_idx[~hard_boundaries[match_idx + offset]]
            match_idx = match_idx[data[match_idx + offset] == byte]
        starts[match_idx + 1], starts[match_idx + 1 + len(suffix)] = False, True
    return starts
