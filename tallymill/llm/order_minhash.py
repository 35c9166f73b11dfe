"""Order MinHash text sketches, and banded alignment to verify candidate pairs. This code runs on executors.

A text is represented as a sequence of shingles (lowercase word n-grams). Plain MinHash treats them as a
set. Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) labels each shingle with its occurrence
number and keeps several minima in text order, so its collision probability tracks edit similarity.
"""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.texts import (
    hash_spans,
    odd_multipliers,
    iter_text_chunks,
    rolling_hashes,
    flag_run_starts,
    mix64,
    split_words,
)

_RANKS_PER_CHUNK = 2**17
_COLUMNS_PER_CHUNK = (128, 2048)


def shingle_sequences(column: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle hashes in order. An empty text, or one under ``n_words`` words, has one shingle."""
    weights = odd_multipliers(n_words, seed=0)
    for texts in iter_text_chunks(pc.utf8_lower(column)):
        words = split_words(texts)
        word_hashes = hash_spans(texts.data, words.starts, words.ends)
        shingles = next(
            hashes for n, hashes in rolling_hashes(word_hashes) if n == n_words
        )
        for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
            if end - start >= n_words:
                yield shingles[start : end - n_words + 1]
            else:
                yield (word_hashes[start:end] * weights[: end - start]).sum(
                    keepdims=True
                )


def hash_shingle_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number, so that repeated shingles get distinct hashes."""
    if flag_run_starts(np.sort(shingles)).all():
        return mix64(shingles)
    order = np.argsort(shingles, kind="stable")
    positions = np.arange(len(shingles), dtype=np.uint64)
    occurrences = np.empty_like(positions)
    occurrences[order] = positions - np.maximum.accumulate(
        positions * flag_run_starts(shingles[order])
    )
    return mix64(shingles + occurrences)


def sketch(shingles: np.ndarray, multipliers: np.ndarray, n_minima: int) -> np.ndarray:
    """For each multiplier, hash its ``n_minima`` lowest-ranked occurrence-labeled shingles in text order."""
    hashes = hash_shingle_occurrences(shingles)
    min_indices = np.empty((len(multipliers), min(n_minima, len(hashes))), np.int64)
    chunk_rows = math.ceil(_RANKS_PER_CHUNK / len(hashes))
    for start in range(0, len(multipliers), chunk_rows):
        ranks = multipliers[start : start + chunk_rows, None] * hashes
        for indices in min_indices[start : start + chunk_rows].T:
            indices[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), indices] = 2**64 - 1
    min_indices.sort(axis=1)
    entries = multipliers
    for min_hashes in hashes[min_indices].T:
        entries = mix64(entries ^ min_hashes)
    return entries


def max_edit_distance(length: int, similarity: float) -> int:
    """Return the largest edit distance that meets ``similarity`` at this length. The epsilon absorbs rounding error."""
    return math.floor((1 - similarity) * length + 1e-6)


def are_similar(left: np.ndarray, right: np.ndarray, similarity: float) -> bool:
    """Return whether ``1 - edit_distance / max(len(left), len(right))`` is at least ``similarity``.

    The number of unshared elements in the longer sequence is a lower bound on the distance. The band starts
    at about twice that and doubles, so very similar sequences align in a narrow band regardless of length.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    max_distance = max_edit_distance(len(longer), similarity)
    if len(longer) - len(shorter) > max_distance:
        return False
    band = len(longer) - len(
        np.intersect1d(
            hash_shingle_occurrences(longer),
            hash_shingle_occurrences(shorter),
            assume_unique=True,
        )
    )
    if band > max_distance:
        return False
    longer = longer.tolist()
    shorter = shorter.tolist()
    while True:
        band = min(2 * band + 16, max_distance)
        if banded_edit_distance(longer, shorter, band) <= max_distance:
            return True
        if band == max_distance:
            return False


def are_similar_batch(
    pairs: Iterable[tuple[int, int]],
    sequences: Mapping[int, np.ndarray],
    similarity: float,
) -> Iterator[bool]:
    """Apply ``are_similar`` to many pairs from a few ``sequences``. A low-overlap pair costs only one intersection."""
    hashes = {
        key: hash_shingle_occurrences(shingles) for key, shingles in sequences.items()
    }
    for left_key, right_key in pairs:
        length = max(len(hashes[left_key]), len(hashes[right_key]))
        n_shared = len(
            np.intersect1d(hashes[left_key], hashes[right_key], assume_unique=True)
        )
        has_min_overlap = length - n_shared <= max_edit_distance(length, similarity)
        yield has_min_overlap and are_similar(
            sequences[left_key], sequences[right_key], similarity
        )


def banded_edit_distance(longer: list[int], shorter: list[int], band: int) -> int:
    """Return the edit distance if it is at most ``band``, otherwise an upper bound on it.

    Uses the bit-vector algorithm of Myers (1999). Each column of the DP matrix is encoded as the bitmasks
    ``v_pos`` and ``v_neg``, which mark the rows with a vertical delta of +1 or -1. They cover only the rows
    from ``top`` to ``bottom``, which slide along the diagonal; ``score`` is the matrix value above them.
    """
    length_diff = len(longer) - len(shorter)
    slack = max(band - length_diff, 0) // 2
    chunk_size = min(max(band, _COLUMNS_PER_CHUNK[0]), _COLUMNS_PER_CHUNK[1])
    score = top = bottom = v_pos = v_neg = 0
    for start in range(0, len(shorter), chunk_size):
        columns = shorter[start : start + chunk_size]
        new_top = max(start - slack, 0)
        new_bottom = min(start + len(columns) + length_diff + slack, len(longer))
        v_pos |= ((1 << (new_bottom - bottom)) - 1) << (bottom - top)
        dropped_mask = (1 << (new_top - top)) - 1
        score += (
            (v_pos & dropped_mask).bit_count()
            - (v_neg & dropped_mask).bit_count()
            + len(columns)
        )
        v_pos = v_pos >> (new_top - top)
        v_neg = v_neg >> (new_top - top)
        top = new_top
        bottom = new_bottom

        match_masks = dict.fromkeys(columns, 0)
        for row, element in enumerate(longer[top:bottom]):
            if element in match_masks:
                match_masks[element] |= 1 << row
        band_mask = (1 << (bottom - top)) - 1
        for element in columns:
            matches = match_masks[element]
            diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches | v_neg
            h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
            v_pos = ((diag_zero & v_pos) << 1 | ~(diag_zero | h_pos)) & band_mask
            v_neg = diag_zero & h_pos & band_mask
    return score + v_pos.bit_count() - v_neg.bit_count() + len(longer) - bottom
