"""NumPy utilities for batches of text: byte buffers, word splitting and hashing. These run on executors."""

import string
from collections.abc import Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 2**20
CHUNK_ROWS = 2**16

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_LONG_SPAN_BYTES = 48


class TextBuffer(NamedTuple):
    """Concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class WordSpans(NamedTuple):
    """Byte ranges of words. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def texts_from_arrow(column: pa.Array) -> TextBuffer:
    """Convert an Arrow string or binary array to a ``TextBuffer``, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_to_arrow(texts: TextBuffer) -> pa.Array:
    """Return the texts as a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(texts.data)]
    return pa.Array.from_buffers(pa.large_binary(), len(texts.offsets) - 1, buffers)


def iter_text_chunks(
    column: pa.Array, n_bytes: int = CHUNK_BYTES
) -> Iterator[TextBuffer]:
    """Yield chunks of about ``n_bytes`` to keep intermediate arrays small. Texts are never split."""
    data, offsets = texts_from_arrow(column)
    chunk_ids = offsets[:-1] // n_bytes + np.arange(len(column)) // CHUNK_ROWS
    for start, end in pairwise(
        [*np.flatnonzero(flag_run_starts(chunk_ids)), len(column)]
    ):
        yield TextBuffer(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )


def split_words(texts: TextBuffer, separators: str = string.whitespace) -> WordSpans:
    """Split texts into word spans on the given ASCII ``separators``."""
    word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(texts.data.tobytes().translate(word_byte_table), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Hashing of short ranges is vectorised, eight bytes per step."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    active = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_BYTES))
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[active] - offset
        blocks = (
            windows[starts[active] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ blocks)
        active = active[remaining > 8]
    long_spans = np.flatnonzero(lengths > _LONG_SPAN_BYTES)
    view = memoryview(data)
    ranges = zip(starts[long_spans].tolist(), ends[long_spans].tolist())
    hashes[long_spans] = np.array(
        [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in ranges], np.uint64
    )
    return hashes


def rolling_hashes(word_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield n and the polynomial hashes of all word n-grams, for n = 1, 2 and so on."""
    hashes = word_hashes
    for n in count(1):
        yield n, hashes
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[n:]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return sliding eight-byte windows as little-endian uint64 values, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def odd_multipliers(n: int, seed: int) -> np.ndarray:
    """Generate ``n`` odd multipliers, each defining a pseudorandom permutation of mixed hashes."""
    return (
        mix64(np.arange(1, n + 1, dtype=np.uint64) * GOLDEN_RATIO_64 + np.uint64(seed))
        | 1
    )


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flag the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group's values modulo 2^64. Empty groups sum to 0."""
    return np.diff(lengths_to_offsets(values.astype(np.int64, copy=False))[offsets])
