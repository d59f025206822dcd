"""Word hashes and word n-grams of whole texts, computed in numpy over Arrow batches.

A word is a maximal run of bytes outside ``[\\x20\\x09-\\x0D]`` after lower-casing
A-Z. Each word is named by a 64-bit hash of its bytes, so jobs on words and
shingles move fixed-width numbers instead of strings. With ``n`` distinct words
or shingles the chance of any false match is about ``n**2 / 2**65``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; larger batches are cut so that memory stays bounded.
CHUNK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_GRAM_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_bytes = np.arange(256)
_lowered = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
_in_word = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_byte_codes = mix(_lowered.astype(np.uint64) + np.uint64(1))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the multiplier and of its inverse, grown on demand and kept by the worker."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            self.up, self.down = _powers(_MULTIPLIER, count), _powers(_INVERSE, count)
        return self.up, self.down


_table = _PowerTable()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary array and its n + 1 offsets into them; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    width = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``chunk_bytes`` of text each; a longer text gets a range of its own."""
    _, at = text_bytes(texts)
    start, rows = 0, len(at) - 1
    while start < rows:
        end = max(start + 1, int(np.searchsorted(at, at[start] + chunk_bytes, side="right")) - 1)
        yield start, end
        start = end


def word_hashes(texts: pa.Array, in_word: np.ndarray = _in_word) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of each text's words among them.

    ``in_word`` tells for each of the 256 bytes whether words may hold it.
    """
    data, at = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    solid = in_word[data]
    edge = np.empty(len(data) + 1, bool)
    edge[1:-1] = solid[1:] != solid[:-1]
    edge[0] = edge[-1] = True
    edge[at] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    kept = solid[starts]
    starts, ends = starts[kept], ends[kept]
    up, down = _table.get(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, at)


def grams(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and their n + 1 offsets.

    A text with fewer words, but at least one, gives its whole sequence as one.
    """
    counts = np.diff(at)
    out_counts = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    out_at = np.concatenate([[0], np.cumsum(out_counts)])
    if not len(words):
        return np.empty(0, np.uint64), out_at
    firsts = np.arange(out_at[-1]) + np.repeat(at[:-1] - out_at[:-1], out_counts)
    short = np.repeat(np.minimum(counts, size), out_counts)
    return run_hashes(words, firsts, size, short if (counts < size).any() else None), out_at


def run_hashes(words: np.ndarray, firsts: np.ndarray, size: int, lengths: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the runs of ``size`` words that begin at ``firsts``; of fewer words where ``lengths`` says so."""
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    hashes = np.zeros(len(firsts), np.uint64)
    for k in range(size):
        word = padded[firsts + k]
        if lengths is not None:
            word = np.where(k < lengths, word, np.uint64(0))
        hashes = (hashes + word) * _GRAM_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return mix(hashes)
