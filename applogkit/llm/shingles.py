"""Word and shingle hashes of many texts at once, as flat numpy arrays.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; A-Z count as a-z. A shingle is a run of consecutive words.
Hashes are 64 bits wide and depend on nothing but the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Texts are hashed in slices of about so many bytes, which bounds a worker's memory.
SLICE_BYTES = 4_000_000

_random = np.random.default_rng(20240607)
_ODD = _random.integers(1, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE = _random.integers(1, 2**63, size=256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null counts as empty) and the offsets where each begins."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges of about ``size`` bytes; a longer text is a range of its own."""
    _, offsets = flat_bytes(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
        yield begin, end
        begin = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the byte where each begins, and per text the index of its first word (one more at the end)."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    within = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    within[~inside] = 0
    powers = np.full(int(within.max()) + 1, _ODD[0], dtype=np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    return mix(np.add.reduceat(_BYTE[data] * powers[within], starts)), starts, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` words; with fewer words, of the whole sequence; none without words."""
    size = min(size, len(words))
    if size == 0:
        return words
    total = np.full(len(words) - size + 1, np.uint64(size), dtype=np.uint64)
    for k in range(size):
        total = total + words[k:len(words) - size + 1 + k] * _ODD[k + 1]
    return mix(total)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, its distinct shingle hashes in rising order."""
    for begin, end in slices(texts):
        data, offsets = flat_bytes(texts.slice(begin, end - begin))
        words, _, first = word_hashes(data, offsets)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(shingle_hashes(words[a:b]))
