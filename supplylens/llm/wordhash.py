"""Hashes of the words of a text and of runs of words, computed over its bytes with NumPy.

A word is a run of letters and digits, in lower case; white space, punctuation and symbols
separate words. In scripts written without spaces each character is a word. Equal words have equal hashes in every process and on every machine.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np

_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

#: Thai and Lao, Burmese, Khmer, Japanese and Chinese characters, first and last.
_UNSPACED = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF),
]
_SEPARATOR, _ALONE = 1, 2

#: Texts are hashed together up to about this size, which fits a processor's cache.
CHUNK_BYTES = 1 << 17

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


class Powers:
    """Powers of an odd number modulo 2**64, extended when a longer text needs more."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.values = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, 2 * len(self.values)), self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


POWERS, INVERSES = Powers(BASE), Powers(INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[j] * BASE**j over j < i, for i from 0 to len(values)."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * POWERS.upto(len(values)), out=sums[1:])
    return sums


def hash_chunks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of many texts, some texts at a time: (hashes, where each text's words end)."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").lower().encode("utf-8", "replace"))
        size += len(chunk[-1]) + 1
        if size >= CHUNK_BYTES:
            yield _hashed(chunk)
            chunk, size = [], 0
    if chunk:
        yield _hashed(chunk)


@functools.cache
def _kinds() -> np.ndarray:
    """For each non-ASCII character whether it separates words, is one alone, or neither (0)."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for first, last in _UNSPACED:
        kinds[first : last + 1] = _ALONE
    categories = ((c, unicodedata.category(chr(c))) for c in range(0x80, 0x20000))
    kinds[[c for c, category in categories if category[0] in "PSZ" or category == "Cc"]] = _SEPARATOR
    kinds[0x200B] = _SEPARATOR  # the zero-width space
    return kinds


def _word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in UTF-8 bytes that begin and end with a separator."""
    inside = _IS_WORD[data]
    lead = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    codes = data[lead].astype(np.int64) & (0x7F >> sizes)
    for k in range(1, 4):
        more = sizes > k
        codes[more] = codes[more] << 6 | data[lead[more] + k] & 0x3F
    kinds = _kinds()[codes]
    for k in range(4):
        inside[lead[(kinds == _SEPARATOR) & (sizes > k)] + k] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    alone = kinds == _ALONE
    if alone.any():
        cuts = np.unique(np.concatenate([lead[alone], lead[alone] + sizes[alone]]))
        cuts = cuts[inside[cuts] & inside[cuts - 1]]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends


def _hashed(chunk: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join([b"", *chunk, b""]), dtype=np.uint8)
    starts, ends = _word_edges(data)
    sums = prefix_sums(_BYTE_CODES[data])
    hashes = mix((sums[ends] - sums[starts]) * INVERSES.upto(len(data))[starts])
    return hashes, np.searchsorted(starts, np.cumsum([len(x) + 1 for x in chunk]))


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order. Null and empty texts have none."""
    for hashes, ends in hash_chunks(texts):
        start = 0
        for end in ends:
            yield hashes[start:end]
            start = end


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of so many consecutive words, in order; empty if there are fewer words."""
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for k in range(length):
        total = total * BASE + words[k : k + len(total)]
    return mix(total)
