"""Words and word n-grams of Arrow text columns as NumPy arrays.

Texts are handled as the UTF-8 bytes that Arrow already holds, so splitting and
hashing a batch takes a fixed number of vector passes and no Python per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Keeps the first 0 to 8 bytes of a little-endian 64-bit value.
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_SPACE = np.zeros(256, np.uint8)
_SPACE[[0x20, *range(0x09, 0x0E)]] = 1
#: Every byte but a white-space one belongs to a word.
PLAIN = 1 - _SPACE
#: Letters, digits and bytes above ASCII form words; runs of other signs form words of their own.
SIGNS_APART = PLAIN * 2
SIGNS_APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
#: Letters, digits and bytes above ASCII form words; every other sign separates.
LETTERS = (SIGNS_APART == 1).astype(np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts, in order: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray

    def hashes(self, version: int = 0, fold: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each word; ``fold`` maps bytes first, two versions are independent."""
        data = np.append(self.data if fold is None else fold[self.data], np.zeros(8, np.uint8))
        eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the 8 bytes from each byte on
        size = self.end - self.start
        hashed = mixed(size.astype(np.uint64) + _SEEDS[version])
        at, rest, word = self.start, size, slice(None)
        while len(rest):
            part = eights[at] & _MASKS[np.minimum(rest, 8)]
            hashed[word] = mixed((hashed[word] ^ part) * _SEEDS[version])
            more = np.flatnonzero(rest > 8)
            word = more if isinstance(word, slice) else word[more]
            at, rest = at[more] + 8, rest[more] - 8
        return hashed

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


#: Maps ASCII capitals to small letters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about :data:`BLOCK_BYTES` of text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text begins; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split(texts: pa.Array, kinds: np.ndarray = PLAIN) -> Words:
    """Split texts into words: runs of bytes of one kind; kind 0 separates."""
    data, offsets = text_bytes(texts)
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    cuts = np.flatnonzero(change)
    solid = kind[cuts[:-1]] > 0
    start, end = cuts[:-1][solid], cuts[1:][solid]
    return Words(data, start, end, np.searchsorted(start, offsets))


def ngrams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words within one text, and the run's first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    for j in range(n):
        total = total * factor + hashes[j:j + count]
    text = words.text_of()
    inside = np.flatnonzero(text[:count] == text[n - 1:])
    return mixed(total[inside]), inside


class HashIndex:
    """Finds 64-bit keys in a fixed, sorted list: an open-addressing table searched for many keys at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(4, int(len(keys) * 2).bit_length())
        self.table = np.full(1 << self.bits, -1, np.int32)
        waiting, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(waiting):
            free = self.table[slot] < 0
            self.table[slot[free]] = waiting[free]
            lost = self.table[slot] != waiting
            waiting, slot = waiting[lost], (slot[lost] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the list, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        slot = self._slot(keys)
        found = self.table[slot]
        wrong = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & ((1 << self.bits) - 1)
            found[wrong] = self.table[slot[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.keys[found[wrong]] != keys[wrong])]
        return found
