"""Vectorised 64-bit hashes of words and byte strings, for use inside Arrow tasks.

A string's hash is a polynomial over its bytes modulo 2**64, each byte first
replaced by a fixed random number.  Prefix sums give the hash of any substring in
constant time, so a batch of texts is hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Texts are hashed in pieces of about this many bytes, to bound memory.
PIECE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Polynomial:
    """Prefix hashes with one odd base and one table of byte values."""

    def __init__(self, seed: int):
        numbers = mix(np.arange(1, 258, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(seed))
        self.values, self.base = numbers[:256] | U64(1), int(numbers[256]) | 5
        self.powers = self.inverses = np.ones(1, U64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = 1 << max(n - 1, 1).bit_length()
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base, U64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, U64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        return sums

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair of positions."""
        return mix((sums[end] - sums[start]) * self.inverses[start] + (end - start).astype(U64))


WORDS = Polynomial(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts, end to end, and where each text begins and ends."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``size`` bytes: index of the first, bytes, offsets."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def token_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of each text, A-Z in lower case, and where each text's tokens begin.

    ``kinds`` maps a byte to a class; a token is a run of bytes of one class
    other than 0, and no token crosses from one text into the next.  A run of more
    than ``longest`` bytes gives a token for each of its characters.
    """
    kind = kinds[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    if longest:
        sizes = np.diff(cuts)
        edge[:-1] |= np.repeat(sizes > longest, sizes) & ((data & 0xC0) != 0x80)
        cuts = np.flatnonzero(edge)
    used = kind[cuts[:-1]] != 0
    start, end = cuts[:-1][used], cuts[1:][used]
    sums = WORDS.prefixes(LOWER[data])
    return WORDS.spans(sums, start, end), np.searchsorted(start, offsets)


#: Words are runs of anything but ASCII white space.
WORD_KINDS = (~SPACE).astype(np.uint8)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` words; of the whole sequence if it is shorter; none without words."""
    if not len(words):
        return words
    n = min(n, len(words))
    sums = np.full(len(words) - n + 1, n, U64)
    for i in range(n):
        sums = mix(sums + words[i:len(words) - n + 1 + i])
    return sums
