"""Words of whole texts as numpy arrays over the UTF-8 bytes of Arrow batches.

A batch is worked through in small pieces, so memory depends on
the longest single text, not on the number of rows.  Separators are ASCII
bytes, hence no multi-byte character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 128 << 10
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: True for space, tab, line breaks, vertical tab and form feed.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: False for ASCII letters and digits and for all characters beyond ASCII.
NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: 0 small letter, 1 capital, 2 digit, 3 beyond ASCII, 4 white space, 5 everyday punctuation, 6 other symbol.
KINDS = np.select(
    [np.isin(np.arange(256), list(own)) for own in (range(97, 123), range(65, 91), range(48, 58), range(128, 256), [32, *range(9, 14)], b".,;:?'\"-()")],
    range(6),
    6,
).astype(np.int64)


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive rows; null counts as empty.

    Row ``i`` of a piece is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    array = column.fill_null("").cast(pa.large_binary())
    if not len(array):
        return
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(array):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, bounds) of the words; row ``i`` has words ``bounds[i]`` up to ``bounds[i + 1]``."""
    inside = ~separator[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], closes[last] = inside[first], inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of byte spans, from prefix sums of a polynomial modulo 2**64."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.codes = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _prepare(self, length: int) -> None:
        if len(self.powers) < length:
            length = max(length, 2 * len(self.powers))
            steps = np.full(length, self.BASE, np.uint64)
            steps[0] = 1
            self.powers = np.cumprod(steps)
            steps[1:] = pow(self.BASE, -1, 2**64)
            self.inverses = np.cumprod(steps)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums; pass them to :meth:`between`."""
        self._prepare(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=total[1:])
        return total

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ordered spans that don't overlap."""
        return self.prefixes(data, starts, ends, ())[0]

    def prefixes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
        """Hashes of whole spans, then one row for the first so many bytes of each;
        works through ``PIECE_BYTES`` at a time."""
        out = np.empty((1 + len(lengths), len(starts)), np.uint64)
        i = 0
        while i < len(starts):
            base = starts[i]
            j = max(i + 1, int(np.searchsorted(ends, base + PIECE_BYTES, "right")))
            sums, first, last = self.sums(data[base : ends[j - 1]]), starts[i:j] - base, ends[i:j] - base
            out[0, i:j] = self.between(sums, first, last)
            for row, length in enumerate(lengths, 1):
                out[row, i:j] = self.between(sums, first, np.minimum(first + length, last))
            i = j
        return out
