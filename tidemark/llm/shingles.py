"""Word shingles of a text as sets of 64-bit hashes, computed with numpy.

Words are runs of characters other than ASCII white space; letters A-Z count
as lower case.  A shingle is five consecutive words; a text of one to four
words is a single shingle of all of them; a text without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**64, size=256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
_PLACES = _RNG.integers(0, 2**63, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""
    up = _powers(_ODD, 4096)
    down = _powers(_ODD_INVERSE, 4096)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(cls.up):
            cls.up, cls.down = _powers(_ODD, 2 * size), _powers(_ODD_INVERSE, 2 * size)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes with A-Z in lower case, and where its words start and end."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True]))))
    return data, edges[::2], edges[1::2]


def _prefix_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a polynomial over the codes, and the factors that shift its parts to the start."""
    up, down = _Powers.of(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return sums, down


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order.

    Each hash is a polynomial over the word's bytes, read off prefix sums over
    the whole text, so the cost is a few array operations per text.
    """
    data, starts, ends = _words(text)
    sums, down = _prefix_sums(_BYTE_CODES[data])
    return mix((sums[ends] - sums[starts]) * down[starts])


def prefix_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every beginning of every word, the word with its end last.

    Returns them in text order, with the hash of the beginning that is one
    byte shorter (0 for a first byte).
    """
    data, starts, ends = _words(text)
    end = np.uint64(0xA0761D6478BD642F)
    sums, down = _prefix_sums(np.append(np.where(_SPACE[data], end, _BYTE_CODES[data]), end))
    sizes = ends - starts + 1
    step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = np.repeat(starts, sizes)
    found = mix((sums[start + step + 1] - sums[start]) * down[start])
    before = np.where(step > 0, np.roll(found, 1), np.uint64(0))
    return found, before


def shingle_hashes(text: str | None) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes."""
    words = word_hashes(text)
    if len(words) < SHINGLE_WORDS:
        if not len(words):
            return words
        return mix((words * _PLACES[:len(words)]).sum(keepdims=True, dtype=np.uint64)
                   + np.uint64(len(words)))
    last = len(words) - SHINGLE_WORDS + 1
    total = words[:last] * _PLACES[0]
    for i in range(1, SHINGLE_WORDS):
        total += words[i:last + i] * _PLACES[i]
    return np.unique(mix(total))
