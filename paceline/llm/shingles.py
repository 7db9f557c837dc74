"""Sets of word shingles as sorted 64-bit hashes, computed with numpy on raw bytes."""

from __future__ import annotations

import numpy as np

_MIX = np.random.default_rng(20240229)
# A random number for each byte, the same for both cases of a letter, and 0 for white space.
LETTER = _MIX.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits, so that hashes order sets like a random permutation."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(parts: list[np.ndarray]) -> np.ndarray:
    """Hash equally long arrays row by row; the order of the parts matters."""
    total = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        total = scramble(total * STEP + part)
    return total


def word_letters(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each word, given the bytes of all words in a row and the words' lengths."""
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    power = np.cumprod(np.full(lengths.max(), STEP))
    return np.add.reduceat(LETTER[letters] * power[place], first)


def word_hashes(data: bytes) -> np.ndarray:
    """One hash for each word of a UTF-8 text, case of A-Z ignored."""
    raw = np.frombuffer(data, np.uint8)
    space = IS_SPACE[raw]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    return word_letters(raw[~space], ends - starts)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    size = min(size, len(words))
    return np.unique(chain([words[i : len(words) - size + 1 + i] for i in range(size)]))
