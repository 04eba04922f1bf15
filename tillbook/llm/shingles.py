"""Compute the set of word shingles in a text.

Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle
width produces a single shingle of all its words, and a text with no words produces none.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles for exact comparison."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes in ascending order."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return word_hashes
    width = min(width, len(words))
    hashes = word_hashes[: len(words) - width + 1].copy()
    for start in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[start : start + len(hashes)]
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
