"""Word shingles of texts as sets of 64-bit tokens, and buckets in which similar sets meet.

Words are what stands between ASCII white space, with A-Z in lower case. A text with
fewer words than a shingle has gives one token for all of them, one without words none.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import xxhash

#: Words whose hash a worker remembers.
REMEMBERED = 200_000
MINIMA = 128
BANDS = 64
PARITIES = 512
#: Tokens handled at once.
CHUNK = 8192

_ODD = np.random.default_rng(20).integers(1 << 62, 1 << 63, 256, "u8") * 2 + 1


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = found
        return found


_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def tokens(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words, sorted."""
    words = (text or "").encode().lower().split()  # bytes: only ASCII counts as white space or upper case
    if not words:
        return np.empty(0, "u8")
    hashed = np.fromiter(map(_hashes.__getitem__, words), "u8", len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    joined = hashed[:count].copy()
    for k in range(1, width):
        joined = _mixed(joined) + hashed[k : k + count]
    return np.unique(_mixed(joined))


@lru_cache
def _bands(percent: int) -> np.ndarray:
    """For each band, the minima whose agreement puts two sets in one bucket."""
    size = max(1, math.floor(math.log(0.32) / math.log(percent / 100 - 1e-9)))
    draw = np.random.default_rng(percent)
    return np.array([draw.choice(MINIMA, min(size, MINIMA), replace=False) for _ in range(BANDS)])


def buckets(found: np.ndarray, percent: int) -> np.ndarray:
    """``BANDS`` bucket numbers of a set.

    Two sets whose Jaccard similarity is ``percent`` miss each other in all of them
    with a chance below one in a million, more similar ones by far less.
    """
    if not len(found):
        return np.empty(0, "i8")
    least = np.full(MINIMA, np.iinfo("u8").max, "u8")
    for i in range(0, len(found), CHUNK):
        part = found[i : i + CHUNK]
        np.minimum(least, np.multiply.outer(_ODD[:MINIMA], part).min(1), out=least)
    chosen = least[_bands(percent)]
    total = np.arange(BANDS, dtype="u8")
    for k in range(chosen.shape[1]):
        total = _mixed(total) + chosen[:, k]
    return _mixed(total).view("i8")


def parities(found: np.ndarray) -> np.ndarray:
    """``PARITIES`` bits, each telling whether an odd number of the tokens fell on it.

    Two sets differ in at least as many tokens as these bits differ.
    """
    odd = np.bincount((found % np.uint64(PARITIES)).astype("i8"), minlength=PARITIES) & 1
    return np.packbits(odd.astype("u1")).view("i8")
