"""Byte-level BPE: texts to token ids and back, by a file of merge ranks.

A text is cut by the split pattern, and each piece is merged on its own: of all
neighbouring tokens whose union is in the vocabulary, the pair of lowest rank
merges first, the leftmost of equal ones. ``Encoder.merge`` finds that pair without
scanning the piece, so a piece of a million characters takes time in proportion
to its merges.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: A space before something else than white space always begins a new piece, so texts
#: can be cut there first and each part be looked up whole.
PART_BORDER = re.compile(r" (?=\S)")

#: Characters of texts that are encoded together.
AT_ONCE = 100_000
#: A blank before white space or the end, where a text isn't cut.
NO_BORDER = re.compile(r" (?!\S)")

#: Characters of distinct parts, and of distinct pieces, after which a worker forgets those not used since as many before.
REMEMBERED = 1_000_000

_BIT = tuple(1 << i for i in range(256))


class Recent:
    """Ids of what was met lately: used entries outlive the others when it fills up."""

    def __init__(self):
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.size = 0

    def unknown(self, keys: set[str]) -> set[str]:
        """Those of ``keys`` that have no ids yet; all others are in ``new`` afterwards."""
        if self.size > REMEMBERED:
            self.new, self.old, self.size = {}, self.new, 0
        missing = keys.difference(self.new)
        again = missing & self.old.keys()
        self.new.update((key, self.old[key]) for key in again)
        self.size += sum(map(len, missing))
        return missing - again


class Encoder:
    """Encodes and decodes with one vocabulary; keeps the ids of what it has met."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        #: Ranks of single bytes, and of pairs of them (-1: none).
        self.bytes = np.array([self.ranks.get(bytes([i]), -1) for i in range(256)], "i4")
        self.pairs = np.array([self.ranks.get(bytes([i, j]), -1) for i in range(256) for j in range(256)], "i4")
        self.words = [0] * (max(self.tokens, default=0) // 256 + 1)
        self.split = regex.compile(SPLIT_PATTERN).findall
        #: What follows a blank, by its text without the blank; and what the split pattern matches.
        self.parts, self.pieces = Recent(), Recent()

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece; all pieces go through one queue, in which none meets another.

        The queue of pairs to merge is a bucket of start positions for each rank,
        under a bitmap of two levels: a bit of ``words`` says that a rank has a
        bucket, a bit of ``top`` that a word has any bit set. One find-first-set
        on each level gives the lowest rank, however long the pieces. Its bucket is
        worked off from the left, unless a merge makes a pair of lower rank.
        """
        rank_of, words, bit = self.ranks.get, self.words, _BIT
        whole = b"".join(pieces)
        n = len(whole)
        codes = np.frombuffer(whole, "u1").astype("i4")
        ids = self.bytes[codes].tolist()
        # The token that starts at i ends at end[i]; before[i] is where the one left of it
        # starts, or -1 at the start of a piece.
        end, before = list(range(1, n + 1)), list(range(-1, n))
        borders = [0, *accumulate(map(len, pieces))]
        for border in borders:
            before[border] = -1
        ranks = np.full(n, -1, "i4")
        ranks[:-1] = self.pairs[codes[:-1] * 256 + codes[1:]]
        ranks[np.array(borders[1:], "i8") - 1] = -1
        # The rank of the pair that starts at i now; what a bucket holds beside it is stale.
        pair = ranks.tolist()
        order = np.argsort(ranks, kind="stable")
        order = order[np.count_nonzero(ranks < 0) :]
        filled, starts = np.unique(ranks[order], return_index=True)
        places = order.tolist()
        buckets = {rank: places[i:j] for rank, (i, j) in zip(filled.tolist(), pairwise([*starts.tolist(), len(places)]), strict=True)}
        top, fresh = 0, []
        for rank in buckets:
            words[rank >> 8] |= bit[rank & 255]
            top |= 1 << (rank >> 8)
        while top:
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = (word << 8) + (bits & -bits).bit_length() - 1
            words[word] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
            bucket = buckets.pop(rank)
            bucket.sort(reverse=True)
            lowest = rank
            while bucket and lowest == rank:
                i = bucket.pop()
                if pair[i] != rank:
                    continue
                ids[i] = rank
                gone, left = end[i], before[i]
                after = end[i] = end[gone]
                pair[gone] = pair[i] = -1
                # The new pairs to the right and left; most are in no vocabulary.
                if before[after] >= 0:
                    before[after] = i
                    made = rank_of(whole[i : end[after]])
                    if made is not None:
                        pair[i] = made
                        fresh.append((i, made))
                if left >= 0:
                    made = rank_of(whole[left:after])
                    if made is None:
                        pair[left] = -1
                    else:
                        pair[left] = made
                        fresh.append((left, made))
                while fresh:
                    at, made = fresh.pop()
                    if made in buckets:
                        buckets[made].append(at)
                    else:
                        buckets[made] = [at]
                        words[made >> 8] |= bit[made & 255]
                        top |= 1 << (made >> 8)
                    if made < lowest:
                        lowest = made
            if bucket:
                buckets[rank] = bucket
                words[word] |= bit[rank & 255]
                top |= 1 << word
        found = []
        for i, stop in pairwise(borders):
            piece = []
            while i < stop:
                piece.append(ids[i])
                i = end[i]
            found.append(piece)
        return found

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in texts:
            held.append(PART_BORDER.split(text) if NO_BORDER.search(text) else text.split(" "))
            size += len(text)
            if size >= AT_ONCE:
                yield from self._encode_parts(held)
                held, size = [], 0
        yield from self._encode_parts(held)

    def _encode_parts(self, texts: list[list[str]]) -> list[bytes]:
        firsts = [self.split(parts.pop(0)) for parts in texts]
        cut = {part: self.split(" " + part) for part in self.parts.unknown(set().union(*texts))}
        pieces = {piece: piece.encode() for piece in self.pieces.unknown(set().union(*firsts, *cut.values()))}
        known = self.pieces.new
        known.update((piece, _packed([self.ranks[x]])) for piece, x in pieces.items() if x in self.ranks)
        rest = [piece for piece in pieces if piece not in known]
        if rest:
            known.update(zip(rest, map(_packed, self.merge([pieces[piece] for piece in rest])), strict=True))
        of = known.__getitem__
        self.parts.new.update((part, b"".join(map(of, found))) for part, found in cut.items())
        of_part = self.parts.new.__getitem__
        return [b"".join([*map(of, first), *map(of_part, parts)]) for first, parts in zip(firsts, texts, strict=True)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    with open(path, "rb") as f:
        return Encoder(f.read())


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers.

    Null counts as the empty text, which has no ids. ``path`` is a rank file that
    every worker can open.
    """
    path = path or rank_file()

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # what the last batch needed
        return pa.array(_encoder(path).encode(x.as_py() or "" for x in texts), pa.binary())

    return ids(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The UTF-8 bytes that packed token ids stand for; null gives null."""
    path = path or rank_file()

    @F.arrow_udf("binary")
    def content(packed: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # what the last batch needed
        run = _encoder(path).decode
        return pa.array((run(x.as_py()) if x.is_valid else None for x in packed), pa.binary())

    return content(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
