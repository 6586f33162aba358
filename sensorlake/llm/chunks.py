"""Cutting texts into small pieces that tokenizers treat independently, with bounded caches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import xxhash

#: Unicode's white space characters.
SPACE = r"\t-\r \x85\xa0  -     　"

#: A run of other characters with the one blank before it, or white space up to that blank.  The
#: split pattern of byte-level vocabularies never matches across these borders.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class Cache(dict):
    """Results by piece, worked out when first asked for.

    Holds up to ``limit`` results in two generations: when the younger one is full, the older
    one is forgotten, except for what has been asked for since.  Long pieces are not kept.
    """

    def __init__(self, compute: Callable, limit: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.compute, self.half, self.longest, self.older = compute, limit // 2, longest, {}

    def __missing__(self, piece):
        value = self.older.get(piece)
        if value is None:
            value = self.compute(piece)
        if len(piece) <= self.longest:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[piece] = value
        return value

    def of(self, pieces: Iterable) -> Iterable:
        return map(self.__getitem__, pieces)


#: Bytes of a text that are cut into words at a time.
SLICE = 1 << 22
BLANK = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, shingle_words: int, seed: int) -> Iterator[np.ndarray]:
    """XXH64 hashes of a text's word shingles in order, slice by slice, ASCII letters lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words, at, short = [], 0, True
    while at < len(text):
        blank = BLANK.search(text, at + SLICE)
        end = blank.start() if blank else len(text)
        words = words[max(0, len(words) - shingle_words + 1):] + text[at:end].lower().split()
        if len(words) >= shingle_words:
            short = False
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            yield np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(words) - shingle_words + 1)
        at = end
    if short and words:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), seed)], np.uint64)
