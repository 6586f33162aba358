"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

An encoding is right exactly if its first token encodes to itself and every two neighbouring
tokens encode to themselves when taken alone.  It follows that each prefix of a piece has one
valid last token: the one that ends the prefix and suits the last token of what stands before
it.  Storing those last tokens encodes a piece of any length in linear time, lets text be
appended without starting over, and confines the work after an edit to what follows it.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.chunks import CHUNK, Cache
from sensorlake.llm.tables import text_or_empty

#: How byte-level vocabularies cut a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stands for the last token of an empty prefix.
NO_TOKEN = -1


class Prefixes:
    """A piece and, for every prefix of it, the prefix's last token."""

    def __init__(self, vocabulary: "Vocabulary", piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, "", [NO_TOKEN]
        self.append(piece)

    def append(self, more: bytes) -> None:
        done = len(self.piece)
        self.piece += more.decode("latin-1")  # one character for each byte
        last, suits = self.last, self.vocabulary.suits
        last += [None] * len(more)
        for end, (length, token) in self.vocabulary.ending.iter(self.piece, max(0, done + 1 - self.vocabulary.longest)):
            if last[end + 1] is None and suits[last[end + 1 - length], token]:
                last[end + 1] = token

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Exchange piece[start:end]; what stands before it is kept as it was encoded."""
        rest = self.piece[end:].encode("latin-1")
        self.piece = self.piece[:start]
        del self.last[start + 1:]
        self.append(new + rest)

    def tokens(self) -> list[int]:
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.texts[found[-1]])
        return found[::-1]


class ChunkCache(Cache):
    """A sentence mark after a letter is a piece of its own, so words are kept without it."""

    def __missing__(self, chunk: str) -> bytes:
        if chunk[-1] in ".,;:!?" and chunk[-2:-1].isalpha():
            return self[chunk[:-1]] + self[chunk[-1]]
        return super().__missing__(chunk)


class Vocabulary:
    """Token ids by rank: of all neighbouring pairs the one with the lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.texts = {rank: token for token, rank in ranks.items()} | {NO_TOKEN: b""}
        self.longest = max(map(len, ranks))
        self.pattern = regex.compile(pattern)
        self.ending = ahocorasick.Automaton()  # finds all tokens that end at each byte
        for token, rank in ranks.items():
            self.ending.add_word(token.decode("latin-1"), (len(token), rank))
        self.ending.make_automaton()
        self.edges = Cache(self._edge, limit=100_000)
        self.suits = Cache(self._suit, limit=200_000)
        self.packed = ChunkCache(self._encode_chunk, limit=500_000)
        #: Trained vocabularies list every token after its parts; others take the slower comparison.
        self.in_order = all(max(map(ranks.__getitem__, halves)) < rank for token, rank in ranks.items() if len(halves := self.merge(token, whole=False)) == 2)

    def merge(self, piece: bytes, whole: bool = True) -> list[bytes]:
        """The tokens of a short piece, by merging pair after pair; without ``whole``, down to two."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > (1 if whole else 2):
            rank, at = min((self.ranks.get(a + b, 1 << 32), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 32:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, key: tuple[int, int]) -> list[tuple[bytes, int, int]]:
        """What stands at a token's last (side 1) or first (side 0) byte while it is merged.

        Each part comes with the rank at which it appears and the rank at which it is merged on.
        """
        token, side = key
        part, until, edge = self.texts[token], 1 << 32, []
        while part:
            rank = self.ranks[part]
            edge.append((part, rank, until))
            halves = self.merge(part, whole=False)
            part, until = halves[-side] if len(halves) == 2 else b"", rank
        return edge

    def _suit(self, pair: tuple[int, int]) -> bool:
        """Whether two tokens side by side stay as they are.

        They do not if two parts at their border exist at the same time and merge before either
        is merged within its own token; of equal ranks the pair further left merges first.
        """
        before, token = pair
        if before == NO_TOKEN:
            return self.merge(self.texts[token]) == [self.texts[token]]
        if not self.in_order:
            return self.merge(self.texts[before] + self.texts[token]) == [self.texts[before], self.texts[token]]
        ranks = self.ranks
        for left, left_from, left_until in self.edges[before, 1]:
            for right, right_from, right_until in self.edges[token, 0]:
                rank = ranks.get(left + right)
                if rank is not None and rank < left_until and rank <= right_until and left_from < right_until and right_from < left_until:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(piece)
        return Prefixes(self, piece).tokens() if whole is None else [whole]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = [i for piece in self.pattern.findall(chunk) for i in self.encode_piece(piece.encode())]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(self.packed.of(CHUNK.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content; each Python worker reads it once."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token})


def read_ranks(path: str) -> bytes:
    """The content of a ``.tiktoken`` rank file (about a megabyte), to be sent along with tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_decode_column(ranks: bytes, text: Column) -> Column:
    """Struct (ids, decoded): packed token ids and the bytes that they decode to."""

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        words = vocabulary(ranks)
        ids = list(map(words.encode, texts.to_pylist()))
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(words.decode, ids), pa.binary())], ["ids", "decoded"])

    return both(text)


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) of every document, ids packed as little-endian 32-bit integers.

    ``decoded`` holds the bytes that the ids stand for.  A null text counts as empty and has no
    tokens.
    """
    encoded = docs.select("doc_id", encode_decode_column(read_ranks(rank_path), text_or_empty()).alias("made"))
    return encoded.select("doc_id", F.expr("octet_length(made.ids) div 4").alias("n_tokens"), "made.*")
