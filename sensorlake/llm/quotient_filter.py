"""Counting quotient filters over 64-bit fingerprints, as bytes that tasks can exchange.

A fingerprint splits into a quotient (its high bits, the home slot) and a remainder (stored in
the slot).  Remainders of one quotient form a run in sorted order; a run that finds its home
taken starts at the next free slot.  One bit per quotient says whether it has a run, one bit
per slot whether a run ends there, so every fingerprint can be read back.  Filters hold their
fingerprints in sorted order and therefore merge without loss, whatever their sizes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np

HEADER = struct.Struct("<BBII")  # prefix bits, quotient bits, slots, counters


def pack(prints: np.ndarray, counts: np.ndarray, prefix_bits: int) -> bytes:
    """A filter of sorted distinct fingerprints that share their first ``prefix_bits`` bits."""
    n = len(prints)
    quotient_bits = min(max(1, int(n / 0.75).bit_length()), 63 - prefix_bits)
    low = np.uint64(64 - prefix_bits - quotient_bits)
    quotients = ((prints >> low) & np.uint64((1 << quotient_bits) - 1)).astype(np.int64)
    index = np.arange(n)
    slots = index + np.maximum.accumulate(quotients - index)
    remainders = np.zeros(slots[-1] + 1, np.uint64)
    remainders[slots] = prints & np.uint64((1 << int(low)) - 1)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    run_ends = np.zeros(len(remainders), bool)
    run_ends[slots[np.append(quotients[1:] != quotients[:-1], True)]] = True
    many = np.flatnonzero(counts > 1)
    prefix = (int(prints[0]) >> (64 - prefix_bits)) if prefix_bits else 0
    return b"".join((
        HEADER.pack(prefix_bits, quotient_bits, len(remainders), len(many)),
        struct.pack("<Q", prefix),
        np.packbits(occupied).tobytes(), np.packbits(run_ends).tobytes(), remainders.tobytes(),
        many.astype(np.uint32).tobytes(), counts[many].astype(np.uint64).tobytes(),
    ))


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    prefix_bits, quotient_bits, n_slots, n_many = HEADER.unpack_from(data)
    (prefix,) = struct.unpack_from("<Q", data, HEADER.size)
    at = HEADER.size + 8

    def take(n: int, kind) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, n, at)
        at += values.nbytes
        return values

    n_quotients = 1 << quotient_bits
    occupied = np.flatnonzero(np.unpackbits(take((n_quotients + 7) // 8, np.uint8), count=n_quotients))
    ends = np.flatnonzero(np.unpackbits(take((n_slots + 7) // 8, np.uint8), count=n_slots))
    remainders = take(n_slots, np.uint64)
    starts = np.maximum(occupied, np.append(-1, ends[:-1]) + 1)
    lengths = ends - starts + 1
    firsts = np.cumsum(lengths) - lengths
    slots = np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)
    low = 64 - prefix_bits - quotient_bits
    high = (np.repeat(occupied, lengths).astype(np.uint64) << np.uint64(low)) | np.uint64((prefix << (64 - prefix_bits)) if prefix_bits else 0)
    counts = np.ones(len(slots), np.uint64)
    many = take(n_many, np.uint32)
    counts[many] = take(n_many, np.uint64)
    return high | remainders[slots], counts


def build(prints: np.ndarray, prefix_bits: int) -> list[tuple[int, bytes]]:
    """Filters of a batch of fingerprints, one for each prefix that occurs: (prefix, filter)."""
    distinct, counts = np.unique(prints, return_counts=True)
    if not len(distinct):
        return []
    prefixes = (distinct >> np.uint64(64 - prefix_bits)).astype(np.int64) if prefix_bits else np.zeros(len(distinct), np.int64)
    cuts = np.flatnonzero(np.diff(prefixes)) + 1
    return [(int(prefixes[a]), pack(distinct[a:b], counts[a:b], prefix_bits)) for a, b in zip([0, *cuts], [*cuts, len(distinct)])]


def merge(filters: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints of several filters with their summed counts."""
    parts = [unpack(data) for data in filters]
    prints, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(prints, kind="stable")  # merges runs that are sorted already
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    return prints[first], np.add.reduceat(counts, first)
