"""Suffix arrays of byte blocks by the difference-cover algorithm, on numpy arrays."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` in order.

    Symbols are whole numbers above 0; they and the length are below 2^31.  Suffixes that start at two
    of every three positions are named by their first three symbols, and the
    names are sorted by recursion until all differ.  Their order then places
    the remaining suffixes.
    """
    n = len(symbols)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    s = np.zeros(n + 5, np.int64)
    s[:n] = symbols
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    width = int(s.max(initial=n + 5)).bit_length()
    pairs = s[:-1] << width | s[1:]
    if 3 * width > 63:  # a pair and a third number don't fit in 64 bits, but the pair's place among all pairs does
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[sampled] << width | s[sampled + 2]
    order = np.argsort(triples, kind="stable")
    fresh = np.r_[True, np.diff(triples[order]) != 0]
    names = np.empty(len(sampled), np.int64)
    names[order] = np.cumsum(fresh)
    if not fresh.all():
        order = suffix_array(names)
    sorted_sample = sampled[order]
    rank = np.zeros(n + 5, np.int64)
    rank[sorted_sample] = np.arange(1, len(sampled) + 1)

    def by_one(at: np.ndarray) -> np.ndarray:
        return s[at] << width | rank[at + 1]

    def by_two(at: np.ndarray) -> np.ndarray:
        return pairs[at] << width | rank[at + 2]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one(rest), kind="stable")]
    sorted_sample = sorted_sample[sorted_sample < n]
    of_ones, of_twos = sorted_sample[sorted_sample % 3 == 1], sorted_sample[sorted_sample % 3 == 2]
    before = np.searchsorted(by_one(of_ones), by_one(rest)) + np.searchsorted(by_two(of_twos), by_two(rest))
    merged = np.empty(n, np.int64)
    places = before + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[places] = True
    merged[places] = rest
    merged[~taken] = sorted_sample
    return merged


def repeated_starts(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` begin a string of ``length`` bytes that also begins at another of them.

    Equal strings are neighbours in the suffix array, so each start is
    compared with the next one only.  ``length`` is a multiple of 8.
    """
    text = np.frombuffer(data, np.uint8)
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_array(text.astype(np.int64) + 1)
    order = order[wanted[order]]
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eights = np.zeros(len(text), np.uint64)
    for k in range(8):
        eights |= padded[k:len(text) + k].astype(np.uint64) << np.uint64(8 * k)
    pairs = np.arange(len(order) - 1)
    for k in range(0, length, 8):
        pairs = pairs[eights[order[pairs] + k] == eights[order[pairs + 1] + k]]
    repeated = np.zeros(len(text), bool)
    repeated[order[pairs]] = True
    repeated[order[pairs + 1]] = True
    return repeated[starts]
