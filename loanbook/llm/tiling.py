"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), over arrays of word hashes."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from loanbook.llm.arrays import HASH_BASE, sizes_to_offsets

_INVERSE_HASH_BASE = np.uint64(pow(int(HASH_BASE), -1, 2**64))


class Tile(NamedTuple):
    """A match of `length` words, starting at `text_start` in the text and `pattern_start` in the pattern."""

    text_start: int
    pattern_start: int
    length: int


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest unmarked match as a tile, until no match of at least `min_match` words remains.

    Ties are broken by earliest position in the pattern, then in the text. Each pass halves the search
    length, so long matches are marked before shorter ones are considered.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool)
    tiles = []
    search_length = max(min(len(pattern), len(text)), min_match)
    while True:
        heap = list(
            _find_maximal_matches(
                pattern, pattern_unmarked, text, text_unmarked, search_length
            )
        )
        heapq.heapify(heap)
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            pattern_span = slice(p, p - neg_length)
            text_span = slice(t, t - neg_length)
            unmarked = pattern_unmarked[pattern_span] & text_unmarked[text_span]
            if unmarked.all():
                pattern_unmarked[pattern_span] = text_unmarked[text_span] = False
                tiles.append(Tile(t, p, -neg_length))
            elif unmarked.any():
                # The match partly overlaps earlier tiles, so requeue its unmarked segments.
                for start, stop in (
                    np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
                    .reshape(-1, 2)
                    .tolist()
                ):
                    if stop - start >= search_length:
                        heapq.heappush(heap, (start - stop, p + start, t + start))
        if search_length == min_match or not pattern_unmarked.any():
            return sorted(tiles)
        search_length = max(search_length // 2, min_match)


def _hash_unmarked_windows(
    words: np.ndarray, unmarked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and Karp-Rabin hash of every window of `length` unmarked words, using a prefix sum."""
    cumulative_unmarked = sizes_to_offsets(unmarked)
    starts = np.flatnonzero(
        cumulative_unmarked[length:] - cumulative_unmarked[:-length] == length
    )
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * np.cumprod(np.full(len(words), HASH_BASE)), out=prefix_sums[1:])
    return (
        starts,
        (prefix_sums[starts + length] - prefix_sums[starts])
        * np.cumprod(np.full(len(words), _INVERSE_HASH_BASE))[starts],
    )


def _find_maximal_matches(
    pattern: np.ndarray,
    pattern_unmarked: np.ndarray,
    text: np.ndarray,
    text_unmarked: np.ndarray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for each maximal unmarked match of at least `search_length` words."""
    pattern_starts, pattern_hashes = _hash_unmarked_windows(
        pattern, pattern_unmarked, search_length
    )
    starts_by_hash = defaultdict(list)
    for p, window_hash in zip(
        pattern_starts.tolist(), pattern_hashes.tolist(), strict=True
    ):
        starts_by_hash[window_hash].append(p)
    text_starts, text_hashes = _hash_unmarked_windows(
        text, text_unmarked, search_length
    )
    for t, window_hash in zip(text_starts.tolist(), text_hashes.tolist(), strict=True):
        for p in starts_by_hash.get(window_hash, ()):
            if (
                p
                and t
                and pattern_unmarked[p - 1]
                and text_unmarked[t - 1]
                and pattern[p - 1] == text[t - 1]
            ):
                continue
            max_length = min(len(pattern) - p, len(text) - t)
            pattern_span = slice(p, p + max_length)
            text_span = slice(t, t + max_length)
            is_match = (
                (pattern[pattern_span] == text[text_span])
                & pattern_unmarked[pattern_span]
                & text_unmarked[text_span]
            )
            length = max_length if is_match.all() else int(is_match.argmin())
            if length >= search_length:
                yield -length, p, t
