"""Hashes of word runs, computed for many texts at once.

Texts are lower-cased and split at white space. Each word gets a hash of its
bytes and their places in it, and a run of words the weighted sum of its words'
hashes. All tables have a fixed size, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


#: Odd weights of the places in a word. Longer words use them again, shifted by the round.
PLACES = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(texts: Sequence[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, counts): the hashes of every run of ``words`` words in text order, and how many each text has.

    A text with fewer words has one run, all of its words; a text without words has none.
    """
    plain = [" ".join((t or "").lower().split()) for t in texts]
    data = np.frombuffer(("\n".join(plain) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero((data == 32) | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, ends + 1 - starts)
    weight = PLACES[place & 4095]
    if place.max() > 4095:
        weight = weight + (place >> 12).astype(np.uint64) * np.uint64(2)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weight, dtype=np.uint64)])
    word = mix(sums[ends] - sums[starts])
    last = np.flatnonzero(data[ends] == 10)  # each text's last word
    first = np.concatenate([[0], last[:-1] + 1])
    n_words = np.where(ends[last] == starts[first], 0, last - first + 1)
    counts = np.where(n_words > 0, np.maximum(1, n_words - words + 1), 0)
    at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    behind = np.repeat(last, counts) + 1
    total = np.zeros(len(at), np.uint64)
    for j in range(words):
        inside = at + j < behind
        total += np.where(inside, word[np.where(inside, at + j, 0)] * PLACES[j % 4096], np.uint64(0))
    return mix(total), counts
