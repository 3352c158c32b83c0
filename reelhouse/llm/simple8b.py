"""Simple-8b: whole numbers packed into 64-bit words.

The top four bits of a word select how many numbers share the other sixty:

    selector   0   1   2   3   4   5  6  7  8  9 10 11 12 13
    numbers   60  30  20  15  12  10  8  7  6  5  4  3  2  1
    bits each  1   2   3   4   5   6  7  8 10 12 15 20 30 60

Selector 15 is the escape for numbers of more than sixty bits: it carries the
top four bits of the single number in the next word. Numbers are coded in
blocks of BLOCK; a block starts a new word, so blocks decode independently and
many at a time.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 0], np.int64)
ESCAPE = 15
BLOCK = 1024


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, offsets): offsets[i] is the first word of block i; a last entry closes the final block."""
    n = len(values)
    blocks = -(-n // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    # Zeros behind each block let its last word stay partly filled.
    grid = np.zeros((blocks, BLOCK + 60), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[:n] = values
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    width = np.frexp(grid.astype(np.float64))[1].astype(np.int8)
    best = np.full(grid.shape, 13, np.int8)
    widest = width[:, :BLOCK].copy()  # over the next numbers, one more at a time
    for count in range(2, 61):
        np.maximum(widest, width[:, count - 1:BLOCK + count - 1], out=widest)
        if count in COUNTS:
            fits = widest <= 60 // count
            if not fits.any():
                break
            best[:, :BLOCK][fits] = int(np.flatnonzero(COUNTS == count)[0])
    # All blocks advance together, one word a step.
    starts = np.zeros(grid.shape, bool)
    at, row = np.zeros(blocks, np.int64), np.arange(blocks)
    length = np.full(blocks, BLOCK)
    length[-1] = n - (blocks - 1) * BLOCK
    while len(row):
        starts[row, at] = True
        at = at + COUNTS[best[row, at]]
        going = at < length[row]
        row, at = row[going], at[going]
    flat = np.flatnonzero(starts)
    chosen, cells = best.reshape(-1)[flat], grid.reshape(-1)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen):
        which = np.flatnonzero(chosen == selector)
        count, bits = int(COUNTS[selector]), 60 // int(COUNTS[selector])
        for j in range(count):
            part = cells[flat[which] + j]
            if bits == 60:
                part = part & np.uint64((1 << 60) - 1)
            words[which] |= part << np.uint64(j * bits)
    per_block = starts.sum(axis=1)
    high = cells[flat] >> np.uint64(60)
    escaped = np.flatnonzero((chosen == 13) & (high > 0))
    if len(escaped):
        words = np.insert(words, escaped, (np.uint64(ESCAPE) << np.uint64(60)) | high[escaped])
        per_block = per_block + np.bincount(flat[escaped] // grid.shape[1], minlength=blocks)
    return words, np.concatenate([[0], np.cumsum(per_block)])


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers of the blocks that ``offsets`` delimits."""
    blocks = len(offsets) - 1
    if not blocks:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(blocks), np.diff(offsets))
    target = before - before[offsets[:-1]][block] + block * (BLOCK + 60)
    out = np.zeros(blocks * (BLOCK + 60), np.uint64)
    for s in np.unique(selector):
        if s == ESCAPE:
            continue
        which = np.flatnonzero(selector == s)
        count, bits = int(COUNTS[s]), 60 // int(COUNTS[s])
        mask, part, to = np.uint64((1 << bits) - 1), words[which], target[which]
        for j in range(count):
            out[to + j] = (part >> np.uint64(j * bits)) & mask
    escapes = np.flatnonzero(selector == ESCAPE)
    out[target[escapes]] |= words[escapes] << np.uint64(60)
    return out.reshape(blocks, BLOCK + 60)[:, :BLOCK].reshape(-1)[:n]
