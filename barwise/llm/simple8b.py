"""Simple-8b word-aligned coding of token ids, coded and decoded for all blocks of an array at once.

A 64-bit word holds a 4-bit selector and 60 payload bits: as many ids as fit at the selector's width. Ids
are coded in blocks of 128, each starting on a word of its own, with the count of words per block kept
beside them, so blocks decode independently. Ids over 20 bits are escapes: their place is packed as 0 and
(place, id) is kept apart, so that one large id does not widen its neighbours.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3])
WIDTHS = 60 // COUNTS
ESCAPE_BITS = 20
_ROOM = BLOCK + int(COUNTS[0])
_BITS = np.repeat(np.arange(ESCAPE_BITS + 1, dtype=np.uint8), [1, *(1 << np.arange(ESCAPE_BITS))])


def encode(ids: np.ndarray) -> dict[str, bytes]:
    """Words, words per block, and escapes of ``ids`` (unsigned, 32 bits), as little-endian bytes."""
    ids = np.asarray(ids, np.uint32)
    large = np.flatnonzero(ids >> ESCAPE_BITS)
    escapes = np.stack([large.astype("<u4"), ids[large].astype("<u4")], 1)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, _ROOM), np.uint64)  # the room behind a block is never read as ids
    whole = np.zeros(blocks * BLOCK, np.uint32)
    whole[: len(ids)] = ids
    whole[large] = 0
    padded[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    widest = np.zeros((blocks, _ROOM), np.uint8)
    widest[:, :BLOCK] = _BITS[whole].reshape(blocks, BLOCK)
    selector = np.full((blocks, BLOCK), len(COUNTS) - 1, np.uint8)
    covered = 1  # ``widest`` has the most bits of any id among the next ``covered`` ones
    for s in range(len(COUNTS) - 1, -1, -1):
        while covered < COUNTS[s]:
            step = min(covered, COUNTS[s] - covered)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            covered += step
        selector[widest[:, :BLOCK] <= WIDTHS[s]] = s
    selector, flat = selector.reshape(-1), padded.reshape(-1)
    live, at, steps = np.arange(blocks), np.zeros(blocks, np.int64), []
    per_block = np.zeros(blocks, np.int64)
    while len(live):
        s = selector[live * BLOCK + at]
        steps.append((live, at, s))
        per_block[live] += 1
        at = at + COUNTS[s]
        live, at = live[at < BLOCK], at[at < BLOCK]
    first = np.cumsum(per_block) - per_block
    words = np.zeros(int(per_block.sum()), np.uint64)
    base, chosen = np.zeros(len(words), np.int64), np.zeros(len(words), np.uint8)
    for k, (block, place, s) in enumerate(steps):
        word = first[block] + k
        base[word], chosen[word] = block * _ROOM + place, s
    for k, (n, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(chosen == k)
        if len(own):
            start, value = base[own], np.full(len(own), k << 60, np.uint64)
            for j in range(n):
                value |= flat[start + j] << np.uint64(j * width)
            words[own] = value
    return {"words": words.astype("<u8").tobytes(), "block_words": per_block.astype("u1").tobytes(), "escapes": escapes.tobytes()}


def decode(words: bytes, block_words: bytes, escapes: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that ``encode`` was given."""
    coded = np.frombuffer(words, "<u8")
    per_block = np.frombuffer(block_words, "u1").astype(np.int64)
    s = (coded >> np.uint64(60)).astype(np.int64)
    held = COUNTS[s]
    upto = np.cumsum(held) - held
    first = np.cumsum(per_block) - per_block
    block = np.repeat(np.arange(len(per_block)), per_block)
    place = upto - upto[first][block] if len(coded) else upto  # of the word's first id in its block
    out = np.zeros(len(per_block) * _ROOM, np.uint32)
    base = block * _ROOM + place
    for k, (n, width) in enumerate(zip(COUNTS, WIDTHS)):
        own = np.flatnonzero(s == k)
        if len(own):
            start, value, mask = base[own], coded[own], np.uint64((1 << int(width)) - 1)
            for j in range(n):
                out[start + j] = (value >> np.uint64(j * width)) & mask
    ids = out.reshape(-1, _ROOM)[:, :BLOCK].reshape(-1)[:count].copy()
    large = np.frombuffer(escapes, "<u4").reshape(-1, 2)
    ids[large[:, 0]] = large[:, 1]
    return ids
