"""SuperMinHash signatures of hashed sets, bands over them, and parity sketches."""

from __future__ import annotations

import numpy as np

from facetspark.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(sets: list[np.ndarray], slots: int = 128) -> np.ndarray:
    """A row of ``slots`` SuperMinHash values for each set of distinct 64-bit hashes.

    Every element deals the ranks 0, 1, 2 ... to the slots in an order of its
    own (a seeded Fisher-Yates shuffle), and each slot keeps its smallest rank
    with a random fraction. As the ranks of one element all differ, the slots
    vary less than with independent hashes. Rank r+1 can't beat a slot that
    holds rank r, so a set leaves once all its slots are filled; that of a long
    text needs one or two ranks. An empty set gives all ones.
    """
    best = np.full((len(sets), slots), np.iinfo(np.uint64).max)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    order = None
    for rank in range(slots):
        if not len(elements):
            break
        draw = mix(elements + mix(np.full(1, rank, np.uint64)))
        pick = rank + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots - rank)).astype(np.int64)
        rows = np.arange(len(elements))
        slot = pick if order is None else order[rows, pick]
        np.minimum.at(best.reshape(-1), owner * slots + slot, (np.uint64(rank) << np.uint64(32)) | (draw >> np.uint64(32)))
        stay = ((best >> np.uint64(32)).max(axis=1) > rank)[owner]
        elements, owner, pick = elements[stay], owner[stay], pick[stay]
        order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1)) if order is None else order[stay]
        order[np.arange(len(elements)), pick] = order[:, rank]
    return best


def window_minima(elements: np.ndarray, size: int, slot: int) -> np.ndarray:
    """The MinHash value of each ``size`` neighbouring elements, for one slot; empty when there are fewer."""
    if len(elements) < size:
        return elements[:0]
    low, span = mix(elements ^ mix(np.full(1, slot + 1, np.uint64))), 1
    while 2 * span <= size:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    return np.minimum(low[: len(elements) - size + 1], low[size - span :])


def bands(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each run of ``rows`` slots, different for each band."""
    parts = signatures.reshape(len(signatures), -1, rows)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * _STEP + parts[:, :, k])
    return keys.view(np.int64)


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """1,024 bits that say for each of as many hash cells whether it holds an odd number of elements.

    The bits in which two sketches differ never outnumber the elements that
    only one of the sets has, so they rule pairs out without error.
    """
    cells = np.bincount((elements >> np.uint64(54)).astype(np.int64), minlength=1024)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)
