"""Dense numbers for byte n-grams."""

from __future__ import annotations

import numpy as np


def ranked(codes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and the place of each code among them."""
    if span > 1 << 24:
        return np.unique(codes, return_inverse=True)
    present = np.zeros(span, bool)
    present[codes] = True
    distinct = np.flatnonzero(present)
    place = np.zeros(span, np.int32)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[codes]


def gram_ids(data: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``order`` bytes, packed into longs, and the place of each position's run.

    Runs grow by one byte at a time, so every step numbers a small range of codes.
    """
    keys, ids = np.arange(256), data.astype(np.int64)
    for step in range(1, order):
        distinct, ids = ranked(ids[:-1] * 256 + data[step:], len(keys) * 256)
        keys = keys[distinct >> 8] << 8 | distinct & 255
    return keys, ids
