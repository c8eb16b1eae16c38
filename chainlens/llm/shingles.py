"""Word shingles of a text and their majority fingerprint."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42
BLOCK = 1 << 16


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or b"").lower().split()


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """XXH64 of each run of ``width`` words joined by spaces; shorter texts give one run."""
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(width, len(words))
    starts = np.concatenate(([0], ends[: len(words) - width] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())),
                       np.uint64, len(starts))


def bits_of(hashes: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each hash, lowest bit first."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8").reshape(bits.shape[:-1])


def majority(hashes: np.ndarray) -> int:
    """The number whose bits are set in over half of the hashes (none: zero)."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        counts += bits_of(hashes[at:at + BLOCK]).sum(axis=0, dtype=np.int64)
    return int(packed((2 * counts > len(hashes))[None, :])[0])
