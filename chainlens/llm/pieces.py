"""Cut the texts of a batch into pieces, all at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chainlens.llm.chat import Bytes

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def cut(texts: Bytes, keep: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.LargeStringArray]:
    """Pieces with A-Z in lower case, and the number of each text's first piece (and the end of the last).

    ``keep`` marks the bytes that pieces hold and ``starts`` those that begin
    one; a text's first byte always does.
    """
    starts[texts.starts[:-1][texts.lengths > 0]] = True
    starts &= keep
    data = LOWER[texts.data[keep]]
    ends = np.append(np.flatnonzero(starts[keep]), len(data))
    pieces = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data))
    return np.searchsorted(np.flatnonzero(starts), texts.starts), pieces
