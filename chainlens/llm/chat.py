"""Format conversations as training text with a loss mask, and read them back."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Control strings around a turn's role and text.  All begin with ``<|``.
TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>\n"
ESCAPE = ord("\\")
LEARNED_ROLE = b"assistant"
BATCH_BYTES = 1 << 26
CONTROL = re.compile(r"\\.|<\|(?:turn\|>|text\|>|end\|>\n)", re.S)
FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: long, stop: long>>"


class Bytes:
    """Byte strings laid end to end, with the place at which each begins."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data, self.starts = data, starts
        self.lengths = np.diff(starts)

    @classmethod
    def of(cls, column: pa.Array) -> Bytes:
        column = column.cast(pa.large_binary()).fill_null(b"")
        starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
        return cls(data, starts - starts[0])


def escaped(source: Bytes) -> Bytes:
    """A backslash before each backslash and each ``<|``, so no text holds a control string."""
    data = source.data
    opens = np.zeros(len(data), bool)
    opens[:-1] = (data[:-1] == ord("<")) & (data[1:] == ord("|"))
    last = source.starts[1:][source.lengths > 0] - 1
    opens[last] = False
    marked = opens | (data == ESCAPE)
    shift = np.concatenate(([0], np.cumsum(marked)))
    out = np.full(len(data) + shift[-1], ESCAPE, np.uint8)
    out[np.arange(len(data)) + shift[1:]] = data
    return Bytes(out, source.starts + shift[source.starts])


def scatter(target: np.ndarray, places: np.ndarray, source: Bytes) -> None:
    """Copy each of the source's strings to its place in the target."""
    target[np.repeat(places - source.starts[:-1], source.lengths) + np.arange(len(source.data))] = source.data


def assemble(rows: pa.Table) -> pa.Table:
    """Formatted text of whole conversations whose turns lie in order."""
    ids = rows["conv_id"].to_numpy()
    first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    role, text = (escaped(Bytes.of(rows[c].combine_chunks())) for c in ("role", "text"))
    sizes = role.lengths + text.lengths + len(TURN) + len(TEXT) + len(END)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(starts[-1], np.uint8)
    at = starts[:-1]
    for mark, places in ((TURN, at), (TEXT, at + len(TURN) + role.lengths), (END, starts[1:] - len(END))):
        out[places[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    scatter(out, at + len(TURN), role)
    begins = at + len(TURN) + role.lengths + len(TEXT)
    scatter(out, begins, text)
    offsets = np.append(starts[first], starts[-1])
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out))
    learned = np.array([r == LEARNED_ROLE for r in rows["role"].cast(pa.binary()).to_pylist()], bool)
    owner = np.searchsorted(first, np.flatnonzero(learned), side="right") - 1
    spans = pa.StructArray.from_arrays(
        [begins[learned] - offsets[owner], (begins + text.lengths)[learned] - offsets[owner]], ["start", "stop"])
    counts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(first))))).astype(np.int32)
    return pa.table({"conv_id": ids[first], "formatted": formatted.cast(pa.string()),
                     "loss_spans": pa.ListArray.from_arrays(counts, spans)})


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of complete conversations with about ``BATCH_BYTES`` each."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.nbytes < BATCH_BYTES or not len(held):
            continue
        ids = held["conv_id"].to_numpy()
        begins = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
        if begins[-1]:
            yield held.slice(0, begins[-1])
            held = held.slice(begins[-1])
    if held is not None and len(held):
        yield held


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans``: one training text per conversation.

    ``turns`` has ``conv_id, turn, role, text``; rows are taken by turn, equal
    turns by role and text, and null roles and texts are empty.  Backslashes
    and ``<|`` inside them are escaped, so ``read_back`` recovers every turn.
    ``loss_spans`` gives the byte ranges of the assistants' texts.

    The bytes of a batch are assembled at once: lengths and running offsets
    say where each piece goes, and index arrays copy headers and texts into
    one buffer.  A conversation has to fit in one string, so its turns meet in
    one task; conversations spread over all tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole(batches):
            yield from assemble(table).to_batches()

    return (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, FORMATTED))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns, parts, at = [], [], 0
    for found in CONTROL.finditer(formatted):
        if found[0][0] == "\\":
            continue
        if found[0] != TURN.decode():
            parts.append(unescape(formatted[at:found.start()]))
        if found[0] == END.decode():
            turns.append(tuple(parts))
            parts = []
        at = found.end()
    return turns


def learned_texts(formatted: str, spans: list[dict]) -> list[str]:
    """The texts under the loss mask, as they were before formatting."""
    data = formatted.encode()
    return [unescape(data[s["start"]:s["stop"]].decode()) for s in spans]


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, formatted_chars``, recovered from the formatted text alone."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield pd.DataFrame({
                "conv_id": f["conv_id"], "formatted_chars": f["formatted"].map(len),
                "turns": [[{"role": r, "text": t} for r, t in read_turns(x)] for x in f["formatted"]],
                "learned": [learned_texts(x, s) for x, s in zip(f["formatted"], f["loss_spans"])]})

    return formatted.mapInPandas(run, "conv_id long, turns array<struct<role: string, text: string>>, "
                                      "learned array<string>, formatted_chars long")
