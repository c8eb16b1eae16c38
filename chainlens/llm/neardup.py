"""SimHash near-duplicates: a grid join on per-segment bit counts, then exact distances."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from chainlens.operators.components import connected_components
from chainlens.llm.shingles import majority, shingle_hashes, words_of

SEGMENTS, SEGMENT_BITS = 16, 4
LOW_BITS = 0x1111111111111111
#: Fingerprints at most this far apart have a fingerprint within one bit of both.
MOST_BITS = 2


def fingerprint(text: Column, width: int) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([majority(shingle_hashes(words_of(t), width)) for t in texts], np.uint64).view(np.int64))

    return of(text.cast("binary"))


def segment_counts(value: Column) -> Column:
    """Set bits of each 4-bit segment, held in the same four bits."""
    parts = [F.shiftrightunsigned(value, i).bitwiseAND(F.lit(LOW_BITS)) for i in range(SEGMENT_BITS)]
    return parts[0] + parts[1] + parts[2] + parts[3]


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between nodes whose fingerprints differ in one or two bits.

    ``prints`` has distinct ``print`` values, each with a distinct ``node``.
    Segment bit counts embed a fingerprint in a grid of 16 dimensions, where
    the Manhattan distance never exceeds the number of differing bits.  So two
    fingerprints within two bits both reach some grid cell in at most one
    step; cells that only one fingerprint reaches are dropped.  In the others,
    each fingerprint is moved by the one bit that takes it to the cell:
    fingerprints that meet in the same value are within two bits of each
    other, and at most 65 can.  Each links to the smallest of them, so a large
    group gives no more links than it has members.
    """
    counts = F.col("_counts")
    steps = [F.struct(counts.alias("cell"), F.lit(-1).alias("segment"))]
    for s in range(SEGMENTS):
        one, here = F.lit(1 << SEGMENT_BITS * s), F.shiftright(counts, SEGMENT_BITS * s).bitwiseAND(F.lit(15))
        steps += [F.when(here < SEGMENT_BITS, F.struct((counts + one).alias("cell"), F.lit(s).alias("segment"))),
                  F.when(here > 0, F.struct((counts - one).alias("cell"), F.lit(s).alias("segment")))]
    reached = (prints.withColumn("_counts", segment_counts(F.col("print")))
               .select("node", "print", F.explode(F.array_compact(F.array(*steps))).alias("step"))
               .select("node", "print", "step.cell", "step.segment"))
    shared = (reached.groupBy("cell").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low < high").select(F.col("cell").alias("shared_cell")))
    moved = F.array(*[F.col("print").bitwiseXOR(F.expr(f"shiftleft(1L, {SEGMENT_BITS} * segment + {i})"))
                      for i in range(SEGMENT_BITS)])
    meeting = (reached.join(shared, F.col("cell") == F.col("shared_cell"))
               .select("node", "cell", F.explode(F.when(F.col("segment") < 0, F.array("print")).otherwise(moved)).alias("meet"))
               .where(segment_counts(F.col("meet")) == F.col("cell")))
    return (meeting.groupBy("meet").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
            .select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a != b").distinct())


def near_duplicates(docs: DataFrame, width: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Words lie between ASCII white space, A-Z in lower case; a shingle is
    ``width`` words.  Documents are linked when their fingerprints differ in
    at most ``MOST_BITS`` bits; ``component_id`` is the smallest id reachable
    over links.  Null texts and texts without words have fingerprint zero and
    are linked like any other.  Rows with the same id count as one document.
    """
    prints = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), width).alias("print")).checkpoint()
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()
    joined = connected_components(link_fingerprints(groups)).select(F.col("node").alias("member"), "component")
    groups = (groups.join(joined, F.col("node") == F.col("member"), "left")
              .select(F.col("print").alias("group_print"), F.coalesce("component", "node").alias("component_id")))
    return (prints.join(groups, F.col("print") == F.col("group_print"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_first_copies(docs: DataFrame, width: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without those that have a near-duplicate of smaller id."""
    copies = (near_duplicates(docs, width, text, doc_id).where("doc_id != component_id")
              .select(F.col("doc_id").alias("_copy")).distinct())
    return docs.join(copies, F.col(doc_id) == F.col("_copy"), "left_anti")
