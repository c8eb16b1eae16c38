"""Even sharding of a corpus by exact histograms of a sort key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from chainlens.llm.totals import with_running_total

FIRST_BITS, MORE_BITS = 12, 8
ID_BITS = 24
#: At most 2 ** 17 rows in order are numbered in one task.
ORDER_BITS = 17


def sort_key(text: Column, doc_id: Column) -> Column:
    """A 64-bit key: the text's hash, then a hash of the id.

    Equal texts lie next to each other, so they share a shard unless a
    splitter has to fall inside the group to keep the sizes even.
    """
    low = (1 << ID_BITS) - 1
    return (F.coalesce(F.xxhash64(text), F.lit(0)).bitwiseAND(F.lit(~low))
            .bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(low))))


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """Key values that cut ``keys`` (key long, size long) into parts of equal size, and the row count.

    Each round counts the exact bytes in equal ranges of the key space, but
    only inside the ranges where a splitter is still more than ``tolerance``
    of a shard away from its target; those ranges are cut further in the next
    round.  A round brings at most ``shards * 256`` (first: 4096) counts back.
    """
    bits, step = FIRST_BITS, 0
    found = (keys.groupBy(F.shiftright("key", 64 - bits).alias("at"))
             .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
    total = sum(r["size"] for r in found)
    open_targets = {i: (None, 0, total * i / shards) for i in range(1, shards)}
    splitters: dict[int, int] = {}
    counts = {r["at"]: r["size"] for r in found}
    while open_targets and total:
        still = {}
        for i, (parent, below, target) in open_targets.items():
            *ranges, last = sorted(a for a in counts if parent is None or a >> step == parent)
            for at in ranges + [last]:
                if below + counts[at] >= target or at == last:
                    break
                below += counts[at]
            short, over = target - below, below + counts[at] - target
            if min(short, over) <= tolerance * total / shards or bits >= 64:
                splitters[i] = (at + (over < short)) << (64 - bits)
            else:
                still[i] = (at, below, target)
        open_targets = still
        if not still:
            break
        step = min(MORE_BITS, 64 - bits)
        inside = F.shiftright("key", 64 - bits).isin(sorted({p for p, _, _ in still.values()}))
        bits += step
        counts = {r["at"]: r["size"] for r in keys.where(inside)
                  .groupBy(F.shiftright("key", 64 - bits).alias("at")).agg(F.sum("size").alias("size")).collect()}
    return [splitters[i] for i in sorted(splitters)], sum(r["n"] for r in found)


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.001,
                    text: str = "text", doc_id: str = "doc_id", order: Column | None = None) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    A row's size is its UTF-8 bytes plus one; a null text has no bytes.  The
    shards' sizes differ by no more than ``tolerance`` of a shard, or by one
    document where single documents are larger than that.  Rows with the same
    id and text share a key and so a shard.  Documents cross the network once.

    With ``order``, a different whole number of 0 or more for each row, shards
    and slots follow it instead: shard 0 begins with the smallest.
    """
    docs = docs.drop("size", "shard", "slot")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    key = sort_key(F.col(text), F.col(doc_id)) if order is None else order
    docs = docs.select(F.struct("*").alias("row"), size.alias("size"), key.alias("key"), F.xxhash64(doc_id).alias("mixed"))
    splitters, rows = find_splitters(docs.select("key", "size").checkpoint(), shards, tolerance)
    bounds = F.array(*[F.lit(s).cast("long") for s in splitters if s < 1 << 63]).cast("array<bigint>")
    docs = docs.withColumn("shard", F.size(F.filter(bounds, lambda s: s <= F.col("key"))))
    place, bucket = (F.col("mixed"), None) if order is None else (F.col("key"), F.shiftright("key", ORDER_BITS))
    return (with_running_total(docs, F.col("shard"), place, F.lit(1).cast("long"), "slot", rows, bucket)
            .select("row.*", "size", "shard", "slot"))
