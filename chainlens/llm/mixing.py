"""Mix sources to target shares along a curriculum that changes over training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from chainlens.llm.totals import with_running_total

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3

#: Weight of a source at evenly spaced moments of training, by the source's rank.
#: The mean over time is 5, 2 and 1: large shares come early, small ones late.
CYCLE = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))


def cyclic_schedules(sources: list) -> list[tuple[float, ...]]:
    """A schedule for each source in order, repeating ``CYCLE``."""
    return [CYCLE[i % len(CYCLE)] for i in range(len(sources))]


def cumulative(schedule: tuple[float, ...]) -> list[float]:
    """The integral of a piecewise linear schedule up to each of its moments."""
    total, out = 0.0, [0.0]
    for a, b in zip(schedule, schedule[1:]):
        total += (a + b) / 2 / (len(schedule) - 1)
        out.append(total)
    return out


def share_out(sizes: list[int], weights: list[float], cap: float = MOST_REPEATS) -> list[float]:
    """Split the sum of ``sizes`` by weight; no share exceeds ``cap`` times its size.

    What a capped source can't take goes to the others by weight, again until
    no share is above its cap.
    """
    shares, rest, active = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while active:
        whole = sum(weights[i] for i in active)
        full = {i for i in active if rest * weights[i] >= cap * sizes[i] * whole}
        for i in full or active:
            shares[i] = float(cap * sizes[i]) if full else rest * weights[i] / whole
        if not full:
            break
        rest -= sum(shares[i] for i in full)
        active -= full
    return shares


def assign_positions(docs: DataFrame, schedules_for: Callable[[list], list] = cyclic_schedules,
                     text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``positions`` to each document.

    ``size`` counts words (none for a null text).  ``schedules_for`` gets the
    sources in code-point order, null last, and gives each one's weights over
    training time; their integrals set the sources' shares of all words.  A
    source's documents are laid end to end in a fixed random order, repeated
    or cut to its target at the nearest document.  The middle of a copy is a
    demand for so many of the source's words; the moment at which the
    integrated schedule reaches that demand is the copy's position, from 0 to
    1.  The source list (one row per source) is kept on the driver.
    """
    added = ("size", "source_size", "target", "copies", "positions")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    docs = docs.drop(*added).select(F.struct("*").alias("row"), F.col(source).alias("of"), size.alias("size"),
                                    F.xxhash64(doc_id, text).alias("mixed"))
    found = docs.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    schedules = schedules_for([r["source"] for r in found])
    sums = [cumulative(s) for s in schedules]
    targets = share_out([r["size"] for r in found], [s[-1] for s in sums])
    plan = docs.sparkSession.createDataFrame(
        [(i, r["source"], r["size"], t, int(t // r["size"]) if r["size"] else 0, [float(w) for w in s], c)
         for i, (r, t, s, c) in enumerate(zip(found, targets, schedules, sums))],
        "_rank int, _source string, source_size long, target double, _epochs int, _weights array<double>, _sums array<double>")
    docs = docs.join(F.broadcast(plan), F.col("of").eqNullSafe(F.col("_source")))
    docs = with_running_total(docs, F.col("_rank"), F.col("mixed"), F.col("size"), "_offset", sum(r["n"] for r in found))
    partial = F.col("_offset") + F.col("size") / 2 < F.col("target") - F.col("_epochs") * F.col("source_size")
    docs = docs.withColumn("copies", F.col("_epochs") + partial.cast("int"))

    def position(epoch):
        demand = F.least(F.lit(1.0), (epoch * F.col("source_size") + F.col("_offset") + F.col("size") / 2) / F.col("target"))
        demand = demand * F.element_at("_sums", -1)
        steps = F.size("_sums") - 1
        k = F.greatest(F.lit(1), F.least(steps, F.size(F.filter("_sums", lambda s: s <= demand))))
        first, last = F.element_at("_weights", k), F.element_at("_weights", k + 1)
        rest = F.greatest(F.lit(0.0), demand - F.element_at("_sums", k)) * steps
        root = F.sqrt(F.greatest(F.lit(0.0), first * first + 2 * (last - first) * rest))
        return (k - 1 + F.coalesce(F.try_divide(2 * rest, first + root), F.lit(0.0))) / steps

    wanted = F.when((F.col("copies") > 0) & (F.col("target") > 0), F.sequence(F.lit(0), F.col("copies") - 1))
    return (docs.withColumn("positions", F.coalesce(F.transform(wanted, position), F.array().cast("array<double>")))
            .select("row.*", *added))


def training_order(assigned: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per taken copy with its ``position``, range-sorted by position."""
    return (assigned.withColumn("position", F.explode("positions")).drop("positions")
            .orderBy("position", doc_id))


def stored_order(docs: DataFrame) -> Column | None:
    """The place of each row in the files it is read from, which keep a range-sorted table's order.

    None for a table that isn't read from files.
    """
    if not docs.inputFiles():
        return None
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    return F.shiftleft(F.coalesce(file, F.lit(0).cast("long")), 40).bitwiseOR(F.col("_metadata.row_index"))
