"""Mixing sources to target weights by a fair schedule.

Each source's documents are cut into blocks of equal size. Ideally all sources
would run at once, each at a speed in proportion to its weight, and the others
would go on in the same proportions when one ends. A block may run from the slot
in which it would begin there, and must run before the slot after its end; the
earliest deadline goes first. So at every slot each source has had its share to
within less than one block, however many sources and blocks there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from shiftwatch.llm.rows import cut_lineage

#: Slices of a source between which offsets are added up.
SLICES = 1024
#: Share of a slot within which times count as equal.
SAME_TIME = 1e-6
#: Stands for weights of zero and less.
LEAST_WEIGHT = 1e-100


def fair_slots(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int]]:
    """For each slot the number of its source and the source's block, as the earliest deadline first gives them."""
    ends = sorted((count / weight, n) for n, (weight, count) in enumerate(zip(weights, blocks, strict=True)))
    # The joint weight of the sources that go on after so many have ended.
    rates = [*accumulate(weights[n] for _, n in reversed(ends))][::-1]
    waiting = [(0.0, n, 0) for n in range(len(blocks))]
    ready: list[tuple[float, int, int]] = []
    ended, time, done = 0, 0.0, 0.0
    for slot in range(sum(blocks)):
        until = slot + 1 - SAME_TIME
        while ended < len(ends) - 1 and (after := done + (ends[ended][0] - time) * rates[ended]) <= until:
            time, done, ended = ends[ended][0], after, ended + 1
        now = time + (until - done) / rates[ended]
        while waiting and (waiting[0][0] < now or not ready):
            _, n, block = heapq.heappop(waiting)
            heapq.heappush(ready, ((block + 1) / weights[n], n, block))
        _, n, block = heapq.heappop(ready)
        yield n, block
        if block + 1 < blocks[n]:
            heapq.heappush(waiting, ((block + 1) / weights[n], n, block + 1))


def schedule(sources: DataFrame) -> DataFrame:
    """source_group, block and slot of every block, for one row per source: source_group, weight and number of blocks.

    A single task makes the schedule, as each slot depends on the ones before.
    It holds an entry per source and passes on a short row per block.
    """
    fields = StructType([sources.schema["source_group"]]).add("block", LongType()).add("slot", LongType())
    types = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights, blocks = [], [], []
        for batch in batches:
            for whole, column in zip((names, weights, blocks), batch.columns, strict=True):
                whole += column.to_pylist()
        slot = 0
        for part in batched(fair_slots(weights, blocks), 10_000):
            columns = [names[n] for n, _ in part], [block for _, block in part], range(slot, slot := slot + len(part))
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types, strict=True)], schema=types)

    ordered = sources.select("source_group", "weight", "blocks").repartition(1).sortWithinPartitions(F.desc("weight"), "source_group")
    return ordered.mapInArrow(run, fields)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.7, block_chars: int = 65_536, key: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """The rows with their place in the mixture: source_group, offset_, block and slot.

    Sorted by (slot, offset_) the rows are in mixed order. `size` names the
    column with a document's characters; each counts as one at least. `weights`
    gives relative shares by source; without them a source weighs its characters
    to the power of `exponent`, which lifts small sources. source_group is the
    source; null is one, too, and with `weights` it also takes the sources that
    have none, at the smallest weight given. Within a source, the order is by
    hash. No row is dropped or repeated. Input columns named like one of the
    place's columns are left out.
    """
    kept = [c for c in docs.columns if c not in ("source_group", "offset_", "block", "slot")]
    chars = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(1)), F.lit(1))
    # Rows travel as one column, so that their names can't clash with those used here.
    docs = docs.select(F.struct("*").alias("row_"), F.col(source).alias("source_"), chars.alias("chars_"), F.xxhash64(key, size).alias("place_"))
    group, weight = F.col("source_"), F.pow(F.sum("chars"), F.lit(exponent))
    if weights is not None:
        known = F.broadcast(docs.sparkSession.createDataFrame([(name, float(w)) for name, w in weights.items()], "name_ string, weight_ double"))
        docs = docs.join(known, F.col("source_") == F.col("name_"), "left")
        group, weight = F.col("name_"), F.coalesce(F.first("weight_"), F.lit(float(min(weights.values(), default=1))))
    # A struct is never null, so that rows without a source find each other.
    place = F.struct(group.alias("source_group")).alias("group_")
    placed = docs.select("row_", *(["weight_"] if weights is not None else []), place, "chars_", "place_")
    placed = placed.withColumn("slice_", F.pmod(F.col("place_"), F.lit(SLICES)).cast("int"))
    given = [F.first("weight_").alias("weight_")] if weights is not None else []
    sums = cut_lineage(placed.groupBy("group_", "slice_").agg(F.sum("chars_").alias("chars"), *given))

    totals = sums.groupBy("group_").agg(F.greatest(weight, F.lit(LEAST_WEIGHT)).alias("weight"), F.ceil(F.sum("chars") / block_chars).alias("blocks"))
    slots = schedule(totals.select("group_.source_group", "weight", "blocks")).select(F.struct("source_group").alias("group_"), "block", "slot")
    so_far = Window.partitionBy("group_").orderBy("slice_").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("group_", "slice_", "chars", F.coalesce(F.sum("chars").over(so_far), F.lit(0)).alias("before_"))
    first, last = F.floor(F.col("before_") / block_chars), F.floor((F.col("before_") + F.col("chars") - 1) / block_chars)
    # A source's slots grow with its blocks, so those of a slice are in the order of its blocks.
    runs = before.select("group_", "slice_", "before_", F.explode(F.sequence(first, last)).alias("block")).join(slots, ["group_", "block"])
    runs = runs.groupBy("group_", "slice_").agg(F.first("before_").alias("before_"), F.sort_array(F.collect_list("slot")).alias("slots_"))

    within = Window.partitionBy("group_", "slice_").orderBy("place_", F.col("row_")[key], "chars_").rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.withColumn("within_", F.coalesce(F.sum("chars_").over(within), F.lit(0))).join(runs, ["group_", "slice_"])
    rows = rows.withColumn("offset_", F.col("before_") + F.col("within_")).withColumn("block", F.floor(F.col("offset_") / block_chars))
    slot = F.get("slots_", (F.col("block") - F.floor(F.col("before_") / block_chars)).cast("int"))
    return rows.select(*(F.col("row_")[c].alias(c) for c in kept), "group_.source_group", "offset_", "block", slot.alias("slot"))
