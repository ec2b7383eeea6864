"""Neighbours in an ordered sequence, split into bounded window groups.

Many results need, for each row, the previous or next row of the same key in
time order (status changes, poll gaps, the status timeline of a shift). A
plain ``Window.partitionBy(key)`` puts a whole key into one task, and one
store may hold a large share of all polls. Here every key is cut into time
slices:

1. ``lag``/``lead``/``row_number`` run over (key, slice), a group bounded by
   the slice width.
2. A per-(key, slice) summary (first row, last row, row count) is computed
   from the same shuffle as step 1.
3. A window over the summaries of one key, ordered by slice, finds the
   neighbouring slices' boundary rows and the rows before each slice. Its
   groups hold one row per non-empty slice, bounded by the time span.
4. Summaries join back to the rows on (key, slice) to fill the first and last
   row of each slice.

The result equals an unsliced window over the whole key.
"""
from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwatch.config import HISTORY_SLICE_US
from shiftwatch.functions.timeofday import epoch_us


def ordered_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_col: Column,
    payload: Sequence[str],
    prev: bool = True,
    next: bool = True,
    ordinal: bool = False,
    dedupe_on: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``prev_<c>``/``next_<c>`` for every ``c`` in ``payload`` (and ``ordinal``, ``key_rows``).

    Args:
        df: input rows.
        keys: columns that identify one sequence.
        order: total order within a sequence; must be non-null and unique per key.
        slice_col: a numeric coarsening of the first order column (rows of one
            slice are contiguous in the order), e.g. the hour of a timestamp.
        payload: columns to carry from the neighbouring rows.
        prev, next: which neighbours to add.
        ordinal: add ``ordinal``, the 1-based position within the key, and
            ``key_rows``, the number of rows of the key.
        dedupe_on: when given, rows equal on ``keys`` and these columns are one
            row (they must also be equal in ``order``, as re-delivered copies
            are); duplicates are dropped inside the same shuffle and sort.
    """
    keys, order, payload = list(keys), list(order), list(payload)
    # One explicit shuffle on (key, slice) feeds both the window and the
    # summary branch, so Spark reuses the exchange instead of recomputing
    # the upstream plan twice.
    # Non-null keys and slice and a left join keep Spark from inferring
    # different filters for the two branches, which would prevent the reuse.
    # (A sequence needs a key; rows without one have no neighbours.)
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    base = keyed.withColumn("_slice", F.coalesce(slice_col, F.lit(0))).repartition(*keys, "_slice")
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    if dedupe_on is not None:
        # Copies are equal in the order columns, so they are neighbours in the
        # window order: drop a row equal to its predecessor on ``dedupe_on``,
        # using the same sort as the neighbour window below.
        same = [F.lag(c).over(w) == F.col(c) for c in dedupe_on]
        repeat = same[0]
        for cond in same[1:]:
            repeat = repeat & cond
        base = base.withColumn("_repeat", F.coalesce(repeat, F.lit(False))).where(~F.col("_repeat")).drop("_repeat")
    # Neighbour rows are carried whole (every column but the key), in the
    # window and in the summary alike. Both branches then need the same
    # columns, so their shuffles are identical and Spark runs it once and
    # reuses it.
    carried = F.struct(*[F.col(c) for c in base.columns if c not in keys and c != "_slice"])
    rank = F.struct(*[F.col(c) for c in order])
    rows = base
    if prev:
        rows = rows.withColumn("_p", F.lag(carried).over(w))
    if next:
        rows = rows.withColumn("_n", F.lead(carried).over(w))
    if ordinal:
        rows = rows.withColumn("_rn", F.row_number().over(w))

    aggs = []
    if prev:
        aggs.append(F.max_by(carried, rank).alias("_last"))
    if next:
        aggs.append(F.min_by(carried, rank).alias("_first"))
    if ordinal:
        aggs.append(F.count(F.lit(1)).alias("_cnt"))
    summary = base.groupBy(*keys, "_slice").agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy("_slice")
    cols = [*keys, "_slice"]
    if prev:
        cols.append(F.lag("_last").over(ws).alias("_prev_last"))
    if next:
        cols.append(F.lead("_first").over(ws).alias("_next_first"))
    if ordinal:
        cols.append(
            F.coalesce(F.sum("_cnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")
        )
        cols.append(F.sum("_cnt").over(Window.partitionBy(*keys)).alias("key_rows"))
    summary = summary.select(*cols)

    out = rows.join(summary, [*keys, "_slice"], "left")
    if prev:
        p = F.coalesce("_p", "_prev_last")
        out = out.select("*", *[p[c].alias(f"prev_{c}") for c in payload])
    if next:
        n = F.coalesce("_n", "_next_first")
        out = out.select("*", *[n[c].alias(f"next_{c}") for c in payload])
    if ordinal:
        out = out.withColumn("ordinal", F.col("_before") + F.col("_rn"))
    drop = [c for c in ("_slice", "_p", "_n", "_rn", "_prev_last", "_next_first", "_before") if c in out.columns]
    return out.drop(*drop)


def utc_slice(ts: str = "timestamp_utc", width_us: int = HISTORY_SLICE_US) -> Column:
    """Whole ``width_us`` periods since 1970-01-01 of a UTC ``timestamp_ntz``."""
    return F.floor(epoch_us(F.col(ts)) / width_us)
