"""Exact top-k inner-product search by columnar branch and bound.

Vectors are stored by dimension. Scores add up one block of dimensions after
another. What the remaining dimensions can still add is at most the product of
both vectors' remaining lengths; candidates that cannot reach the query's
k-th best score so far are removed before the next block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task.
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
DIMENSIONS_AT_ONCE = 16
#: Blocks of dimensions that are added for all candidates at once, as few can be removed before.
DENSE_BLOCKS = 2


def top_scores(queries: np.ndarray, own: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (query number, candidate id, score) of each query's k highest scores; ties go to smaller ids.

    Both matrices hold whole numbers and have equal width. `own` holds each
    query's id, which is no candidate for it.
    """
    width = queries.shape[1]
    largest = int(max(np.abs(queries).max(initial=0), 1)) * int(max(np.abs(candidates).max(initial=0), 1)) * max(width, 1)
    kind = np.float64 if largest < 2**53 else object  # whole numbers stay exact
    order = np.argsort(ids, kind="stable")
    ids, by_dimension, q = ids[order], candidates[order].T.astype(kind), queries.astype(kind)
    cuts = [*range(0, width, DIMENSIONS_AT_ONCE), width] if width else [0]
    length = lambda m, axis: [np.sqrt((m[c:] if axis == 0 else m[:, c:]).astype(np.float64).__pow__(2).sum(axis)) for c in cuts]
    left_candidates, left_queries = length(by_dimension, 0), length(q, 1)
    dense = min(DENSE_BLOCKS, len(cuts) - 1)
    found = []
    for first in range(0, len(q), 256):
        part = q[first : first + 256]
        begun = part[:, : cuts[dense]] @ by_dimension[: cuts[dense]]
        for row, vector in enumerate(part, first):
            mine = ids == own[row]
            score = begun[row - first].copy()
            bound = score.astype(np.float64) + left_queries[dense][row] * left_candidates[dense]
            bound[mine] = -np.inf
            # The k candidates with the highest bounds give the first score to beat.
            some = np.argpartition(-bound, k)[:k] if len(ids) > k else np.arange(len(ids))
            some = some[~mine[some]]
            full = score[some] + vector[cuts[dense] :] @ by_dimension[cuts[dense] :, some]
            worst = full.min() if len(some) == k else -np.inf
            at = np.flatnonzero(~mine & (bound * (1 + 1e-9 * np.sign(bound)) + 1 >= worst))
            score = score[at]
            for block in range(dense, len(cuts) - 1):
                score = score + vector[cuts[block] : cuts[block + 1]] @ by_dimension[cuts[block] : cuts[block + 1], at]
                bound = score.astype(np.float64) + left_queries[block + 1][row] * left_candidates[block + 1][at]
                if len(at) > k:
                    stay = bound * (1 + 1e-9 * np.sign(bound)) + 1 >= worst
                    at, score = at[stay], score[stay]
            best = np.lexsort((at, -score))[:k]
            found.append((np.full(len(best), row), ids[at[best]], score[best]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def search_top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the k rows with the highest scores for each query row.

    Components count as floor(scale * x) and the score is the inner product of
    whole numbers; a shorter vector ends in zeros. All rows but those with the
    query's own id are candidates. Vectors that are null or hold null or
    non-finite components, and rows without an id, take no part. Of rows with
    the same id the largest vector counts. Ranks start at 1; ties go to smaller ids.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    sound = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(F.forall(vector, finite))
    rows = sound.groupBy(F.col(key).cast("long").alias(key)).agg(F.max(vector).alias(vector)).select(F.col(key).alias("id"), whole.alias("v"), is_query.alias("asks"))
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = (max(1, math.ceil(n / each)) for n, each in zip(sizes, (CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK), strict=True))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    candidates = rows.select("id", "v", spread(blocks).alias("block"), every(groups).alias("group"))
    queries = rows.where("asks").select("id", "v", every(blocks).alias("block"), spread(groups).alias("group"))

    def matrix(table: pa.Table, width: int) -> np.ndarray:
        column = table.column("v").combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.list_(pa.int64()))
        sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy(zero_copy_only=False)
        if len(sizes) and (sizes == width).all():
            return values.reshape(-1, width)
        out = np.zeros((len(sizes), width), np.int64)
        out[np.arange(width) < sizes[:, None]] = values
        return out

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max((len(v) for t in (left, right) for c in t.column("v").chunks for v in c), default=0)
        own = left.column("id").to_numpy()
        row, ids, score = top_scores(matrix(left, width), own, matrix(right, width), right.column("id").to_numpy(), k)
        return pa.table({"query_id": pa.array(own[row], pa.int64()), "vec_id": pa.array(ids, pa.int64()), "score": pa.array(score.astype(np.int64))})

    partial = queries.groupBy("block", "group").cogroup(candidates.groupBy("block", "group")).applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
