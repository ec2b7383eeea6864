"""Near-duplicate texts by SimHash fingerprints within a few bits of each other.

Fingerprints within the radius agree on some blocks of bits, so each is listed
under every choice of blocks that a near one must share. Within such a bucket
all are compared bit-sliced: bit planes hold bit k of 64 fingerprints in one
word, bitwise counters add up 64 distances at once, and a word is abandoned
once every distance in it exceeds the radius. Only links that join two groups
leave a bucket, so large groups of near copies yield no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.components import connected_components
from shiftwatch.llm.rows import cut_lineage, map_rows, text_bytes

#: Lower-cases A-Z.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Members of a bucket that one task compares; larger buckets are compared in pairs of such parts.
BUCKET_PART = 16_384
_QUERIES_AT_ONCE = 8_192
_PLANES_BETWEEN_CHECKS = 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle_words: int) -> int:
    """64-bit fingerprint: each bit is set if more than half the shingles' hashes have it; 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[at : at + 65_536, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, bits) per document; bits is the fingerprint as a signed long, 0 for null or blank texts."""

    def start():
        return lambda keys, texts: [keys, np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return map_rows(docs.select(key, text_bytes(text)), f"`{key}` {docs.schema[key].dataType.simpleString()}, bits bigint", start)


def close_links(bits: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first one it is linked with, directly or through others.

    `bits` are unsigned longs ordered by bucket; ends[i] is where i's bucket ends.
    """
    n = len(bits)
    planes = np.zeros((64, (n + 63) // 64 * 8), np.uint8)
    each = np.unpackbits(bits[:, None].view(np.uint8), axis=1, bitorder="little")
    packed = np.packbits(each.T, axis=1, bitorder="little")
    planes[:, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    root = np.arange(n)
    queries = np.arange(n)
    word = (queries + 1) >> 6
    while len(queries):
        more = word << 6 < ends[queries]
        queries, word = queries[more], word[more]
        for at in range(0, len(queries), _QUERIES_AT_ONCE):
            q, w = queries[at : at + _QUERIES_AT_ONCE], word[at : at + _QUERIES_AT_ONCE]
            _join(root, *_within(bits, planes, q, w, ends[q], radius))
        word = word + 1
    return root


def _within(bits, planes, q, w, end, radius) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, member of its word) at most `radius` bits apart."""
    base = w << 6
    low = np.maximum(q + 1 - base, 0).astype(np.uint64)
    high = np.minimum(end - base, 64).astype(np.uint64)
    far = ~((_ALL << low) & (_ALL >> (np.uint64(64) - high)))  # members outside the bucket or up to the query
    counters = [np.zeros(len(q), np.uint64) for _ in range(max(1, radius.bit_length()))]
    own = bits[q]
    for plane in range(64):
        carry = planes[plane][w] ^ (np.uint64(0) - ((own >> np.uint64(plane)) & np.uint64(1)))
        for c in counters:
            over = c & carry
            c ^= carry
            carry = over
        far |= carry
        if plane % _PLANES_BETWEEN_CHECKS == _PLANES_BETWEEN_CHECKS - 1:
            far |= _above(counters, radius)
            left = np.flatnonzero(far != _ALL)
            if len(left) < len(q):
                q, w, own, far = q[left], w[left], own[left], far[left]
                counters = [c[left] for c in counters]
            if not len(left):
                break
    near = np.unpackbits((~far)[:, None].view(np.uint8), axis=1, bitorder="little")
    row, lane = np.nonzero(near)
    return q[row], (w[row] << 6) + lane


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose count, held in one word per binary digit, exceeds the radius."""
    above, equal = np.zeros_like(counters[0]), np.full_like(counters[0], _ALL)
    for digit in reversed(range(len(counters))):
        if radius >> digit & 1:
            equal &= counters[digit]
        else:
            above |= equal & counters[digit]
            equal &= ~counters[digit]
    return above


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair; root holds every member's first member."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, following := root[root]):
            root[:] = following


def near_links(bits: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Links (a, b) whose components are those of all pairs at most `radius` bits apart.

    `bits` holds distinct fingerprints. They are cut into `blocks` blocks (two
    more than the radius unless given); near ones share all but `radius` blocks.
    """
    blocks = blocks or radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    listed = bits.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "shared"))
    size = listed.groupBy("choice", "shared").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / BUCKET_PART).cast("int")
    own = F.pmod(F.xxhash64("bits"), parts).cast("int")
    others = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.when(i != own, F.struct(F.least(i, own).alias("one"), F.greatest(i, own).alias("other"))))
    once = F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("other")))
    placed = listed.join(size, ["choice", "shared"]).select("choice", "shared", "bits", F.explode(F.when(parts == 1, once).otherwise(F.filter(others, lambda p: p.isNotNull()))).alias("part"))
    bucket = F.xxhash64("choice", "shared", "part")  # equal only by chance otherwise, which links nothing that isn't near
    sorted_rows = placed.select(bucket.alias("bucket"), "bits").repartition("bucket").sortWithinPartitions("bucket")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((2, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                kept = np.concatenate([kept, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            cut = kept.shape[1] if batch is None else int(np.searchsorted(kept[0], kept[0][-1])) if kept.shape[1] else 0
            ready, kept = kept[:, :cut], kept[:, cut:]
            if ready.shape[1]:
                members = np.ascontiguousarray(ready[1]).view(np.uint64)
                root = close_links(members, np.searchsorted(ready[0], ready[0], side="right"), radius)
                linked = np.flatnonzero(root != np.arange(len(root)))
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(ready[1][linked]), pa.array(ready[1][root[linked]])], names=["a", "b"])

    return sorted_rows.mapInArrow(compare, "a bigint, b bigint")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest key among the documents that can be reached
    through fingerprints at most `radius` bits apart. Texts without words share
    the fingerprint zero. Repeated rows each keep their row; a null key is
    never the smallest unless there is no other.
    """
    rows = cut_lineage(fingerprints(docs, shingle_words, key, text))
    same = rows.groupBy("bits").agg(F.min(key).alias("first"))
    groups = connected_components(near_links(same.select("bits"), radius)).withColumnRenamed("node", "bits")
    linked = cut_lineage(groups.join(same, "bits"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    of_bits = same.join(linked.join(smallest, "component").select("bits", "smallest"), "bits", "left").select("bits", F.coalesce("smallest", "first").alias("component_id"))
    return rows.join(of_bits, "bits").select(key, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
