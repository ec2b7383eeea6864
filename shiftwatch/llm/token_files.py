"""Token ids of documents in compressed files from which any document can be read alone.

Documents are stored in the order of their keys, in blocks. Each block has its own
Re-Pair grammar: pairs of ids that occur often are replaced by new symbols, again
and again, until no pair is frequent. A block keeps the pair behind each new symbol
and how many ids the symbol stands for. With these lengths a reader finds the
symbols that hold a document and expands no others.

Files are Parquet with one row per block, written by Spark: lost tasks are
repeated and leave nothing behind, on any file system.
"""

from __future__ import annotations

import functools
import json
import math
import re
from array import array
from collections.abc import Callable, Collection, Iterator
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string
from tokenizers import Tokenizer

from shiftwatch.llm.rows import ROWS_AT_ONCE, text_bytes
from shiftwatch.llm.token_counts import _byte_letters

#: Ids after which a block is closed, at the end of a document.
IDS_PER_BLOCK = 1 << 21
#: Characters of text that one task encodes at most, apart from longer documents, and those for which a task is worth starting.
CHARS_PER_SHARD = 1 << 28
CHARS_WORTH_A_TASK = 1 << 22
#: A pair is replaced if it occurs at least this often. A rule takes the room of four ids.
FREQUENT = 32
#: One row of the files: which ids of which documents it holds, and its grammar.
BLOCK_SCHEMA = (
    "shard int, block int, before bigint, n_ids bigint, first_key {key}, last_key {key}, keys array<{key}>, ends array<bigint>, "
    "symbols binary, rules binary, lengths binary, first_rule bigint"
)
BLOCK_COLUMNS = [column.split()[0] for column in BLOCK_SCHEMA.split(", ")]
#: Words whose ids a worker remembers.
WORDS_KEPT = 1_000_000

#: The split of vocabularies that drop white space, and the steps before it: composed, single blanks, lower case.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_STEPS = ["NFC", "Replace", "Lowercase"]
#: The same split for lower-case text of printable ASCII and the letters from À to ÿ, and such text.
PLAIN_SPLIT = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'(?:[stmd]|re|ve|ll)|[^\sa-zß-öø-ÿ0-9]+")
PLAIN_TEXT = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
#: What special tokens begin with.
SPECIAL = "<|"


class WordEncoder(dict):
    """Encodes texts with the tokenizers library, each distinct word once where white space parts words.

    As a dictionary it holds the ids of words, little-endian 32-bit integers.
    """

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        steps = [n["type"] for n in (described.get("normalizer") or {}).get("normalizers", [])]
        splits = [p.get("pattern", {}).get("Regex") for p in (described.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        special = all(t["content"].startswith(SPECIAL) for t in described.get("added_tokens", []))
        self.by_word = steps == WORD_STEPS and splits == [WORD_SPLIT, None] and special
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = _byte_letters()

    def encode(self, text: bytes) -> bytes:
        """A text's ids, without added special tokens."""
        if not self.by_word:
            return self._by_library(text.decode())
        if len(self) > WORDS_KEPT:
            self.clear()
        words = text.decode()
        if PLAIN_TEXT.fullmatch(words) and SPECIAL not in words:
            return b"".join(map(self.__getitem__, words.lower().split()))
        return b"".join(self[w.decode()] for w in text.split())

    def __missing__(self, word: str) -> bytes:
        if SPECIAL in word or not PLAIN_TEXT.fullmatch(word):
            ids = self._by_library(word)
        elif len(pieces := PLAIN_SPLIT.findall(word.lower())) > 1:
            ids = b"".join(map(self.__getitem__, pieces))
        else:
            piece = pieces[0]
            letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [t.id for t in self.tokenize(letters)]).tobytes()
        self[word] = ids
        return ids

    def _by_library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The same encoder for all tasks of a worker, so that they share the words it knows."""
    return WordEncoder(tokenizer_json)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(symbols, rules, lengths, first_rule): symbol first_rule + k stands for the pair rules[k] and lengths[k] ids.

    Each round replaces, from the most frequent on, all pairs that can't overlap
    one another, so that the outcome is that of replacing them one by one.
    """
    first = int(ids.max(initial=0)) + 1
    symbols, rules, lengths = ids.astype(np.uint64), np.zeros((0, 2), np.uint64), np.ones(first, np.uint64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        ordered = np.sort(pairs)
        begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(begins, append=len(ordered))
        often = np.flatnonzero(counts >= FREQUENT)
        found = ordered[begins[often[np.argsort(-counts[often], kind="stable")]]]
        left, right, chosen = set(), set(), []
        for pair, a, b in zip(found.tolist(), (found >> np.uint64(32)).tolist(), (found & np.uint64(0xFFFFFFFF)).tolist(), strict=True):
            # A symbol ends pairs or begins them in one round; a pair of equal symbols has its symbol to itself.
            if a in right or b in left or (a == b and (a in left or b in right)):
                continue
            chosen.append(pair)
            left.add(a)
            right.add(b)
        if not chosen:
            break
        new = np.sort(np.array(chosen, np.uint64))
        begins_pair, ends_pair = np.zeros((2, len(lengths)), bool)
        begins_pair[list(left)] = ends_pair[list(right)] = True
        at = np.flatnonzero(begins_pair[symbols[:-1]] & ends_pair[symbols[1:]])
        place = np.minimum(np.searchsorted(new, pairs[at]), len(new) - 1)
        real = new[place] == pairs[at]
        at, place = at[real], place[real]
        twins = at[symbols[at] == symbols[at + 1]]
        if len(twins):  # of overlapping pairs in a row of equal symbols, every other one counts
            row_starts = np.flatnonzero(np.diff(twins, prepend=-2) != 1)
            nth = np.arange(len(twins)) - np.repeat(row_starts, np.diff(row_starts, append=len(twins)))
            counted = ~np.isin(at, twins[nth % 2 == 1], assume_unique=True)
            at, place = at[counted], place[counted]
        symbols[at] = len(lengths) + place.astype(np.uint64)
        symbols = np.delete(symbols, at + 1)
        added = np.stack((new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)), axis=1)
        rules = np.concatenate((rules, added))
        lengths = np.concatenate((lengths, lengths[added[:, 0]] + lengths[added[:, 1]]))
    return symbols.astype("<u4"), rules.astype("<u4"), lengths[first:].astype("<u8"), first


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while len(at := np.flatnonzero(symbols >= first_rule)):
        pairs = rules[symbols[at] - first_rule]
        size = np.ones(len(symbols), np.int64)
        size[at] = 2
        place = np.cumsum(size) - size
        longer = np.empty(len(symbols) + len(at), np.uint32)
        longer[place] = symbols
        longer[place[at]], longer[place[at] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = longer
    return symbols


class Block:
    """One stored block, from which any stretch of ids can be read alone."""

    def __init__(self, symbols: bytes, rules: bytes, lengths: bytes, first_rule: int):
        self.symbols, self.first_rule = np.frombuffer(symbols, "<u4"), first_rule
        self.rules = np.frombuffer(rules, "<u4").reshape(-1, 2)
        size, longer = np.ones(len(self.symbols), np.int64), self.symbols >= first_rule
        self.lengths = np.frombuffer(lengths, "<u8").astype(np.int64)
        size[longer] = self.lengths[self.symbols[longer] - first_rule]
        self.ends = np.cumsum(size)

    def all_ids(self) -> np.ndarray:
        """All ids of the block. Each rule is expanded once, not at every place."""
        expanded = expand(np.arange(self.first_rule, self.first_rule + len(self.rules), dtype=np.uint32), self.rules, self.first_rule)
        size = np.diff(self.ends, prepend=0)
        ids = np.repeat(self.symbols, size)
        longer = np.flatnonzero(size > 1)
        rule_ends = np.cumsum(self.lengths)
        rule = self.symbols[longer] - self.first_rule
        shift = np.repeat(rule_ends[rule] - self.lengths[rule] - self.ends[longer] + size[longer], size[longer])
        at = np.flatnonzero(ids >= self.first_rule)
        ids[at] = expanded[at + shift]
        return ids

    def ids(self, start: int, end: int) -> np.ndarray:
        """The block's ids from place start up to, without, place end."""
        first, last = np.searchsorted(self.ends, [start, end - 1], side="right")
        before = self.ends[first - 1] if first else 0
        return expand(self.symbols[first : last + 1], self.rules, self.first_rule)[start - before : end - before]


def _arrow(rows: DataFrame, schema: str, start: Callable[[], Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]]) -> DataFrame:
    """Columns of lists, as a task's function yields them from its batches."""
    fields = _parse_datatype_string(schema)
    assert isinstance(fields, StructType)
    types = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in start()(batches):
            yield pa.RecordBatch.from_pydict(columns, types)

    return rows.mapInArrow(run, fields)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append end_id, and store the ids under `path`, which must not exist, by ascending key.

    A null or empty text is stored as end_id alone. Rows with equal keys are all
    stored, side by side; null keys come first. Many rows of one key are spread over tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = spark.sparkContext.broadcast(file.read())
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    worth, cores = math.ceil(chars / CHARS_WORTH_A_TASK), spark.sparkContext.defaultParallelism
    shards = max(1, math.ceil(chars / CHARS_PER_SHARD), min(worth, 4 * cores))
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), text_bytes(text).alias("text")).select("*", F.xxhash64("text").alias("hash"), F.monotonically_increasing_id().alias("row"))
    in_order = rows.repartitionByRange(shards, "key", "hash", "row").sortWithinPartitions("key", "hash", "row")

    def start():
        encoder, end = _encoder(shipped.value), np.array([end_id], "<u4").tobytes()

        def block(number: int, before: int, shard: int, keys: list, parts: list[bytes]) -> dict:
            ends = list(accumulate(len(p) // 4 for p in parts))
            symbols, rules, lengths, first = compress(np.frombuffer(b"".join(parts), "<u4"))
            known = [k for k in keys if k is not None]
            row = (shard, number, before, ends[-1], min(known, default=None), max(known, default=None), keys, ends)
            return dict(zip(BLOCK_COLUMNS, ([v] for v in (*row, symbols.tobytes(), rules.tobytes(), lengths.tobytes(), first)), strict=True))

        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            number, before, size, shard, keys, parts = 0, 0, 0, 0, [], []
            for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
                some_keys, texts, shards_of = (c.to_pylist() for c in batch.columns)
                shard = shards_of[0]
                for k, ids in zip(some_keys, map(encoder.encode, texts), strict=True):
                    keys.append(k)
                    parts.append(ids + end)
                    size += len(parts[-1]) // 4
                    if size >= IDS_PER_BLOCK:
                        yield block(number, before, shard, keys, parts)
                        number, before, size, keys, parts = number + 1, before + size, 0, [], []
            if keys:
                yield block(number, before, shard, keys, parts)

        return convert

    blocks = _arrow(in_order.select("key", "text", F.spark_partition_id().alias("shard")), BLOCK_SCHEMA.format(key=kind), start)
    blocks.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, only: Collection[Any] | None = None, key: str = "doc_id") -> DataFrame:
    """Rows (key, start, ids) of all documents under `path`, or of those whose keys are in `only`.

    `start` counts the ids of all documents before it. `ids` holds little-endian
    32-bit integers. With `only`, blocks without such keys are skipped, and of the others only what is asked for is expanded.
    """
    blocks = spark.read.parquet(path)
    # One row per task that wrote, each of up to CHARS_PER_SHARD characters: few enough for one window and a broadcast.
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    starts = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    wanted = None if only is None else set(only)
    if wanted is not None:
        asked = F.array(*(F.lit(v) for v in wanted)).cast(blocks.schema["keys"].dataType)
        blocks = blocks.where(F.arrays_overlap("keys", asked))
        if wanted:
            blocks = blocks.where((F.col("first_key") <= max(wanted)) & (F.col("last_key") >= min(wanted)))

    def start():
        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                for at in range(batch.num_rows):
                    before, keys, ends, *stored = (c[at].as_py() for c in batch.columns)
                    block = Block(*stored)
                    begins = [0, *ends[:-1]]
                    whole = block.all_ids() if wanted is None else None
                    places = [n for n, k in enumerate(keys) if wanted is None or k in wanted]
                    for some in (places[n : n + ROWS_AT_ONCE] for n in range(0, len(places), ROWS_AT_ONCE)):
                        ids = [(block.ids(begins[n], ends[n]) if whole is None else whole[begins[n] : ends[n]]).tobytes() for n in some]
                        yield {key: [keys[n] for n in some], "start": [before + begins[n] for n in some], "ids": ids}

        return convert

    located = blocks.join(F.broadcast(starts), "shard").select((F.col("shard_start") + F.col("before")).alias("before"), "keys", "ends", "symbols", "rules", "lengths", "first_rule")
    return _arrow(located, f"`{key}` {blocks.schema['first_key'].dataType.simpleString()}, start bigint, ids binary", start)
