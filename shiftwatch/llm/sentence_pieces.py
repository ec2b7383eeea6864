"""Encoding texts into the pieces of a SentencePiece model, and back.

Words are encoded as a lattice, relation by relation, for all new words of an
Arrow batch at once: their substrings up to the longest piece are listed,
equi-joined to the piece table by hash, and the matches are the lattice's edges,
grouped by word. A fold over the words then follows the edges: the model merges
neighbouring parts, the best-ranked piece first, so each step joins those parts
whose edge ranks best in their word until none is left.
"""

from __future__ import annotations

import functools
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.rows import map_columns, map_rows

BLANK = "▁"
#: Parts of a text that no piece crosses: blanks with the letters, digits or marks after them.
WORD = re.compile(f"{BLANK}*(?:[^\\W\\d_²]+|\\d+|(?:[^\\w{BLANK}]|[_²])+)|{BLANK}+")
NEVER = np.iinfo(np.int32).max
CACHED_WORDS = 100_000
CACHED_WORD_CHARS = 40
#: Characters of new words whose lattice is built at once.
LATTICE_CHARS = 50_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PieceTable:
    """A byte-pair model's pieces by length and hash, with their rank: the best-scored merge comes first."""

    def __init__(self, model: bytes):
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(loaded.get_piece_size())
        plain = [i for i in ids if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i) or loaded.is_unused(i))]
        if crossing := [p for p in map(loaded.id_to_piece, plain) if not WORD.fullmatch(p)]:
            raise ValueError(f"the model has pieces that cross words: {crossing[:5]}")
        self.byte_ids = np.array([loaded.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.bytes = [b"" if loaded.is_control(i) else bytes([int(loaded.id_to_piece(i)[1:-1], 16)]) if loaded.is_byte(i) else loaded.id_to_piece(i).replace(BLANK, " ").encode() for i in ids]
        scores = {i: loaded.get_score(i) for i in plain}
        ranks = {s: n for n, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.tied = np.zeros(len(ranks), bool)
        by_length: dict[int, list[int]] = {}
        seen = set()
        for i in plain:
            self.tied[ranks[scores[i]]] |= scores[i] in seen
            seen.add(scores[i])
            by_length.setdefault(len(loaded.id_to_piece(i)), []).append(i)
        self.longest = max(by_length)
        self.lengths = {}
        for length, members in by_length.items():
            letters = np.array([[ord(c) for c in loaded.id_to_piece(i)] for i in members], np.uint32)
            hashes = np.zeros(len(members), np.uint64)
            for column in letters.T:
                hashes = (hashes + column + np.uint64(1)) * _FACTOR
            order = np.argsort(hashes)
            self.lengths[length] = hashes[order], letters[order], np.array(members, np.int32)[order], np.array([ranks[scores[i]] for i in members], np.int32)[order]


def lattice(letters: np.ndarray, ends: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Rank and id of the piece at [length, start] for every substring within a word.

    `letters` holds the words' code points in a row; ends[i] is where i's word ends.
    """
    n = len(letters)
    rank = np.full((table.longest + 1, n), NEVER, np.int32)
    piece = np.full((table.longest + 1, n), -1, np.int32)
    start, hashes = np.arange(n), np.zeros(n, np.uint64)
    for length in range(1, table.longest + 1):
        inside = start + length <= ends[start]
        start, hashes = start[inside], hashes[inside]
        hashes = (hashes + letters[start + length - 1] + np.uint64(1)) * _FACTOR
        if length in table.lengths and len(start):
            known, spelled, ids, ranks = table.lengths[length]
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[at] == hashes)
            hit = hit[(spelled[at[hit]] == letters[start[hit, None] + np.arange(length)]).all(1)]
            rank[length, start[hit]], piece[length, start[hit]] = ranks[at[hit]], ids[at[hit]]
    return rank, piece


def fold(rank: np.ndarray, firsts: np.ndarray, ends: np.ndarray, tied: np.ndarray) -> np.ndarray:
    """Length of the final part at each start, 0 where none starts. Words begin at `firsts`."""
    n, longest = rank.shape[1], rank.shape[0] - 1
    size = np.ones(n, np.int64)
    part = np.arange(n)  # starts of the parts of words that may still merge
    while len(part):
        following = np.append(part[1:], -1)
        joined = np.where(part + size[part] < ends[part], size[part] + size[following], longest + 1)
        ranks = np.where(joined <= longest, rank[np.minimum(joined, longest), part], NEVER)
        word = np.flatnonzero(np.append(True, ends[part[1:]] != ends[part[:-1]]))
        best = np.repeat(np.minimum.reduceat(ranks, word), np.diff(np.append(word, len(part))))
        chosen = np.flatnonzero((ranks == best) & (best != NEVER))
        # Of overlapping merges of the same piece every other one counts, from the left.
        run = np.append(True, np.diff(chosen) != 1) if len(chosen) else np.zeros(0, bool)
        within = np.arange(len(chosen)) - np.maximum.accumulate(np.where(run, np.arange(len(chosen)), 0)) if len(chosen) else chosen
        # Pieces that share their score merge one at a time, the leftmost first.
        leftmost = np.append(True, ends[part[chosen[1:]]] != ends[part[chosen[:-1]]]) if len(chosen) else run
        chosen = chosen[np.where(tied[best[chosen]], leftmost, within % 2 == 0)]
        size[part[chosen]] = joined[chosen]
        size[part[chosen + 1]] = 0
        part = part[(best != NEVER) & (size[part] > 0)]
    return size


class PieceEncoder:
    """Encodes texts word by word and keeps a bounded number of words' pieces."""

    def __init__(self, model: bytes):
        self.table = PieceTable(model)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for null and empty texts."""
        words = [WORD.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.older, self.known = {w: p for w, p in self.known.items() if len(w) <= CACHED_WORD_CHARS}, {}
        new = {w: None for w in dict.fromkeys(chain.from_iterable(words)) if w not in self.known}
        for w in [w for w in new if w in self.older]:
            self.known[w] = self.older[w]
            del new[w]
        waiting, chars = [], 0
        for w in new:
            waiting.append(w)
            chars += len(w)
            if chars >= LATTICE_CHARS:
                self._learn(waiting)
                waiting, chars = [], 0
        self._learn(waiting)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, text)), np.int32) for text in words]

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(w) for w in words])
        last = np.cumsum(sizes)
        ends = np.repeat(last, sizes)
        rank, piece = lattice(letters, ends, self.table)
        size = fold(rank, last - sizes, ends, self.table.tied)
        starts = np.flatnonzero(size)
        ids = piece[size[starts], starts]
        for n in np.flatnonzero(ids < 0)[::-1]:  # characters without a piece are spelled in bytes
            spelled = self.table.byte_ids[list(chr(letters[starts[n]]).encode("utf-8", "replace"))]
            ids = np.concatenate([ids[:n], spelled, ids[n + 1 :]])
            starts = np.concatenate([starts[:n], np.repeat(starts[n], len(spelled)), starts[n + 1 :]])
        cuts = np.searchsorted(starts, np.append(last - sizes, last[-1])) * 4
        data = ids.astype(np.int32).tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, cuts, cuts[1:], strict=False))


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    """The same encoder for all tasks of a worker, so that they share what it has computed."""
    return PieceEncoder(model)


def _shipped(rows: DataFrame, model_file: str):
    """The model for all tasks: one file of a few hundred KB."""
    with open(model_file, "rb") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: key, piece_ids and the columns `keep`, as the model's own library encodes.

    Null and empty texts have no pieces. Repeated rows each keep their row.
    """
    shipped = _shipped(docs, model_file)

    def start():
        encoder = _encoder(shipped.value)

        def convert(keys, texts, *kept):
            encoded = encoder.encode(texts)
            offsets = np.cumsum([0, *map(len, encoded)])
            return [keys, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *encoded]))), *kept]

        return convert

    rows = docs.select(key, text, *keep)
    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[2:])
    return map_rows(rows, f"`{key}` {rows.schema[key].dataType.simpleString()}, piece_ids array<int>{kept}", start)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """All columns and `decoded`, the text that the ids stand for; null ids give null, none an empty text."""
    shipped = _shipped(encoded, model_file)
    place = encoded.columns.index(ids)

    def start():
        spelled = pa.array(_encoder(shipped.value).table.bytes, pa.binary())

        def convert(*columns):
            pieces = columns[place]
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)])
            parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spelled.take(pieces.flatten()), mask=pieces.is_null())
            texts = pc.binary_join(parts, b"").to_pylist()
            return [*columns, [None if t is None else t.decode("utf-8", "replace").removeprefix(" ") for t in texts]]

        return convert

    return map_columns(encoded, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields) + ", decoded string", start)
