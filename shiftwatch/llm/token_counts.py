"""Exact token counts at every prefix of a text.

A byte-pair encoding is fixed by its neighbours: a token sequence is the
encoding of a string exactly if each adjacent pair of tokens stays as it is
when that pair alone is encoded. So the encoding of a prefix is the encoding
of a shorter prefix plus one last token, and dynamic programming over the
prefixes yields the count at each of them. Counts answer "how many tokens are
the first n characters" and "how much text fits a budget" without encoding again.

A text is cut into units that no token crosses, whatever the prefix. The table
of a unit is computed once and kept in a bounded cache; a text's table is the
running sum over its units.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from itertools import accumulate
from operator import sub

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.rows import map_rows

#: White space with the run that follows it; contractions only where the encoding splits them off.
UNIT = regex.compile(r"(?:\s*[^\S ])?'(?:s|t|re|ve|m|ll|d)|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+")
#: The byte-level split of the encoding.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_UNITS = 400_000
CACHED_UNIT_CHARS = 40
CACHED_PAIRS = 500_000
#: The rank of a merge that doesn't exist.
NEVER = 1 << 40


class _Units(dict):
    """Unit to its count changes, one int32 per character; the older half goes when it is full."""

    def __init__(self, compute):
        self.compute, self.older = compute, {}

    def __missing__(self, unit: str) -> bytes:
        found = self.older.get(unit)
        if found is None:
            counts = self.compute(unit)
            found = array("i", map(sub, counts, [0, *counts])).tobytes()
        if len(unit) <= CACHED_UNIT_CHARS:
            if len(self) >= CACHED_UNITS:
                self.older = dict(self)
                self.clear()
            self[unit] = found
        return found


class PrefixCounter:
    """Counts tokens at every prefix, as a byte-level BPE in tokenizers' JSON format gives them."""

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        to_byte = {c: b for b, c in _byte_letters().items()}
        as_bytes = functools.cache(lambda s: bytes(to_byte[c] for c in s))
        merges = (m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(merges)}
        self.halves = {a + b: (i, (a, b)) for (a, b), i in self.ranks.items()}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.tokens = {as_bytes(t) for t in described["model"]["vocab"] if all(c in to_byte for c in t)}
        self.longest = max(map(len, self.tokens))
        self.special = [t["content"] for t in described.get("added_tokens", [])]
        self.at_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.units = _Units(self._unit)

    def counts(self, text: str) -> np.ndarray:
        """Token counts of text[:1], text[:2], ... up to the whole text."""
        parts, start, done = [], 0, 0
        for special in self.at_special.finditer(text):
            before = self._plain(text[start : special.end() - 1])
            size = special.start() - start
            whole = done + (int(before[size - 1]) if size else 0) + 1
            parts += [before + done, np.array([whole], np.int32)]
            start, done = special.end(), whole
        parts.append(self._plain(text[start:]) + done)
        return np.concatenate(parts)

    def _plain(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.units.__getitem__, UNIT.findall(text))), np.int32).cumsum(dtype=np.int32)

    def _unit(self, unit: str) -> list[int]:
        body = unit.lstrip() if not unit.isspace() else ""
        space = unit[: len(unit) - len(body)]
        if body[:1] == "'" and len(body) > 1 and space[-1:] != " ":  # a contraction is split otherwise while incomplete
            return [sum(self._piece(p)[-1] for p in SPLIT.findall(unit[:n])) for n in range(1, len(unit) + 1)]
        counts = self._piece(space)
        if body:
            apart = counts[-2] if len(space) > 1 else 0
            if space[-1:] == " ":
                counts += [apart + n for n in self._piece(" " + body)[1:]]
            else:
                apart += self._piece(space[-1])[-1] if space else 0
                counts += [apart + n for n in self._piece(body)]
        return counts

    def _piece(self, piece: str) -> list[int]:
        """Counts at each character's end of one piece of the split."""
        data = piece.encode("utf-8", "replace")
        last, count = [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in self.tokens and self._apart(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        ends = accumulate(len(c.encode("utf-8", "replace")) for c in piece) if len(data) > len(piece) else range(1, len(data) + 1)
        return [count[e] for e in ends]

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens are the encoding of their joined bytes.

        Merges run by rank. Follow the parts next to the boundary as they grow:
        the tokens stay apart unless a merge across comes before both parts' own.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stay(self._edge(left, 1), self._edge(right, 0)) if left else True
        return known

    def _stay(self, left: list[tuple[bytes, int]], right: list[tuple[bytes, int]]) -> bool:
        i = j = 0
        while True:
            (a, a_next), (b, b_next) = left[i], right[j]
            across = self.ranks.get((a, b), NEVER)
            if across < a_next and across <= b_next and across < NEVER:
                return False
            if a_next == b_next == NEVER:
                return True
            if a_next <= b_next:
                i += 1
            else:
                j += 1

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts at one end of a token as merges build it, each with the rank of its next merge."""
        found = self.edges.get((token, side))
        if found is None:
            part, following, found = token, NEVER, []
            while True:
                found.append((part, following))
                if part not in self.halves:
                    break
                following, halves = self.halves[part]
                part = halves[side]
            found.reverse()
            self.edges[token, side] = found
        return found


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PrefixCounter:
    """The same counter for all tasks of a worker, so that they share what it has computed."""
    return PrefixCounter(tokenizer_json)


def _shipped(docs: DataFrame, tokenizer_file: str):
    """The tokenizer's description for all tasks: one file of a few MB."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, token_counts) per document; element n is the count of the first n + 1 characters.

    A null or empty text has an empty array. Repeated rows each keep their row.
    """
    shipped = _shipped(docs, tokenizer_file)

    def start():
        counter = _counter(shipped.value)
        return lambda keys, texts: [keys, [counter.counts(t or "") for t in texts]]

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), f"`{key}` {kind}, token_counts array<int>", start)


def token_budgets(docs: DataFrame, tokenizer_file: str, budget: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its size, token count and the longest prefix within `budget` tokens.

    Columns: key, n_bytes (UTF-8), n_tokens, over_limit (more than `budget`
    tokens) and fitting_chars, read off the counts at every prefix. A null text
    counts as empty: zeros and false. Repeated rows each keep their row.
    """
    shipped = _shipped(docs, tokenizer_file)

    def start():
        counter = _counter(shipped.value)

        def convert(keys, texts):
            totals, fitting = [], []
            for t in texts:
                counts = counter.counts(t) if t else np.zeros(0, np.int32)
                totals.append(int(counts[-1]) if t else 0)
                fitting.append(len(counts) if totals[-1] <= budget else int(np.flatnonzero(counts <= budget)[-1]) + 1 if budget else 0)
            return [keys, [len(t.encode()) if t else 0 for t in texts], totals, [n > budget for n in totals], fitting]

        return convert

    kind = docs.schema[key].dataType.simpleString()
    return map_rows(docs.select(key, text), f"`{key}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_chars bigint", start)


def default_tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
