"""Periodic stretches of words (runs), and texts without the repeats in them.

A run is a stretch of words with smallest period q, at least two periods long,
that no neighbouring word extends. Its period is the length of a Lyndon word in
one of two opposite orders of the words. Grouping suffixes, the first phase of
Baier's suffix sorting, gives the longest Lyndon word at every place. Each of
these is then extended to both sides as far as words recur after its length.

Which order the words have doesn't matter, so they are numbered as they come.
A run of m words holds two equal stretches of m / 2 words. Only words in such
stretches are sorted, as no others can belong to a run.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from shiftwatch.llm.rows import map_rows, text_bytes

#: Words in the shortest run that is reported; "very, very" is ordinary language.
MIN_WORDS = 12

Run = tuple[int, int, int]


def lyndon_lengths(symbols: Sequence[int], descending: bool = False) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Suffixes are grouped by first symbol, and groups are taken from the highest
    down. The members of a group append their word to the nearest place before
    them that is still waiting. Places that got equally many words and were in
    the same group move to a new group, right above the one they leave.
    """
    by_symbol: dict[int, list[int]] = defaultdict(list)
    for place, symbol in enumerate(symbols):
        by_symbol[symbol].append(place)
    members = [by_symbol[s] for s in sorted(by_symbol, reverse=descending)]
    length = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * len(symbols)
    for number, places in enumerate(members):
        for place in places:
            group[place] = number
    # nearest[i + 1] leads to the nearest waiting place up to i; 0 stands for none.
    nearest = list(range(len(symbols) + 1))
    found = [0] * len(symbols)
    current = len(members) - 1
    while current >= 0:
        places = [p for p in members[current] if group[p] == current]
        size = length[current]
        for place in places:
            found[place] = size
            nearest[place + 1] = place
        words: dict[int, int] = {}
        for at in places:
            while nearest[at] != at:
                nearest[at] = at = nearest[nearest[at]]
            if at:
                words[at - 1] = words.get(at - 1, 0) + 1
        moving: dict[tuple[int, int], list[int]] = defaultdict(list)
        for place, count in words.items():
            moving[count, group[place]].append(place)
        for count, old in sorted(moving, reverse=True):  # fewer words end up lower
            new, higher = len(members), above[old]
            members.append(moving[count, old])
            length.append(length[old] + count * size)
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for place in members[new]:
                group[place] = new
        current = below[current]
    return found


def _recurring(data: bytes, a: int, b: int) -> int:
    """How many 4-byte symbols from places a and b on are equal; a is before b."""
    left, same, step, growing = len(data) // 4 - b, 0, 1, True
    while left > same and step:
        size = min(step, left - same)
        x, y = 4 * (a + same), 4 * (b + same)
        if data[x : x + 4 * size] == data[y : y + 4 * size]:
            same += size
            step *= 2 if growing else 1
        else:
            growing, step = False, size // 2
    return same


def runs_of(symbols: Sequence[int], min_words: int = MIN_WORDS) -> set[Run]:
    """(start, length, period) of every run of at least min_words symbols."""
    n, found = len(symbols), set()
    forward, backward = array("I", symbols).tobytes(), array("I", reversed(symbols)).tobytes()
    for descending in (False, True):
        reach: dict[int, int] = {}  # where the last stretch of each period ends
        for start, period in enumerate(lyndon_lengths(symbols, descending)):
            after = start + period
            if after <= reach.get(period, 0):
                continue
            end = after + _recurring(forward, start, after)
            begin = start - _recurring(backward, n - after, n - start)
            reach[period] = end
            if end - begin >= max(min_words, 2 * period):
                found.add((begin, end - begin, period))
    return found


def recurring_stretches(symbols: np.ndarray, text: np.ndarray, words: int) -> Iterator[tuple[int, int]]:
    """(start, end) of stretches made of `words` symbols in a row that occur twice in the same text.

    `text` gives each symbol's text. A few other stretches may be among them, as rows of symbols are hashed.
    """
    last = len(symbols) - words + 1
    if last < 2:
        return
    code = text[:last].astype(np.uint64)
    for k in range(words):
        code = (code ^ (code >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + symbols[k : last + k].astype(np.uint64)
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    twice = np.zeros(last, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    twice &= text[:last] == text[words - 1 :]
    cover = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(cover, np.flatnonzero(twice), 1)
    np.add.at(cover, np.flatnonzero(twice) + words, -1)
    covered = np.cumsum(cover)[:-1] > 0
    new_text = np.diff(text, prepend=-1) != 0
    starts = np.flatnonzero(covered & (new_text | ~np.concatenate(([False], covered[:-1]))))
    ends = np.flatnonzero(covered & np.concatenate((new_text[1:] | ~covered[1:], [True]))) + 1
    yield from zip(starts.tolist(), ends.tolist(), strict=True)


def _without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by blanks, without those that a run holds after its first period."""
    keep = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        keep[start + period : start + length] = bytes(length - period)
    return b" ".join(w for w, k in zip(words, keep, strict=True) if k) if runs else b" ".join(words)


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (doc_id, runs, collapsed), one per row of `docs`, from its columns doc_id and text.

    `runs` lists (start, length, period) by start, then period, counted in words
    from 0; words are parted by ASCII white space. `collapsed` holds the words
    that no run repeats, joined by single blanks. A null or empty text has no
    runs and an empty `collapsed`. Memory is bounded by a batch of texts or the longest text.
    """

    def start():
        def convert(ids: list, texts: list[bytes]) -> list[list]:
            numbers: dict[bytes, int] = {}
            words = [t.split() for t in texts]
            begins = np.cumsum([0, *map(len, words)])
            symbols = np.array([numbers.setdefault(w, len(numbers)) for ws in words for w in ws], np.uint32)
            text = np.repeat(np.arange(len(words)), np.diff(begins))
            runs: list[list[Run]] = [[] for _ in words]
            for first, end in recurring_stretches(symbols, text, max(1, min_words // 2)):
                if end - first >= min_words:
                    number = text[first]
                    offset = int(first - begins[number])
                    runs[number] += ((offset + s, n, p) for s, n, p in runs_of(symbols[first:end].tolist(), min_words))
            for found in runs:
                found.sort(key=lambda run: (run[0], run[2]))
            as_rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            return [ids, as_rows, [_without_repeats(w, r).decode() for w, r in zip(words, runs, strict=True)]]

        return convert

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return map_rows(docs.select("doc_id", text_bytes()), schema, start)
