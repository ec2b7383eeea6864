"""License notices in documents: phrases, and text blocks that contain a notice template.

Templates are matched by an exact set-similarity join. The blocks for a template
are all stretches of words within a paragraph, however its lines are wrapped,
that are no longer than the template's length divided by `threshold`. A block
matches if it holds at least `threshold` of the template's distinct words.
Words are ordered from the corpus-wide rarest to the most frequent. Then every
match holds one of the template's few rarest words (prefix filter). Around each
of these, enough template words must stand within reach (length filter), without
counting those that are rarer still (position filter). What passes is compared
stretch by stretch.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.rows import map_rows, text_bytes

#: Phrases that name a license, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Kinds and versions of Creative Commons licenses.
_COMMONS = [(kind, version) for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]

#: Wordings by which texts and files declare their license, with their labels.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "under the terms of the gnu general public license as published by the free software foundation either version 3": "gpl-3.0",
    "under the terms of the gnu general public license as published by the free software foundation either version 2": "gpl-2.0",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistributions of source code must retain the above copyright notice this list of conditions": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this text is available under cc by 4 0": "cc-by-4.0",
    **{f"licensed under cc {kind} {version}".replace("-", " ").replace(".", " "): f"cc-{kind}-{version}" for kind, version in _COMMONS},
    "all rights reserved": "all-rights-reserved",
}

#: Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class Stretch(NamedTuple):
    """Words from `start` to before `end` that hold a template, ordered by how close they come to it."""

    share: float
    verbatim: bool
    template_words: int
    start: int
    end: int
    template: int

    @property
    def closeness(self) -> tuple[float, bool, int]:
        """Share of the template's words; then, whether they stand as in the template; then, the template's length."""
        return self[:3]


class TemplateIndex:
    """Templates by the rarest of their words, for probing texts."""

    def __init__(self, templates: Mapping[str, str], frequency: Mapping[bytes, int], threshold: float):
        self.labels = list(templates.values())
        self.templates = [words_of(t.encode()) for t in templates]
        self.reach = [max(len(words), int(len(words) / threshold + 1e-9)) for words in self.templates]
        self.needed = [max(1, math.ceil(threshold * len(set(words)) - 1e-9)) for words in self.templates]
        self.vocabulary = {w for words in self.templates for w in words}
        # For each word, the templates it may find, with their words that aren't rarer.
        self.prefixes = defaultdict(list)
        for n, (words, needed) in enumerate(zip(self.templates, self.needed, strict=True)):
            ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            for at in range(len(ordered) - needed + 1):
                self.prefixes[ordered[at]].append((n, frozenset(ordered[at:])))

    def matches(self, words: list[bytes]) -> set[Stretch]:
        """The closest stretch around each place of a template's rarest words."""
        places = [(at, w) for at, w in enumerate(words) if w in self.vocabulary]
        found = set()
        for at, word in places:
            for n, left in self.prefixes.get(word, ()):
                reach, needed = self.reach[n], self.needed[n]
                first = bisect_left(places, at - reach + 1, key=itemgetter(0))
                near = [place for place in places[first : first + 2 * reach - 1] if place[0] < at + reach]
                if len(left.intersection(w for _, w in near)) >= needed:
                    template = self.templates[n]
                    own = [place for place in near if place[1] in template]
                    closest = max(self._stretches(own, at, reach), key=lambda s: (s[0], s[1] - s[2], words[s[1] : s[2]] == template, -s[1]))
                    shared, start, end = closest
                    if shared >= needed:
                        found.add(Stretch(shared / len(set(template)), words[start:end] == template, len(template), start, end, n))
        return found

    @staticmethod
    def _stretches(own: list[tuple[int, bytes]], place: int, reach: int) -> Iterator[tuple[int, int, int]]:
        """Number of different words, start and end of the fullest stretch from each start that holds `place`."""
        for i, (start, _) in enumerate(own):
            if start > place:
                break
            seen, end = set(), place + 1
            for at, word in own[i:]:
                if at >= start + reach:
                    break
                if word not in seen:
                    seen.add(word)
                    end = max(end, at + 1)
            yield len(seen), start, end

    def notices(self, words: list[bytes]) -> tuple[list[Stretch], set[str]]:
        """The stretches that hold a template, and the labels of those that no closer one overlaps.

        Of overlapping stretches with the same template only the closest is given.
        """
        met, labels = [], set()
        taken: dict[int, tuple] = {}
        own = set()
        for stretch in sorted(self.matches(words), key=lambda s: (*(-x for x in s.closeness), s.end - s.start, s.start, s.template)):
            span = range(stretch.start, stretch.end)
            if any((stretch.template, at) in own for at in span):
                continue
            own.update((stretch.template, at) for at in span)
            met.append(stretch)
            if all(taken.get(at, stretch.closeness) == stretch.closeness for at in span):
                taken.update(dict.fromkeys(span, stretch.closeness))
                labels.add(self.labels[stretch.template])
        return met, labels


def paragraphs(text: bytes) -> Iterator[tuple[list[bytes], list[tuple[int, int]]]]:
    """Words of each stretch of lines without a blank one, and where each line starts: its first word and its number."""
    words, lines = [], []
    for n, line in enumerate(text.split(b"\n")):
        if line.strip():
            lines.append((len(words), n))
            words += words_of(line)
        elif words:
            yield words, lines
            words, lines = [], []
    if words:
        yield words, lines


def notices(text: bytes, index: TemplateIndex) -> tuple[list[tuple[int, str, float]], set[str]]:
    """Line number, label and share of each template met, and the labels that no closer one overlaps."""
    met, labels = [], set()
    for words, lines in paragraphs(text):
        if not index.prefixes.keys().isdisjoint(words):
            found, closest = index.notices(words)
            labels |= closest
            met += [(lines[bisect_right(lines, s.start, key=itemgetter(0)) - 1][1], index.labels[s.template], s.share) for s in found]
    return sorted(met), labels


def template_word_frequency(docs: DataFrame, templates: Mapping[str, str], text: str = "text") -> dict[bytes, int]:
    """Number of documents that hold each template word; as many values as the templates have words."""
    vocabulary = frozenset(w for t in templates for w in words_of(t.encode()))

    def start():
        def convert(texts):
            counts = Counter(w for t in texts for w in vocabulary.intersection(words_of(t)))
            return [list(counts), list(counts.values())]

        return convert

    counted = map_rows(docs.select(text_bytes(text)), "word binary, n bigint", start)
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document with the licenses it names or declares.

    Columns: key, n_words, n_base (places of phrases), first_word and last_word
    (smallest and largest start of a phrase in words from 0, else null),
    base_labels (of phrases), labels (also of templates, the closest where blocks overlap;
    both distinct, sorted, comma-joined, empty without any), score (1 with a phrase, else the largest
    share of a template's words in one block, 0 below the threshold) and
    declarations (every template met: number of the line it starts in from 0, label, share). A null text is empty.
    Repeated rows each keep their row.
    """
    frequency = template_word_frequency(docs, templates, text)
    wanted = [(b" " + b" ".join(words_of(p.encode())) + b" ", label) for p, label in phrases.items()]

    def start():
        index = TemplateIndex(templates, frequency, threshold)

        def scan(data: bytes):
            words = words_of(data)
            spaced = b" " + b" ".join(words) + b" "
            places, labels = [], set()
            for phrase, label in wanted:
                at, counted, word = spaced.find(phrase), 0, 0
                while at >= 0:
                    word += spaced.count(b" ", counted, at)
                    places.append(word)
                    labels.add(label)
                    counted, at = at, spaced.find(phrase, at + 1)
            declared, every = [], set(labels)
            if not index.prefixes.keys().isdisjoint(words):
                declared, closest = notices(data, index)
                every |= closest
            score = 1.0 if places else max((share for *_, share in declared), default=0.0)
            first, last = (min(places), max(places)) if places else (None, None)
            return len(words), len(places), first, last, ",".join(sorted(labels)), ",".join(sorted(every)), score, [dict(zip(("line", "label", "share"), d, strict=True)) for d in declared]

        return lambda keys, texts: [keys, *(map(list, zip(*map(scan, texts), strict=True)) if texts else [[]] * 8)]

    kind = docs.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
        "score double, declarations array<struct<line: bigint, label: string, share: double>>"
    )
    return map_rows(docs.select(key, text_bytes(text)), schema, start)
