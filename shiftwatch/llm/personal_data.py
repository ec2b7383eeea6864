"""Personal data in texts: exact patterns, and a skip-chain model for what they miss.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. The model is a conditional random field over the tokens that hold a
digit or @. Neighbours are linked, and so is each token to the previous one
with the same letters and digits, and to the previous one where the same seven
digits end, however far apart and however grouped. Messages pass along these
links until the labels agree, so a number that is plainly a phone number in one
place is found where it is written without its prefix.

Its factors are learnt one kind at a time from counts over all documents, with
the patterns' finds as labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwatch.llm.rows import map_rows

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
ROUNDS = 10
#: Distinct feature combinations that the factors are fitted to; the most frequent ones.
FITTED_COMBINATIONS = 20_000
#: Shorter tokens and numbers repeat by chance.
LINKED_CHARS = 7

_ANY = re.compile(r"[0-9@]")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]  # number of the kind, start, end in code points


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    return sum(n if i % 2 == 0 else n * 2 - 9 * (n > 4) for i, n in enumerate(map(int, reversed(digits)))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed finds, leftmost and apart within each kind, ordered by kind and start."""
    if not _ANY.search(text):
        return []
    return [*_emails(text), *_ips(text), *_cards(text), *((3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15)]


def _emails(text: str) -> Iterator[Span]:
    at, last = 0, text.rfind("@")
    while at < last and (local := _LOCAL.search(text, at)):
        domain = _DOMAIN.match(text, local.end())
        if domain:
            yield 0, local.start(), domain.end()
        at = domain.end() if domain else local.end()


def _ips(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        if run[0].count(".") < 3:
            continue
        parts, at = run[0].split("."), run.start()
        for n in range(0, len(parts) - 3, 4):  # a match takes four numbers, the next starts after it
            size = len(".".join(parts[n : n + 4]))
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts[n : n + 4]):
                yield 1, at, at + size
            at += size + 1


def _cards(text: str) -> Iterator[Span]:
    for m in _GROUPED.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            yield 2, m.start(), m.end()


@dataclass
class Tokens:
    """Tokens with a digit or @ of one text, the patterns' label of each, and their links."""

    spans: list[tuple[int, int]]
    labels: list[int]
    shapes: list[str]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]


def tokens_of(text: str, found: list[Span]) -> Tokens:
    """Tokens in order; a token has the label of the find that it overlaps first."""
    out = Tokens([], [], [], [], [])
    order, last = sorted((start, end, kind + 1) for kind, start, end in found), {}
    at, ends, run = 0, {}, []
    for n, m in enumerate(_TOKEN.finditer(text)):
        while at < len(order) and order[at][1] <= m.start():
            at += 1
        out.labels.append(order[at][2] if at < len(order) and order[at][0] < m.end() else 0)
        if n and text[out.spans[-1][1] : m.start()].isspace():
            out.chain.append((n - 1, n))
        else:
            run = []
        out.spans.append(m.span())
        out.shapes.append(_shape(m[0]))
        same = "".join(filter(str.isalnum, m[0])).lower()
        if len(same) >= LINKED_CHARS:
            if same in last:
                out.skip.append((last[same], n))
            last[same] = n
        # A number may go on over several tokens, but not past letters. `run` are those that hold its last digits.
        digits = "" if any(map(str.isalpha, same)) else _NOT_DIGIT.sub("", same)
        run = [*run, (n, digits)] if digits else []
        while sum(len(d) for _, d in run[1:]) >= LINKED_CHARS:
            run = run[1:]
        end = "".join(d for _, d in run)[-LINKED_CHARS:]
        if len(end) == LINKED_CHARS:
            before = ends.get(end, n)
            if before < run[0][0]:
                out.skip += [(before, part) for part, _ in run if (before, part) not in out.skip[-1:]]
            ends[end] = n
    return out


def _shape(token: str) -> str:
    """What a token is made of: digits, letters and marks, large counts together."""
    digits = sum(map(str.isdigit, token))
    if 16 <= digits <= 19 and not passes_luhn(_NOT_DIGIT.sub("", token)):
        return "failed check digit"
    letters = min(4, sum(map(str.isalpha, token)))
    return f"{min(digits, 20)}d{letters}a" + "".join(f"{mark}{min(4, token.count(mark))}" for mark in "@.-+(=:/" if mark in token)


def _contexts(tokens: Tokens) -> list[tuple[str, str, str]]:
    """Each token's shape with its neighbours' shapes; empty for plain words."""
    before, after = [""] * len(tokens.shapes), [""] * len(tokens.shapes)
    for a, b in tokens.chain:
        before[b], after[a] = tokens.shapes[a], tokens.shapes[b]
    return list(zip(before, tokens.shapes, after, strict=True))


@dataclass
class SkipChainModel:
    """Factors of the random field, as logarithms."""

    weights: dict[tuple[int, str], np.ndarray]
    bias: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def own(self, contexts: list[tuple[str, str, str]]) -> np.ndarray:
        none = np.zeros(len(LABELS))
        return np.array([self.bias + sum(self.weights.get(f, none) for f in enumerate(c)) for c in contexts]).reshape(-1, len(LABELS))

    def probabilities(self, tokens: Tokens) -> np.ndarray:
        """Label probabilities of each token by loopy message passing; the patterns' finds are given."""
        own = self.own(_contexts(tokens))
        given = np.flatnonzero(tokens.labels)
        own[given] = -30.0
        own[given, np.array(tokens.labels)[given]] = 0.0
        links = np.array(tokens.chain + tokens.skip, np.int64).reshape(-1, 2)
        factors = np.concatenate([np.broadcast_to(self.chain, (len(tokens.chain), *self.chain.shape)), np.broadcast_to(self.skip, (len(tokens.skip), *self.skip.shape))])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        factors = np.concatenate([factors, factors.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(ROUNDS if len(links) else 0):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = _log_sum((total[source] - messages[back])[:, :, None] + factors, 1)
            messages = sent - _log_sum(sent, 1)[:, None]
        np.add.at(own, target, messages)
        return np.exp(own - _log_sum(own, 1)[:, None])

    def spans(self, text: str, least: float = 0.5) -> tuple[list[Span], list[Span]]:
        """The patterns' finds, and further ones apart from them whose kind has a probability above `least`."""
        found = pattern_spans(text)
        if not _ANY.search(text):
            return found, []
        tokens = tokens_of(text, found)
        if not tokens.spans:
            return found, []
        chance = self.probabilities(tokens)
        more: list[Span] = []
        for n, (start, end) in enumerate(tokens.spans):
            label = int(chance[n].argmax())
            if tokens.labels[n] or not label or chance[n, label] <= least:
                continue
            end = start + len(text[start:end].rstrip(".,;:!?'\""))
            if more and more[-1][0] == label - 1 and text[more[-1][2] : start].isspace():
                more[-1] = (label - 1, more[-1][1], end)
            else:
                more.append((label - 1, start, end))
        return found, sorted(more)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis))


def learn_model(docs: DataFrame, steps: int = 200, text: str = "text") -> SkipChainModel:
    """Fit the factors to counts over all documents, with the patterns' finds as labels.

    What reaches the driver is bounded: the counts of the FITTED_COMBINATIONS most
    frequent combinations of neighbouring shapes and label, and of label pairs.
    Without documents every token is `other`.
    """

    def start():
        def convert(texts):
            counts: Counter = Counter()
            for t in texts:
                if t and _ANY.search(t):
                    tokens = tokens_of(t, pattern_spans(t))
                    counts.update(("own", *c, label) for c, label in zip(_contexts(tokens), tokens.labels, strict=True))
                    for name, links in (("chain", tokens.chain), ("skip", tokens.skip)):
                        counts.update((name, str(tokens.labels[a]), "", "", tokens.labels[b]) for a, b in links)
            return [*(map(list, zip(*counts, strict=True)) if counts else [[]] * 5), list(counts.values())]

        return convert

    columns = ["factor", "a", "b", "c", "label"]
    counted = map_rows(docs.select(text), "factor string, a string, b string, c string, label int, n bigint", start).groupBy(*columns).agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.col("factor") == "own", F.desc("n"), *columns).limit(FITTED_COMBINATIONS).collect()
    pairs = {name: np.zeros((len(LABELS), len(LABELS))) for name in ("chain", "skip")}
    for r in rows:
        if r.factor != "own":
            pairs[r.factor][int(r.a), r.label] += r.n
            pairs[r.factor][r.label, int(r.a)] += r.n
    # How much more often two labels meet than by chance; one more of each, so that unseen pairs say nothing.
    factors = {name: np.log((p + 1) / (np.outer(p.sum(1), p.sum(0)) / max(p.sum(), 1) + 1)) for name, p in pairs.items()}
    own = [r for r in rows if r.factor == "own"]
    features = {f: n for n, f in enumerate(dict.fromkeys(f for r in own for f in enumerate((r.a, r.b, r.c))))}
    at = np.array([[features[f] for f in enumerate((r.a, r.b, r.c))] for r in own], np.int64).reshape(-1, 3)
    n, label = np.array([r.n for r in own], float), np.array([r.label for r in own], np.int64)
    weights, bias = np.zeros((len(features), len(LABELS))), np.zeros(len(LABELS))
    bias[0] = 2.0
    scale, wanted = np.full(weights.shape, 1e-6), np.eye(len(LABELS))[label]
    share = n / max(n.sum(), 1)
    for _ in range(steps if len(own) else 0):
        score = bias + weights[at].sum(1)
        error = (np.exp(score - _log_sum(score, 1)[:, None]) - wanted) * share[:, None]
        change = np.zeros_like(weights)
        np.add.at(change, at.ravel(), np.repeat(error, 3, axis=0))
        change += 1e-6 * weights
        scale += change**2
        weights -= 0.3 * change / np.sqrt(scale)
    return SkipChainModel({f: weights[i] for f, i in features.items()}, bias, factors["chain"], factors["skip"])


def find_personal_data(docs: DataFrame, model: SkipChainModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key and the spans that patterns and model find.

    base and more are arrays of (kind, start, end), in code points with the end
    exclusive, ordered by kind as in KINDS, then start. Null and empty texts have
    none. Repeated rows each keep their row.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        named = lambda spans: [{"kind": KINDS[kind], "start": a, "end": b} for kind, a, b in spans]
        return lambda keys, texts: [keys, *(map(list, zip(*(map(named, shipped.value.spans(t or "")) for t in texts), strict=True)) if texts else ([], []))]

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_rows(docs.select(key, text), f"`{key}` {docs.schema[key].dataType.simpleString()}, base {spans}, more {spans}", start)


def redact(docs: DataFrame, model: SkipChainModel, text: str = "text") -> DataFrame:
    """The same rows and columns with each find in the text replaced by its kind, like `<EMAIL>`."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def start():
        def clean(t):
            if not t or not _ANY.search(t):
                return t
            parts, at = [], 0
            for first, end, kind in sorted((a, b, kind) for spans in shipped.value.spans(t) for kind, a, b in spans):
                if end > at:  # where finds overlap, the first one names the place
                    parts += [t[at:first], f"<{KINDS[kind].upper()}>"] if first >= at else []
                    at = end
            return "".join([*parts, t[at:]])

        return lambda *columns: [*columns[:place], [clean(t) for t in columns[place]], *columns[place + 1 :]]

    return map_rows(docs, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields), start)
