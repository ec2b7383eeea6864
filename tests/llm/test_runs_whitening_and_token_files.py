"""Runs of words, whitened vectors and stored token ids against plain versions on small rows."""
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shiftwatch.llm import periodic_runs, token_files, whitening


def longest_lyndon_words(symbols):
    """The next smaller suffix ends the longest Lyndon word at each place."""
    return [next((j for j in range(i + 1, len(symbols)) if symbols[j:] < symbols[i:]), len(symbols)) - i for i in range(len(symbols))]


def plain_runs(symbols, least):
    """Every stretch that recurs after p places, as long as it goes, with no shorter period."""
    found = set()
    for p in range(1, len(symbols) // 2 + 1):
        start = 0
        while start + p < len(symbols):
            end = start
            while end + p < len(symbols) and symbols[end] == symbols[end + p]:
                end += 1
            run = symbols[start : end + p]
            if len(run) >= max(least, 2 * p) and all(run[q:] != run[:-q] for q in range(1, p)):
                found.add((start, len(run), p))
            start = max(end, start + 1)
    return found


def some_sequences(count, longest):
    rng = random.Random(1)
    for _ in range(count):
        symbols = rng.choices(range(rng.choice((1, 2, 3, 5))), k=rng.randrange(longest))
        yield symbols if rng.random() < 0.7 else (symbols[:7] * longest)[: len(symbols)]


def test_lyndon_words_and_runs_equal_plain_search():
    for symbols in some_sequences(1500, 32):
        assert periodic_runs.lyndon_lengths(symbols) == longest_lyndon_words(symbols)
        assert periodic_runs.lyndon_lengths(symbols, descending=True) == longest_lyndon_words([-s for s in symbols])
        assert periodic_runs.runs_of(symbols, 4) == plain_runs(symbols, 4)


def test_runs_of_texts(spark):
    texts = [" ".join("abcde"[s] for s in symbols) for symbols in some_sequences(300, 60)]
    texts += [None, "", " \t\n", "of " * 50_000, "a\x85b " * 12, texts[-1]]
    docs = [(n, t, "other") for n, t in enumerate(texts)] + [(None, "x " * 12, None)]
    found = {r.doc_id: r for r in periodic_runs.find_runs(spark.createDataFrame(docs, "doc_id long, text string, runs string"), 6).collect()}
    assert len(found) == len(docs)
    for n, text in enumerate(texts[:302]):
        words = (text or "").split(" ") if text else []
        expected = sorted(plain_runs(words, 6), key=lambda r: (r[0], r[2]))
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert list(map(tuple, found[n].runs)) == expected
        assert found[n].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert found[302].runs == [] and found[302].collapsed == ""
    assert list(map(tuple, found[303].runs)) == [(0, 50_000, 1)] and found[303].collapsed == "of"
    assert list(map(tuple, found[304].runs)) == [(0, 12, 1)] and found[304].collapsed == "a\x85b"
    assert list(map(tuple, found[None].runs)) == [(0, 12, 1)]


SPECTRA = {
    "even": np.linspace(1, 100, 40),
    "many decades": 10.0 ** np.linspace(-5, 5, 40),
    "all equal": np.full(40, 5.0),
    "few directions": np.r_[np.zeros(30), np.arange(1, 11)],
    "crowded below": np.r_[1 + np.linspace(0, 1e-3, 35), 2, 5, 9, 9, 50],
    "none": np.zeros(40),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs(name):
    true = np.sort(SPECTRA[name])[::-1]
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(40, 40)))[0]
    matrix = (turn * true) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert [whitening.count_below(matrix, shift) for shift in (0.5, 4.99, 60.3)] == [(true < shift).sum() for shift in (0.5, 4.99, 60.3)]
    values, vectors = whitening.leading_eigenpairs(matrix, 16)
    assert len(values) == min(16, (true > 0).sum())
    np.testing.assert_allclose(values, true[: len(values)], rtol=1e-9)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(true[0], 1))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * 50).astype(int) + 1_000_000
    rows = [(n, v.tolist(), "other") for n, v in enumerate(vectors)]
    rows += [(900 + n, vectors[0].tolist(), None) for n in range(50)] + [(1000, None, None), (0, vectors[0].tolist(), None)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<bigint>, whitened string")
    learnt = whitening.learn_whitening(frame, components=3)
    distinct = np.unique(vectors, axis=0)
    assert learnt.n == len(distinct) and learnt.sums == distinct.sum(axis=0).tolist() and learnt.identity_error < 1e-12
    variances = np.sort(np.linalg.eigvalsh(np.cov(distinct.T, bias=True)))[::-1]
    np.testing.assert_allclose(learnt.explained, variances[:3] / variances.sum(), rtol=1e-9)
    found = whitening.whiten(frame, learnt).collect()
    assert len(found) == len(rows) - 1
    white = {r.vec_id: r.whitened for r in found}
    once = np.array([white[n] for n in np.unique(vectors, axis=0, return_index=True)[1]])
    np.testing.assert_allclose(np.cov(once.T, bias=True), np.eye(3), atol=1e-10)
    apart = {n: sum((learnt.n * x - s) ** 2 for x, s in zip(v.tolist(), learnt.sums)) for n, v in enumerate(vectors)}
    assert {r.vec_id: int(r.deviation) for r in found if r.vec_id < 300} == apart


def test_whitening_few_vectors(spark):
    frame = spark.createDataFrame([(1, [3, 4]), (2, [3]), (3, None)], "vec_id long, vector array<bigint>")
    learnt = whitening.learn_whitening(frame)  # they differ in one direction only
    assert len(learnt.explained) == 1
    assert sorted(round(r.whitened[0] ** 2, 9) for r in whitening.whiten(frame, learnt).collect()) == [1, 1]
    assert whitening.learn_whitening(frame.limit(1)).explained == []
    assert whitening.learn_whitening(frame.where("vec_id = 3")) is None


def test_compressed_ids_come_back_whole_and_in_parts(monkeypatch):
    monkeypatch.setattr(token_files, "FREQUENT", 2)
    rng = np.random.default_rng(4)
    cases = [rng.integers(0, kinds, size) for kinds in (1, 2, 5, 300) for size in (0, 1, 2, 3, 50, 3000)] + [np.tile(rng.integers(0, 50_000, 40), 70)]
    for ids in cases:
        symbols, rules, lengths, first = token_files.compress(ids.astype(np.uint32))
        block = token_files.Block(symbols.tobytes(), rules.tobytes(), lengths.tobytes(), first)
        assert token_files.expand(symbols, rules, first).tolist() == ids.tolist()
        assert block.all_ids().tolist() == ids.tolist()
        for start, end in rng.integers(0, len(ids) + 1, (20, 2)):
            if start < end:
                assert block.ids(start, end).tolist() == ids[start:end].tolist()
    assert len(symbols) < 10 and lengths.max() > 1000


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_stored_documents_hold_the_library_s_ids(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(token_files, "IDS_PER_BLOCK", 500)
    rng = random.Random(5)
    letters = ["a", "B", "é", "É", "ß", "ÿ", "x́", "İ", "Σ", "б", "中", "1", "²", "'s", "'", "'LL", "<", "|", ".", "!!", "\x85", "\xa0", "\x1c", "\n", " ", "  ", "<|endoftext|>", "🙂", "×", "µ"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(600)] + [None, "", "the river " * 30_000, "The cat's hat isn't 42, is it?"]
    docs = [(n * 7 % 1009, t, "x") for n, t in enumerate(texts)] + [(None, "no key", None), (7, texts[1], "x")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    token_files.write_token_files(spark.createDataFrame(docs, "doc_id long, text string, keys string").repartition(5), f"{tmp_path}/ids", path, end_id=1)
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(path), 0
    expected = {(k, t or ""): library.encode(t or "", add_special_tokens=False).ids + [1] for k, t, _ in docs}
    assert [r.doc_id for r in found] == sorted((k for k, _, _ in docs), key=lambda k: (k is not None, k))
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and ids in [v for (k, _), v in expected.items() if k == row.doc_id]
        start += len(ids)
    some = token_files.read_token_files(spark, f"{tmp_path}/ids", only=[7, 14, 5000]).collect()
    assert sorted((r.doc_id, r.start, r.ids) for r in some) == sorted((r.doc_id, r.start, r.ids) for r in found if r.doc_id in (7, 14))
    assert token_files.read_token_files(spark, f"{tmp_path}/ids", only=[]).count() == 0
