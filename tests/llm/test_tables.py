"""Near duplicates, search, mixing, URL verdicts, quality rules and the pipeline on small tables."""
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftwatch.llm import components, quality_rules, simhash, source_mixing, url_filter, vector_search


def groups_of(nodes, near):
    """Smallest node that each node reaches, by plain search."""
    found = {}
    for first in sorted(nodes):
        waiting = [first] if first not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = first
                waiting += [other for other in nodes if other not in found and near(node, other)]
    return found


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(n, n + 1) for n in range(100, 140)] + [(7, n) for n in range(8, 30)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)] + [(1, 1), (None, 2)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = {frozenset(p) for p in links if None not in p and p[0] != p[1]}
    assert {r.node: r.component for r in found} == groups_of({n for p in real for n in p}, lambda a, b: frozenset((a, b)) in real)
    assert len(found) == len({r.node for r in found})
    assert components.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("part", [simhash.BUCKET_PART, 8])
def test_near_links_equal_comparing_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "BUCKET_PART", part)
    rng = random.Random(6)
    bits = {rng.choice((0, 1 << 63, 12345678901234567890)) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(150)}
    signed = {b: b - (1 << 64) if b >> 63 else b for b in bits}
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed.values()], "bits long"), 4)
    linked = {frozenset(r) for r in links.collect()}
    near = lambda a, b: (a ^ b).bit_count() <= 4
    expected = groups_of(bits, near)
    found = groups_of(bits, lambda a, b: frozenset((signed[a], signed[b])) in linked)
    assert found == expected


def test_near_duplicates(spark):
    text = " ".join(f"word{n}" for n in range(400))
    docs = [(5, text), (3, text.upper()), (9, text + " more"), (9, text + " more"), (2, "quite another text with some words"), (8, None), (6, " \n"), (None, "null id")]
    found = simhash.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter({(5, 3): 1, (3, 3): 1, (9, 3): 2, (2, 2): 1, (8, 6): 1, (6, 6): 1, (None, None): 1})
    assert {r.fingerprint for r in found if r.doc_id in (6, 8)} == {"0" * 16}


def test_vector_search_equals_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 150)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(400, 40)).round(1)
    vectors[50:60] = vectors[0]  # ties
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (None, [1.0]), (7, vectors[7].tolist())]
    found = vector_search.search_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 50 == 0, 5).collect()
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = [(q, rank, n, s) for q in range(0, 400, 50) for rank, (s, n) in enumerate(sorted(((whole[q] @ whole[n], n) for n in range(400) if n != q), key=lambda x: (-x[0], x[1]))[:5], 1)]
    assert sorted(map(tuple, found)) == expected


def assert_fair(taken, weights, blocks):
    """At every slot each source is less than a block from its share, also after others have ended."""
    assert Counter(taken) == Counter(blocks)
    due, used = dict.fromkeys(blocks, 0.0), dict.fromkeys(blocks, 0)
    for source in taken:
        used[source] += 1
        left = 1.0
        while left > 1e-9:
            active = {s: weights[s] for s in blocks if due[s] < blocks[s] - 1e-9}
            step = min(left / sum(active.values()), *((blocks[s] - due[s]) / w for s, w in active.items()), float("inf"))
            for s, w in active.items():
                due[s] += step * w
            left -= step * sum(active.values())
        assert all(abs(used[s] - due[s]) < 1 for s in blocks)


def test_mixture_stays_within_a_block_of_its_weights(spark):
    rng = random.Random(8)
    sizes = {"large": 600, "middle": 200, "small": 60, None: 20}
    docs = [(n, source, rng.randrange(0, 900)) for source, count in sizes.items() for n in range(count)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long")
    weights = {"large": 5, "middle": 3, "small": 2}
    mixed = source_mixing.mix_sources(frame, weights, block_chars=2000).collect()
    assert Counter((r.doc_id, r.source, r["size"]) for r in mixed) == Counter(docs)
    assert source_mixing.mix_sources(frame.limit(0)).count() == 0
    assert len({r.slot for r in mixed}) == len({(r.source, r.block) for r in mixed}) == len({(r.source, r.block, r.slot) for r in mixed})
    even = source_mixing.mix_sources(frame.withColumn("size", F.lit(400)), weights, block_chars=2000).collect()
    slots = {r.slot: r.source for r in even}
    assert_fair([slots[n] for n in range(len(slots))], weights | {None: 2}, Counter(slots.values()))
    for parts, blocks in (((5, 3, 2), (50, 30, 20)), ((5, 3, 2), (40, 9, 1)), ((0.9999, 0.0001), (29_997, 3)), (range(1, 40), [7] * 39)):
        assert_fair([n for n, _ in source_mixing.fair_slots(parts, blocks)], parts, dict(enumerate(blocks)))


def test_shares_that_no_period_fits_hold_for_long():
    taken = [n for n, _ in source_mixing.fair_slots((1 / 3, 2 / 3), (150_000, 300_000))]
    used = 0
    for slot, source in enumerate(taken, 1):
        used += source == 0
        assert abs(used - slot / 3) < 1


def test_mixed_rows_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(n, "ab"[n % 2], 5, n, n, n, "x") for n in range(20)], "doc_id long, source string, size long, block long, chars_ long, `weight_.1` long, name_ string")
    for weights in (None, {"a": 1, "b": 2}):
        mixed = source_mixing.mix_sources(docs, weights, block_chars=10)
        assert mixed.columns == ["doc_id", "source", "size", "chars_", "weight_.1", "name_", "source_group", "offset_", "block", "slot"]
        assert sorted((r.doc_id, r.chars_, r["weight_.1"], r.name_) for r in mixed.collect()) == [(n, n, n, "x") for n in range(20)]
        assert all(r.block == r.offset_ // 10 for r in mixed.collect())


def test_each_of_many_sources_has_its_own_weight(spark):
    weights = {f"site{n}.example": 1 + n % 3 for n in range(600)}
    docs = [(n, source, 10) for source, weight in weights.items() for n in range(4 * weight)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, source string, size long"), weights, block_chars=10).collect()
    order = [r.source for r in sorted(mixed, key=lambda r: r.slot)]
    assert len({r.slot for r in mixed}) == len(docs) == len(order)
    for quarter in (1, 2, 3, 4):
        used = Counter(order[: quarter * len(order) // 4])
        assert all(abs(used[source] - quarter * weight) < 1 for source, weight in weights.items())


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("block", "net", "/"), ("allow", "good.net", "/")]


def test_url_verdicts_reach_aliases(spark):
    canonical = '<html><LINK href="{}" rel="canonical">'
    pages = [
        (1, "http://a.org/x#top", canonical.format("https://b.net/x")),
        (2, "http://c.org/y", '<meta http-equiv="refresh" content="0; url=http://a.org/x">'),
        (3, "http://d.org/z", canonical.format("//b.net/z")),
        (4, "http://e.org/", canonical.format("http://d.org/z") + '<meta http-equiv=refresh content="1;url=http://good.net/">'),
        (5, "https://www.Example.com/en/1?q", "<p>"),
        (6, "no address", None),
        (7, None, None),
        (8, "http://notexample.com/en/", ""),
    ]
    found = {r.page_id: r for r in url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()}
    assert {n: r.verdict for n, r in found.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block", 6: "allow", 7: "allow", 8: "allow"}
    assert [found[n].by_alias for n in (1, 2, 3, 4, 5)] == [True, True, True, True, False]
    assert (found[5].host, found[5].path, found[5].rule) == ("www.example.com", "/en/1", "example.com/en/")
    assert (found[7].host, found[7].path, found[7].rule) == ("", "", None)


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices(["a ", "b ", "the ", "\n", "#x ", "<b> ", "é\t", "\x85 "], k=rng.randrange(120))) for _ in range(200)] + ["", "one two three four five six seven eight " * 40]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for n, text in enumerate(texts):
        assert (found[n].n_words, found[n].word_chars, found[n].n_symbols, found[n].n_dup_lines, found[n].n_repeat_words) == plain_measures(text), text
    assert found[-1].n_words == 0 and found[-1].base_failed and not found[-1].kept
    prose = "This is the first line of a plain text, and it was written for a test.\nAnother line of the text is here, as is usual, with more words in it."
    assert quality_rules.apply_rules(spark.createDataFrame([(1, prose)], "doc_id long, text string")).where("kept").count() == 1


def test_stop_words_judge_only_texts_in_their_languages(spark):
    russian = "Утром старый рыбак вышел из дома и медленно пошёл вдоль реки к мосту. На берегу его ждали дети, которые хотели увидеть новую лодку под названием Star."
    greek = "Το πρωί ο γέρος ψαράς βγήκε από το σπίτι και περπάτησε αργά δίπλα στο ποτάμι. Στην όχθη τον περίμεναν τα παιδιά που ήθελαν να δουν τη νέα βάρκα."
    arabic = "خرج الصياد العجوز من البيت في الصباح ومشى ببطء على طول النهر نحو الجسر القديم حيث كان الأطفال ينتظرون رؤية القارب الجديد الذي بناه مع أخيه خلال الشتاء"
    finnish = "Aamulla vanha kalastaja lähti kotoa ja käveli hitaasti joen vartta kohti siltaa. Rannalla odottivat lapset, jotka halusivat nähdä uuden veneen ennen kuin se laskettiin vesille."
    listed = "river stone garden letter winter morning paper window story house lamp bridge cloud table forest island bottle candle mirror pocket ladder"
    docs = [(1, russian, None), (2, greek, None), (3, arabic, "ar"), (4, finnish, "fi"), (5, listed, "en"), (6, listed, None)]
    found = quality_rules.apply_rules(spark.createDataFrame(docs, "doc_id long, text string, lang string"), lang="lang").collect()
    assert {r.doc_id: r.failed_rules for r in found} == {1: [], 2: [], 3: [], 4: [], 5: ["few_stop_words"], 6: ["few_stop_words"]}


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(10)
    words = "the of and to in a is that it for house river stone garden letter winter morning paper window story".split()
    clean = [" ".join(rng.choices(words, k=150)) for _ in range(6)]
    texts = [*clean, clean[0], clean[0].upper().lower(), "### $$$ %%%" * 30, None, "", clean[1] + " a.b@mail.example.com"]
    docs = [(n, t, "en", None if n % 2 else "web", len(t or "")) for n, t in enumerate(texts)] + [(0, clean[0], "en", "web", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(6))
    assert all(r.piece_ids for r in found)


def test_encoded_documents_know_their_place_in_the_mixture(spark, tmp_path):
    rng = random.Random(11)
    docs = [(n, " ".join(f"w{n}" for _ in range(rng.choice((1, 2, 3000)))), "en", rng.choice(("web", "books")), 1) for n in range(200)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix(spark, frame, "")
    order = [r.doc_id for r in mixed.collect()]
    mixed.write.option("maxRecordsPerFile", 30).parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    assert [r.doc_id for r in stored.collect()] != order  # Spark reads the largest files first
    encoded = corpus_pipeline.encode(spark, stored, "").collect()
    assert [r.doc_id for r in sorted(encoded, key=lambda r: r.place)] == order
