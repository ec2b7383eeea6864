"""Token counts, pieces, licenses, languages and personal data on small texts.

All texts here are made up for the tests; names, numbers and addresses belong to nobody.
"""
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftwatch.llm import language_id, license_scan, personal_data, sentence_pieces, token_counts

SCHEMA = "doc_id long, text string, n_tokens string"  # the last column has the name of a result
ODD_TEXTS = [None, "", " ", "\n\n  ", "²½ 中文 😀 é", "a" * 3000, "x \t\n's 'll <|endoftext|> end", "same", "same"]


def rows(spark, texts):
    return spark.createDataFrame([(n if n else None, t, "extra") for n, t in enumerate(texts)], SCHEMA)


def random_texts(parts, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(n)]


def test_token_counts_at_every_prefix_equal_the_tokenizer():
    path = token_counts.default_tokenizer("byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(open(path, encoding="utf-8").read())
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for text in random_texts([*"aeths  \n\t'’é中😀12.,!-", "'re", "'ll", "<|endoftext|>", "<|end", " the", "ing"], 300, 1):
        assert list(counter.counts(text)) == [count(text[:n]) for n in range(1, len(text) + 1)], text


def test_token_budgets(spark):
    path = token_counts.default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.token_budgets(rows(spark, ODD_TEXTS), path, 5).collect()
    assert [r.n_tokens for r in found] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in ODD_TEXTS]
    assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in ODD_TEXTS]
    for row, text in zip(found, ODD_TEXTS, strict=True):
        assert row.over_limit == (row.n_tokens > 5)
        assert len(library.encode((text or "")[: row.fitting_chars], add_special_tokens=False).ids) <= 5
    assert token_counts.token_budgets(rows(spark, []), path, 5).count() == 0
    prefixes = token_counts.prefix_token_counts(rows(spark, ["ab", None]), path).collect()
    assert [len(r.token_counts) for r in prefixes] == [2, 0]


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    path = token_counts.default_tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoder = sentence_pieces.PieceEncoder(open(path, "rb").read())
    texts = random_texts([*"aeinrst  \n'é中😀129.,-_²½\x00", "the", "ing", "aaaa", "    ", "====", "tion"], 3000, 2)
    assert [list(ids) for ids in encoder.encode(texts)] == library.encode(texts)
    encoded = sentence_pieces.encode_pieces(rows(spark, ODD_TEXTS), path, keep=("text", "n_tokens"))
    assert [r.piece_ids for r in encoded.collect()] == [library.encode(t or "") for t in ODD_TEXTS]
    assert [r.decoded for r in sentence_pieces.decode_pieces(encoded, path).collect()] == [t or "" for t in ODD_TEXTS]
    assert sentence_pieces.encode_pieces(rows(spark, []), path).count() == 0
    some = spark.createDataFrame([(None, 1), ([], 2), (None, 3)], "piece_ids array<int>, decoded_from int").coalesce(1)
    assert [r.decoded for r in sentence_pieces.decode_pieces(some, path).collect()] == [None, "", None]


def test_license_templates_equal_comparing_every_stretch():
    templates = {t: label for n, (t, label) in enumerate(license_scan.TEMPLATES.items()) if n % 3 == 0} | {"all rights reserved": "all-rights-reserved"}
    words = sorted({w for t in templates for w in t.split()} | {"other", "words"})
    rng = random.Random(3)
    for _ in range(150):
        text = rng.choices(words, k=rng.randrange(30))
        for template in rng.sample(list(templates), 2):  # a template with some words changed or more between them
            text += [w for word in template.split() for w in rng.choices(([word], [rng.choice(words)], [word, "other"]), (12, 1, 1))[0]]
        index = license_scan.TemplateIndex(templates, {w.encode(): rng.randrange(9) for w in words}, 0.8)
        found: dict[int, float] = {}
        for stretch in index.matches([w.encode() for w in text]):
            assert len(set(text[stretch.start : stretch.end]) & set(list(templates)[stretch.template].split())) == round(stretch.share * len(set(list(templates)[stretch.template].split())))
            found[stretch.template] = max(stretch.share, found.get(stretch.template, 0))
        expected = {}
        for n, template in enumerate(templates):
            distinct, length = set(template.split()), int(len(template.split()) / 0.8)
            share = max(len(distinct & set(text[at : at + length])) / len(distinct) for at in range(len(text)))
            if share >= 0.8:
                expected[n] = share
        assert found == expected


def test_scattered_words_are_no_notice_and_wrapped_ones_are(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    labels = {
        "All trains were late, so the rights of passengers with seats that they had reserved were read out.": "",
        "The album was released in spring under a small label by an MIT graduate who had lost the license to drive.": "",
        notice: "mit-text",
        "# " + notice.replace(" ", "\n# "): "mit-text",
        "Redistributions of source\ncode must retain the above\ncopyright notice, this list\nof conditions": "bsd",
        f"{'Many words before. ' * 99}{notice} {'and after it. ' * 99}": "mit-text",
        "under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License": "gpl,gpl-3.0",
        "Released under the MIT License. " * 3 + "All rights reserved.": "all-rights-reserved,mit,mit-notice",
    }
    found = license_scan.scan_licenses(rows(spark, list(labels))).collect()
    assert [r.labels for r in found] == list(labels.values())
    assert [(d.line, d.label, d.share) for d in found[4].declarations] == [(0, "bsd", 1.0)]
    assert [d.label for d in found[7].declarations] == ["all-rights-reserved", *["mit-notice"] * 3]


def test_license_scan(spark):
    texts = ["Free text. GNU General-Public License", "a\nReleased under the MIT License.\nb mit  LICENSE", "cc byte", *ODD_TEXTS]
    found = license_scan.scan_licenses(rows(spark, texts)).collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in found[:3]] == [(1, 2, 2, "gpl"), (2, 4, 7, "mit"), (0, None, None, "")]
    assert found[1].labels == "mit,mit-notice"
    assert all(r.labels == "" and r.score == 0 for r in found[2:])
    assert license_scan.scan_licenses(rows(spark, [])).count() == 0


def test_every_kind_of_license_line_has_its_label(spark):
    labels = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "All rights reserved.": "all-rights-reserved",
        "Copyright 2020 by nobody. All rights reserved.": "all-rights-reserved",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY 4.0.": "cc-by,cc-by-4.0",
        "Licensed under CC BY-NC-SA 3.0.": "cc-by,cc-by-nc-sa-3.0",
        "Released under the MIT License.": "mit,mit-notice",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "All rights are with the authors.": "",
    }
    found = license_scan.scan_licenses(rows(spark, [f"Some text.\n{line}\nMore text." for line in labels])).collect()
    assert [r.labels for r in found] == list(labels.values())


def test_notices_wrapped_over_two_lines(spark):
    labels = {
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed": "mpl-2.0",
        "All rights reserved. Subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "all-rights-reserved,mpl-2.0",
        "Licensed under the Apache\nLicense, Version 2.0": "apache,apache-2.0",
        "Subject to the terms of the Mozilla Public\n\nLicense, v. 2.0.": "",
        "Licensed under the GNU General Public License, version 3\nand 2 more": "gpl,gpl-3.0",
        "Licensed under CC BY 4.0\nsa nc": "cc-by,cc-by-4.0",
    }
    found = license_scan.scan_licenses(rows(spark, list(labels))).collect()
    assert [r.labels for r in found] == list(labels.values())
    assert [(d.line, d.label, d.share) for d in found[0].declarations] == [(0, "mpl-2.0", 1.0)]


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    learnt = language_id.learn_dictionaries(docs.where("doc_id % 5 != 0"))
    found = language_id.identify_language(docs.where("doc_id % 5 = 0"), learnt).join(docs, "doc_id").where("lang is not null and text is not null").collect()
    assert sum(r.closest == r.lang for r in found) >= 0.9 * len(found)
    odd = language_id.identify_language(rows(spark, [None, "", "123 !", "und das ist"]), learnt).collect()
    assert [r.closest is None for r in odd] == [True, True, True, False]
    assert language_id.learn_dictionaries(docs.limit(0)) == {}
    assert language_id.identify_language(rows(spark, ["text"]), {}).first().closest is None


def test_each_of_many_languages_is_predicted(spark):
    rng = random.Random(17)
    words = {f"l{n}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)] for n in range(150)}
    texts = [(" ".join(rng.choices(words[name], k=60)), name) for name in words for _ in range(4)]
    learnt = language_id.learn_dictionaries(spark.createDataFrame(texts, "text string, lang string"))
    held_out = spark.createDataFrame([(name, " ".join(rng.choices(words[name], k=60))) for name in words], "doc_id string, text string")
    assert all(r.closest == r.doc_id for r in language_id.identify_language(held_out, learnt).collect())


def test_a_text_repeated_often_leaves_room_for_others(spark):
    rng = random.Random(11)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(20)) for _ in range(100)]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    for place in (F.xxhash64("text"), F.xxhash64(F.concat(F.lit(" "), "text"))):
        first = docs.orderBy(place).limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1000))))
        for copies in (first.drop("copy"), first.select(F.concat("text", F.lit(" "), "copy").alias("text"), "lang")):
            learnt = language_id.learn_dictionaries(docs.union(copies))["en"].decode()
            assert all(t in learnt for t in texts)


def brute_force_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(n, *m.span()) for n, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m)]


def test_texts_without_letters_have_no_language(spark):
    found = language_id.identify_language(rows(spark, [None, "", " 12 ", "² ½ ³", "the ²"]), {"en": b" the and of ", "fr": b" le la les "}).collect()
    assert [r.closest is None for r in found] == [True, True, True, True, False]


def test_pattern_spans_equal_plain_searches():
    for text in random_texts(["a", "b_", "@", ".", "1", "25", "255", "4", "-", " ", "+", "(", ")", "x.y", "0000", "é", "4111 1111 1111 1111"], 20000, 4):
        assert personal_data.pattern_spans(text) == brute_force_spans(text), text


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"Call +1 ({200 + n}) 555-0{100 + n} or write to person{n}@mail.example.com about item {n}." for n in range(60)]
    return personal_data.learn_model(rows(spark, texts))


def test_repeated_number_is_found_without_its_prefix(model):
    text = "Call +1 (377) 555-0271 today. Much later in the text: 555-0271, not item 12."
    base, more = model.spans(text)
    assert [text[a:b] for _, a, b in base] == ["+1 (377) 555-0271"]
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in more] == [("phone", "555-0271")]


@pytest.mark.parametrize("again", ["377-555-0271", "3775550271", "377.555.0271", "(377)555-0271"])
def test_repeated_number_is_found_in_another_grouping(spark, again):
    # Made-up data; each text repeats its own, so that the model learns what repeated tokens have in common.
    data = "+1 ({0}) 555-0{0} or person{0}@mail.example.com from 10.0.0.{0}, card 4111 1111 1111 1111, order 7000{0}, rooms {0} {0} {0}"
    texts = [f"Call {data} today. Again: {data}.".format(100 + n) for n in range(60)]
    learnt = personal_data.learn_model(rows(spark, texts))
    assert learnt.skip.any()
    for first in ("+1 (377) 555-0271", "+1 377 555 0271", "+13775550271"):
        text = f"Call {first} today. Much later in the text: {again} is written, not order 7654321."
        _, more = learnt.spans(text)
        assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in more] == [("phone", again)]


def test_redaction_keeps_rows_and_columns(spark, model):
    docs = rows(spark, [*ODD_TEXTS, "to a.b@mail.example.com!"])
    clean = personal_data.redact(docs, model)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.collect()] == [*ODD_TEXTS, "to <EMAIL>!"]
    assert personal_data.find_personal_data(rows(spark, []), personal_data.learn_model(rows(spark, []))).count() == 0
