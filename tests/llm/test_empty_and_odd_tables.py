"""Every corpus query and the whole pipeline on tables without rows and with odd rows.

All texts here are made up for the tests.
"""
import pytest

import corpus_pipeline
from shiftwatch.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, slot string, bits string"  # the last two have names of results
PAGES = "page_id long, url string, html string, rule string"
EMBEDDINGS = "vec_id long, embedding array<float>, score string"
ON_DOCUMENTS = (
    *(queries.token_budgets, queries.license_scans, queries.mixed_sources, queries.near_duplicates, queries.languages),
    *(queries.personal_spans, queries.encoded_pieces, queries.quality_verdicts, queries.stored_tokens),
)


def write(spark, folder, documents=(), pages=(), embeddings=()):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("pages", pages, PAGES), ("embeddings", embeddings, EMBEDDINGS)):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_empty_tables_give_empty_results(spark, tmp_path):
    folder = write(spark, tmp_path)
    for query in (*ON_DOCUMENTS, queries.url_verdicts, queries.nearest_vectors, corpus_pipeline.run):
        assert query(spark, folder).collect() == [], query.__name__


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    prose = " ".join(f"the word{n} of a river" for n in range(40))
    texts = [None, "", " \n\t ", "\x00", "²", prose, prose, "of " * 200_000, "x" * 300_000, "@" * 1000 + "1." * 1000]
    documents = [(n, t, None if n % 2 else "en", None if n % 3 else "web", None, None, None) for n, t in enumerate(texts, 1)]
    pages = [(1, None, None, None), (2, "", "", None), (3, "://", "<link rel=canonical>", None), (4, "http://A.net/fr/x", None, None), (4, "http://A.net/fr/x", None, None)]
    vectors = [(20, None, None), (40, [], None), (60, [None], None), (80, [float("nan")], None), (100, [0.5, 1.0], None), (1, [0.5, 1.0], None), (2, [0.5, 1.0], None)]
    return write(spark, tmp_path_factory.mktemp("odd"), [*documents, documents[5]], pages, vectors)


@pytest.mark.parametrize("query", ON_DOCUMENTS, ids=lambda q: q.__name__)
def test_odd_documents_each_keep_their_row(spark, odd, query):
    assert sorted(r.doc_id for r in query(spark, odd).collect()) == [1, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10]


def test_odd_pages_and_vectors(spark, odd):
    assert sorted((r.page_id, r.host, r.verdict) for r in queries.url_verdicts(spark, odd).collect()) == [(1, "", "allow"), (2, "", "allow"), (3, "", "allow"), *[(4, "a.net", "block")] * 2]
    found = [(r.query_id, r.rank, r.vec_id, r.score) for r in queries.nearest_vectors(spark, odd).collect()]
    # An empty vector has no component that could rule it out: it scores 0.
    assert sorted(found) == [(40, 1, 1, 0), (40, 2, 2, 0), (40, 3, 100, 0), (100, 1, 1, 5120), (100, 2, 2, 5120), (100, 3, 40, 0)]


def test_pipeline_on_odd_documents(spark, odd):
    assert [r.doc_id for r in corpus_pipeline.run(spark, odd).collect()] == [6]
