"""The corpus operators applied to whole tables with production parameters.

Each function takes a session and the folder that holds the Parquet tables
documents, pages and embeddings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm import language_id, license_scan, personal_data, quality_rules, sentence_pieces, simhash, source_mixing, token_counts, token_files, url_filter, vector_search
from shiftwatch.session import new_folder

#: A model's context in tokens.
TOKEN_BUDGET = 1_024
#: The id that ends each stored document.
END_OF_DOCUMENT = 1
#: Verdict, host and path of each rule.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and how much of it fits a model's context."""
    return token_counts.token_budgets(_table(spark, folder, "documents"), token_counts.default_tokenizer("byte_bpe_50k.json"), TOKEN_BUDGET)


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or declares."""
    return license_scan.scan_licenses(_table(spark, folder, "documents")).drop("declarations")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by URL rules and through its aliases."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's slot in a mixture that lifts small sources."""
    docs = _table(spark, folder, "documents")
    return source_mixing.mix_sources(docs.select("doc_id", "source", F.length("text").alias("size")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document it is a near copy of."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return vector_search.search_top_k(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, 20)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    dictionaries = language_id.learn_dictionaries(docs.where(~held_out))
    found = language_id.identify_language(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("closest", F.lit("und")).alias("lang_pred"), F.col("margin").alias("score"), F.col("language").isNotNull().alias("clear"))


def _of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _listed(spans: Column) -> Column:
    """kind:start:end of each span by kind, then start, comma-joined."""
    by_kind = F.flatten(F.array(*(F.array_sort(_of_kind(spans, kind)) for kind in personal_data.KINDS)))
    return F.array_join(F.transform(by_kind, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_model(docs))
    counts = (F.size(_of_kind("base", kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "more")).alias("spans"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, and whether they decode to the same text."""
    model = token_counts.default_tokenizer("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_pieces(_table(spark, folder, "documents"), model, keep=("text",))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return sentence_pieces.decode_pieces(encoded, model).select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", same.alias("round_trip"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = quality_rules.apply_rules(_table(spark, folder, "documents"), lang="lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store every document's token ids, and read them back: where each starts, how many there are, and their checksum."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, token_counts.default_tokenizer("word_bpe_49k.json"), END_OF_DOCUMENT)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
