"""Prepare a text corpus for training: filter, de-duplicate, redact, mix and encode.

STAGES lists the steps in order. Each takes (spark, docs, folder) and returns
the documents that go on; run() applies them to the documents table and writes
every stage's result, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwatch.llm import personal_data, quality_rules, sentence_pieces, simhash, source_mixing, token_counts
from shiftwatch.session import new_folder


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that meet every quality rule."""
    judged = quality_rules.apply_rules(docs.select("text", "lang", F.struct("*").alias("doc")), keep=("doc",), lang="lang")
    return judged.where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    # Ids may repeat or be null, so the text's hash tells rows apart as well.
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"), "text", F.struct("*").alias("doc"))
    groups = simhash.near_duplicates(rows, key="row")
    first = groups.where(F.col("row") == F.col("component_id")).select("row").distinct()
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redact(docs, personal_data.learn_model(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in the order of a mixture of their sources, across the files and within them."""
    rows = docs.select("doc_id", "source", F.length("text").alias("size"), F.struct("*").alias("doc"))
    return source_mixing.mix_sources(rows).orderBy("slot", "offset_").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, piece_ids and place of every document; sorted by place they are in mixed order.

    Spark may read files in any order. The mixture's files are numbered in its
    order, so a document's place is its file's number and name, and its row there.
    """
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    placed = docs.withColumn("place", F.struct(number.alias("part"), "_metadata.file_name", "_metadata.row_index"))
    return sentence_pieces.encode_pieces(placed, token_counts.default_tokenizer("piece_bpe_32k.model"), keep=("source", "place"))


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`; results go to the session's shared folder."""
    root = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
