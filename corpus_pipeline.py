"""Cleans a document corpus and encodes it for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table. `run` writes every stage's table into the
shared folder, so that a later stage starts from files and not from a long lineage.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.llm.decontamination import find_benchmark_items
from tripzones.llm.jaccard_join import jaccard_groups
from tripzones.llm.language_id import identify_languages, train_trigrams
from tripzones.llm.pieces import encode_pieces
from tripzones.llm.repeated_passages import remove_repeated_passages
from tripzones.llm.storage import stored


def _matching(docs: DataFrame, keys: DataFrame, column: str = "row_key") -> DataFrame:
    """Rows of `docs` whose hash of doc_id and text is in `keys`."""
    return docs.join(keys.select(F.col(column).alias("_key")), F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_key"), "left_semi")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is in some language. Their source is the host; `lang` is what they declare.

    If no document declares a language, there is nothing to judge texts by, and all are kept.
    """
    model = train_trigrams(docs)
    if not model.languages:
        return docs
    key = F.xxhash64("doc_id", "text")
    found = identify_languages(
        docs, key, F.col("text"), F.col("lang"), F.regexp_extract("source", r"[^0-9]*", 0), F.col("source"), model
    )
    return _matching(docs, found.where("language <> 'und'").select("key").distinct(), "key")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of fully repeated rows."""
    firsts = stored(jaccard_groups(docs).where("is_first").select("row_key"), "first-documents")
    kept = _matching(docs, firsts.distinct())
    if firsts.groupBy("row_key").count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def _without_broken_characters(text: Column) -> Column:
    """Drop what is left of characters that a cut fell into. They turn into U+FFFD, so the text's own ones step aside meanwhile."""
    aside = F.replace(F.replace(text, F.lit("\ue000"), F.lit("\ue000\ue001")), F.lit("\ufffd"), F.lit("\ue000\ue002"))
    whole = F.replace(F.make_valid_utf8(aside), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(whole, F.lit("\ue000\ue002"), F.lit("\ufffd")), F.lit("\ue000\ue001"), F.lit("\ue000"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur earlier, and drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs).where("n_removed < n_bytes or n_bytes = 0")
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(_without_broken_characters(F.col("kept").cast("string")))
    columns = [text.alias(c) if c == "text" else F.length(text).cast("long").alias(c) if c == "n_chars" else F.col(f"row.{c}") for c in docs.columns]
    return cut.select(*columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    dirty = find_benchmark_items(docs, benchmark).where("contaminated").select("doc_id", "text_key").distinct()
    return docs.join(dirty, (F.xxhash64(docs["text"]) == dirty["text_key"]) & docs["doc_id"].eqNullSafe(dirty["doc_id"]), "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
