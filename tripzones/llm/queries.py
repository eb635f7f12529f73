"""The corpus operators over the standard tables: one function of (spark, data_dir) for each.

Each applies its operator to the whole table and adds digests, by which two results can be compared
without moving texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripzones.llm.byte_model import score_documents
from tripzones.llm.decontamination import find_benchmark_items
from tripzones.llm.jaccard_join import jaccard_groups
from tripzones.llm.language_id import identify_languages, train_trigrams
from tripzones.llm.phrases import mine_phrases
from tripzones.llm.pieces import decode_pieces, encode_pieces
from tripzones.llm.repeated_passages import remove_repeated_passages
from tripzones.llm.sharding import write_shards
from tripzones.llm.storage import new_folder, stored
from tripzones.llm.token_files import decode_documents, encode_documents
from tripzones.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_groups(_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages that occur earlier are removed."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards of at most 64 MB of text, and read back which shard holds each."""
    path = new_folder(spark, "document-shards")
    docs = _table(spark, data_dir, "documents")
    write_shards(docs, path)
    return spark.read.schema(docs.select("doc_id").schema.add("n_bytes", "long").add("shard", "string")).parquet(path)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under models of six sevenths of them."""
    return score_documents(_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids in compressed files, and read back each one's place and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = stored(encode_documents(_table(spark, data_dir, "documents"), tokenizer, end_id=1), "token-shards")
    return decode_documents(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids and scores of the two best segmentations of all documents, and whether the best one's ids give the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    # Each id carries its text's hash along, to be compared with what comes back.
    keyed = docs.select(F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key")).alias("doc_id"), "text")
    back = decode_pieces(encode_pieces(keyed, model, n=2), model)
    return back.select(
        "doc_id.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "score",
        F.get("others", F.lit(0))["ids"].alias("second_ids"), F.get("others", F.lit(0))["score"].alias("second_score"),
        (F.xxhash64("text") == F.col("doc_id.key")).alias("same_text"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each web page from its text, its declared language and its address."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/:?#]+)", 1))
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(?:script|style)\b.*?</(?:script|style)>", " "), r"<[^>]*>|&#?\w+;", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-zA-Z]+)", 1))
    found = identify_languages(
        _table(spark, data_dir, "pages"), F.col("page_id"), text, declared, F.substring_index(host, ".", -1), host,
        train_trigrams(_table(spark, data_dir, "documents")),
    )
    return found.withColumnRenamed("key", "page_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in the documents."""
    return mine_phrases(_table(spark, data_dir, "documents"))
