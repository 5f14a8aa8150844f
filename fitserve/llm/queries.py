"""Corpus jobs over a folder of tables: each applies one operator to its whole table.

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitserve.llm import bpe, extraction, lexical, minhash, neighbours, outliers, packing, quality, simhash, substrings, warc
from fitserve.session import new_run_dir
from fitserve.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding by inner product: query_id, rank, vec_id, score."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.encode(documents, vocabulary(BYTE_VOCABULARY), decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-copy group of every document: doc_id, fingerprint, component_id."""
    found = simhash.link_near(read_table(spark, sf_dir, "documents"), shingle=3, reach=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document: doc_id, held_out, score, predicted."""
    return quality.score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold: page_id, payload_bytes,
    payload_digest, record_type, refers_to, url."""
    archives = new_run_dir(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archives)
    found = warc.read_archives(spark, archives, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without passages of 20 words seen earlier: doc_id, n_words, n_removed, kept_sha256."""
    kept = substrings.remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The text statistics of every document and whether the quality rules keep it."""
    judged = outliers.judge_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    found = extraction.extract_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), vocabulary(WORD_VOCABULARY), capacity=4096, end_id=1)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share at least 80 percent of their four-word shingles: doc_id, n_shingles, component_id, kept."""
    return minhash.link_similar(read_table(spark, sf_dir, "documents"), shingle=4, percent=80)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best: item_id, rank, doc_id, score."""
    return lexical.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=10)
