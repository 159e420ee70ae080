"""Jobs over the tables of a data folder, each with its production settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.cells import table
from linkrank.llm.embeddings import link_vectors
from linkrank.llm.fingerprints import splice_likeness
from linkrank.llm.near_copies import near_copies
from linkrank.llm.packing import describe_pieces, pack_documents
from linkrank.llm.pages import extract_main_text
from linkrank.llm.personal_data import find_personal_data
from linkrank.llm.quality import score_documents
from linkrank.llm.ranked_search import rank_documents
from linkrank.llm.sharding import shard_documents
from linkrank.llm.token_files import read_token_files, write_token_files
from linkrank.llm.tokens import vocabulary_path
from linkrank.llm.web_archives import read_pages, write_archives
from linkrank.llm.whitening import whiten
from linkrank.llm.word_encoding import describe_ids, encode_documents
from linkrank.session import ensure_checkpoint_dir


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well winnowed fingerprints recognise each document after half of it changed."""
    return splice_likeness(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which piece of which document lies where in training sequences of 1024 tokens."""
    return describe_pieces(pack_documents(table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, copies of a text together."""
    shards = shard_documents(table(spark, folder, "documents"))
    none = F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return link_vectors(table(spark, folder, "embeddings"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as entropy-coded token ids and report what the files hold."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-ids-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), path, vocabulary_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document and their round trip, as hashes."""
    return describe_ids(encode_documents(table(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.tiktoken")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of exact and near copies among the documents, and the one kept of each."""
    return near_copies(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    return find_personal_data(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(table(spark, folder, "pages"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen main components of every embedding, uncorrelated and of unit variance."""
    return whiten(table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the web pages to archives, equal ones once, and report what the archives hold."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, folder, "pages"), path)
    return read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
