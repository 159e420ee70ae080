"""From raw documents to training sequences.

Poor documents go, one document of each group of near copies stays, personal data is
masked, and the rest is packed.  Each stage takes what the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm.cells import table
from linkrank.llm.near_copies import drop_near_copies
from linkrank.llm.packing import pack_documents
from linkrank.llm.personal_data import mask_personal_data
from linkrank.llm.quality import keep_good_documents
from linkrank.llm.tokens import vocabulary_path
from linkrank.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches 0.3, learned from the table ``labels``."""
    return keep_good_documents(docs, table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact or near copies."""
    return drop_near_copies(docs)


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of sequences of 1024 tokens, with their ids."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [("quality", keep_good), ("near_copies", keep_one_copy), ("personal_data", mask_personal), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each writes its result for the next one."""
    docs = table(spark, sf_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
