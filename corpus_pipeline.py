"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it wrote, and works on all of
them.  All but the last return documents again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skillcast.llm import bpe_automaton, credentials, mixing, simhash, toxicity
from skillcast.llm.text import read_documents
from skillcast.session import output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity score rejects go."""
    return toxicity.without_toxic(docs, toxicity.read_labels(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Secrets and linked parts of credentials are masked in the texts."""
    return credentials.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Text is taken from each source by its weight; a document taken twice, or in parts, has several rows."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every text, with the text they decode to."""
    return bpe_automaton.tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each one's result as Parquet in the shared folder."""
    docs, folder = read_documents(spark, tables_dir), output_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
