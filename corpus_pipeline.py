"""Turning raw documents into training sequences, stage by stage.

Each stage takes (spark, docs, dataset_dir) and works on all documents that
the stage before it kept.  The last one returns the packed sequences.

Documents need doc_id and text; other columns pass through whatever their
names.  Null and empty texts count as one text without words: they are not
toxic and contain no test item, one of them stays, and it is packed as its
end mark alone.  Repeated rows leave one row.  Texts are read whole, however
long.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import contamination, packing, queries, simhash, surrogates, toxicity
from orderlens.llm.storage import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    grammar = queries.toxicity_grammar(spark, dataset_dir)
    return docs.where(toxicity.toxicity("text", grammar) < queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.without_leaks(docs, queries.read(spark, dataset_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    replaced = surrogates.with_surrogates(docs, queries.SURROGATE_KEY).select([F.col(f"`{c}`") for c in docs.columns])
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """The training sequences: the token ids of each piece of each document, and where it lies in which sequence."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("private_data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder.

    Each stage's result is stored under spark.checkpoint.dir and read again
    by the next one.
    """
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = queries.read(spark, dataset_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, dataset_dir).write.parquet(path := os.path.join(folder, name))
        docs = spark.read.parquet(path)
    return docs
