"""From raw documents to training sequences: the corpus pipeline.

Each stage takes the documents that the stage before it kept, does its work on all of them and returns what it
keeps, with all columns; the last one returns packed pieces of training sequences. A stage's result is written to
the shared folder before the next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemart.llm.decontamination import drop_contaminated
from tidemart.llm.exact_dedup import drop_exact_copies
from tidemart.llm.packing import pack_documents
from tidemart.llm.simhash import drop_near_duplicates
from tidemart.llm.storage import documents, stored
from tidemart.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that resemble those labelled as toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one of all documents whose texts are equal but for white space."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the documents and packs them into training sequences of 1024 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("benchmark items", remove_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages on the documents in ``folder``, which also holds the labels and the benchmark."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
