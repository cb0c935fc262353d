"""From raw documents to padded training batches.

Toxic documents go first, then copies and near duplicates; personal data is blanked
out in what remains, and the last stage deals the tokens of all documents to batches.
Each stage takes the documents its predecessor has kept and is judged on them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import exact_dedup, length_buckets, sanitising, simhash_dedup, toxicity
from churnlens.llm.queries import PIECE_MODEL, read_table, tokenizer_file
from churnlens.workspace import new_run_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by models learnt from the labels."""
    return toxicity.drop_toxic(docs, toxicity.learn_model(docs, read_table(spark, sf_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal apart from white space."""
    return exact_dedup.drop_exact_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three words differ in three bits or fewer."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data and of terms that reveal it."""
    return sanitising.sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token of every document in a padded batch."""
    return length_buckets.pack_batches(length_buckets.token_counts(docs, tokenizer_file(PIECE_MODEL)).checkpoint())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_duplicates),
    ("personal_data", blank_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    root = new_run_path(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
