"""The corpus operators over whole tables, with production parameters.

Each function takes the session and the folder that holds the tables, and returns
a narrow table with one row for each document, sequence or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    embedding_dedup,
    exact_dedup,
    feistel_shards,
    language_profiles,
    length_buckets,
    line_dedup,
    periodic_runs,
    sanitising,
    sentencepiece_codec,
    simhash_dedup,
    token_alignment,
    token_files,
    toxicity,
)
from churnlens.llm.columns import fold_is
from churnlens.workspace import new_run_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, by default from the folder that TOKENIZER_DIR names; tasks get its content."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus dealt to padded training batches."""
    docs = read_table(spark, data_dir, "documents")
    lengths = length_buckets.token_counts(docs, tokenizer_file(PIECE_MODEL)).checkpoint()
    return length_buckets.pack_batches(lengths)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies apart from white space, and which one of each group stays."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near duplicates."""
    found = simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"), 3, 3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every text's sentencepiece ids and of the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = sentencepiece_codec.encode_texts(read_table(spark, data_dir, "documents"), model)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return sentencepiece_codec.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a reproducible shuffle into shards of equal length."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = feistel_shards.shuffle_into_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_file_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as binary token files, and where each document lies in them."""
    path = new_run_path(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file(BYTE_TOKENIZER).decode(), end_id=2)
    return token_files.read_documents(spark, path)


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents outside a held-out third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_is("doc_id", 3, 1)
    profiles = language_profiles.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_profiles.language_of("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels outside a held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold_is("doc_id", 5, 0)
    model = toxicity.learn_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.toxicity_scores(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or terms that reveal it."""
    found = sanitising.find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < len(sanitising.KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind.name}")
              for i, kind in enumerate(sanitising.KINDS)]
    return found.select("doc_id", *counts, F.sha2(sanitising.described(base).cast("binary"), 256).alias("base_sha256"),
                        sanitising.described(F.col("spans")).alias("spans"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more, and their groups."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"), 0.93)


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it shares with nine others or more."""
    docs = read_table(spark, data_dir, "documents")
    marked = line_dedup.with_bitmaps(docs, line_dedup.keep_bitmaps(docs, min_documents=10))
    kept = F.aggregate("keep", F.lit(0).cast("long"), lambda n, run: n + run["lines"])
    return marked.select("doc_id", "n_lines", F.coalesce(F.col("n_lines") - kept, F.lit(0)).alias("n_dropped"),
                         F.sha2(line_dedup.kept_text(F.col("text"), F.col("keep")).cast("binary"), 256).alias("kept_sha256"))


def collapsed_texts(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the longest one, and digests of all and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    described = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(
        ",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))), "")
    return (periodic_runs.collapse_runs(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    "longest.length", (-F.col("longest.period")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(described.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how common its pairs of ids are."""
    aligned = token_alignment.align_texts(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER).decode(),
                                          tokenizer_file(PIECE_MODEL))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    found = token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
