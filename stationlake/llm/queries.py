"""Corpus jobs over the tables of a data folder, each with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import (bpe, conversations, exact_dedup, packing, phrases, quality, repeats, simhash, token_counts,
                             token_files, toxicity, vectors, word_repeats)
from stationlake.llm.tokenizer import tokenizer_file
from stationlake.session import materialize, new_path, read_table

SHINGLE_WORDS, MAX_BITS = 4, 4
REPEAT_BYTES, REPEAT_WORDS = 400, 13
END_ID = 2
MAX_TOKENS = 1024
ENGLISH, MANY_LANGUAGES = "byte_bpe_50k.json", "byte_bpe_multi_50k.tiktoken"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", "fingerprint", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    return toxicity.score(*(read_table(spark, data_dir, t) for t in ("documents", "labels")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of the equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents")).drop("row")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    return quality.score(*(read_table(spark, data_dir, t) for t in ("documents", "labels"))).drop("row")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents"), REPEAT_BYTES)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ranks = tokenizer_file(MANY_LANGUAGES)
    # Written in between, so that a core runs one Python process at a time and not an encoder beside a decoder.
    encoded = materialize(bpe.encode(read_table(spark, data_dir, "documents"), ranks))
    tokens = bpe.decode(encoded, ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence that each piece of each document is packed into."""
    return packing.pack(token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(ENGLISH)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit of a short context."""
    counts = token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(ENGLISH))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return vectors.near_duplicates(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files, and report them as read back."""
    path = new_path(spark, "token-ids")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file(ENGLISH), path, END_ID)
    return token_files.checksums(token_files.read_token_files(spark, path))


def repair_report(messages: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Per conversation in ``conv_ids``: faults of its ``messages``, cheapest repair, and a digest of the repaired text.

    Conversations without messages have zeros, no edits and the digest of an empty text.
    """
    steps = conversations.repair(messages)
    message = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text")).alias("message")
    ordered = F.array_sort(F.collect_list(F.struct("step", "edit", message)))
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    found = (steps.groupBy(F.col("conv_id").alias("_id"))
             .agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"), *counts,
                  F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"), ordered.alias("steps")))
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
            .join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
                    F.coalesce(F.array_join("steps.edit", ""), F.lit("")).alias("audit"),
                    F.sha2(F.coalesce(F.array_join("steps.message", "\n"), F.lit("")), 256).alias("repaired_sha256")))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.ranked(phrases.collocations(read_table(spark, data_dir, "documents")), 2000)


def passages_of_earlier_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat passages of earlier ones, and a digest of the rest."""
    found = word_repeats.remove_earlier_passages(read_table(spark, data_dir, "documents"), REPEAT_WORDS)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
