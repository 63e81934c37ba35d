"""A training corpus from raw documents: quality, exact, near and passage-level deduplication, packing.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it kept, and returns
a DataFrame with the columns of documents; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import exact_dedup, packing, quality, repeats, simhash, token_counts
from stationlake.llm.queries import ENGLISH, MAX_BITS, REPEAT_BYTES, SHINGLE_WORDS
from stationlake.llm.texts import row_key
from stationlake.llm.tokenizer import tokenizer_file
from stationlake.session import materialize, read_table


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _key(doc_id: str, row) -> Column:
    """Tells documents apart; a null id equals another one within a structure.

    The cast makes the type the same for computed and stored keys, whose fields differ in whether they
    can be null. Else a join casts the key itself, and grouping by it afterwards shuffles all texts again.
    """
    return F.struct(F.col(doc_id).cast("long").alias("id"), row.alias("row")).cast("struct<id: bigint, row: bigint>")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` has by doc_id and row key; rows that repeat an id and its text, once."""
    key = _free(docs, "key")
    return (docs.withColumn(key, _key("doc_id", row_key())).join(kept.select(_key("doc_id", F.col("row")).alias(key)), key, "left_semi")
            .dropDuplicates([key]).select(docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return _only(docs, quality.score(docs, read_table(spark, sf_dir, "labels")).where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _only(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _only(docs, simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BITS).where("kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out long passages that occur more than once; every document stays, with the rest of its text."""
    found = repeats.remove_repeats(docs, REPEAT_BYTES).where("n_removed > 0")
    key, text = _free(docs, "key"), _free(docs, "found_text")
    cut = (repeats.as_text(found).select(_key("doc_id", F.col("row")).alias(key), F.col("text").alias(text)).dropDuplicates([key]))
    return (docs.withColumn(key, _key("doc_id", row_key())).join(cut, key, "left")
            .withColumn("text", F.coalesce(text, "text"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(token_counts.token_counts(docs, tokenizer_file(ENGLISH)))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each one's result written before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
